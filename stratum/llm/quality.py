"""Document quality by attention over passages (multiple-instance learning).

Labels are on documents, but what spoils a document is often in some passages only. Each text is
cut into passages of ``PASSAGE`` bytes; each passage is described by what its characters and
words look like, and encoded by a small layer. A gated attention layer, learned from the document
labels alone, weighs the passages; the weighted mean of their encodings gives the score.

Training uses a bounded sample of labelled rows outside the held-out fold, in NumPy on the driver.
Scoring reads whole texts.

Defined cases: null and empty texts have one empty passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import IS_SPACE, held_out, labelled_sample, row_ranges, utf8, word_hashes

PASSAGE = 1024
#: Labelled rows used at most.
SAMPLE = 20_000
ENCODED, GATES, STEPS, RATE, DECAY = 16, 8, 400, 0.02, 1e-3

_codes = np.arange(256)
_among = lambda characters: np.isin(_codes, list(characters.encode()))
#: Kinds of bytes whose shares describe a passage.
KINDS = [
    IS_SPACE,
    (_codes >= 65) & (_codes <= 90),
    (_codes >= 97) & (_codes <= 122),
    (_codes >= 48) & (_codes <= 57),
    _codes >= 128,
    _among(".,"),
    _among("!?"),
    _among("'\"-:;()"),
    _among("#$%&*+=@^~`"),
    _among("|/\\<>[]{}_"),
    _codes == 10,
]
FEATURES = len(KINDS) + 4


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and how many each text has."""
    data, offsets = utf8(column)
    found, sizes = [np.zeros((0, FEATURES))], np.maximum(1, -(-np.diff(offsets) // PASSAGE))
    for first, last in row_ranges(offsets):
        part, starts = data[offsets[first] : offsets[last]], offsets[first:last] - offsets[first]
        n = sizes[first:last]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        edges = np.append(np.repeat(starts, n) + inside * PASSAGE, len(part))
        length = np.maximum(np.diff(edges), 1)
        within = lambda flags, edges=edges: np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])
        shares = [within(kind[part]) / length for kind in KINDS]
        begin, hashes = word_hashes(part, starts)
        words = np.diff(np.searchsorted(begin, edges))
        repeats = np.zeros(len(part), bool)
        repeats[begin[1:][hashes[1:] == hashes[:-1]]] = True
        ending = np.zeros(len(part), bool)  # words that end in a sign
        ends = np.flatnonzero(IS_SPACE[part][1:] & ~IS_SPACE[part][:-1])
        ending[ends] = KINDS[6][part[ends]] | KINDS[8][part[ends]]
        per_word = np.maximum(words, 1)
        found.append(np.stack([*shares, within(repeats) / per_word, within(ending) / per_word, np.log(length / per_word), np.log(length) / 7], 1))
    return np.concatenate(found), sizes


@dataclass
class QualityModel:
    """Scale of the features, encoder, the two halves of the gate, attention and output."""

    mean: np.ndarray
    scale: np.ndarray
    parameters: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.parameters, np.cumsum(sizes) - sizes
        encoded = np.tanh(x @ p["encode"] + p["encode_bias"])
        tanh, gate = np.tanh(encoded @ p["tanh"]), 1 / (1 + np.exp(-encoded @ p["gate"]))
        strength = (tanh * gate) @ p["attend"]
        strength = np.exp(strength - np.repeat(np.maximum.reduceat(strength, starts), sizes))
        attention = strength / np.repeat(np.add.reduceat(strength, starts), sizes)
        document = np.add.reduceat(attention[:, None] * encoded, starts)
        logit = document @ p["out"] + p["out_bias"]
        return {"encoded": encoded, "tanh": tanh, "gate": gate, "attention": attention, "document": document, "score": 1 / (1 + np.exp(-np.clip(logit, -30, 30)))}

    def gradients(self, x: np.ndarray, sizes: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.parameters, self.forward(x, sizes)
        d_logit = (f["score"] - truth) / len(truth)
        d_document = np.repeat(d_logit[:, None] * p["out"], sizes, axis=0)
        d_encoded = f["attention"][:, None] * d_document
        pull = (d_document * (f["encoded"] - np.repeat(f["document"], sizes, axis=0))).sum(1)
        d_strength = (f["attention"] * pull)[:, None]
        d_tanh = d_strength * p["attend"] * f["gate"] * (1 - f["tanh"] ** 2)
        d_gate = d_strength * p["attend"] * f["tanh"] * f["gate"] * (1 - f["gate"])
        d_encoded = (d_encoded + d_tanh @ p["tanh"].T + d_gate @ p["gate"].T) * (1 - f["encoded"] ** 2)
        return {
            "encode": x.T @ d_encoded,
            "encode_bias": d_encoded.sum(0),
            "tanh": f["encoded"].T @ d_tanh,
            "gate": f["encoded"].T @ d_gate,
            "attend": (d_strength * f["tanh"] * f["gate"]).sum(0),
            "out": f["document"].T @ d_logit,
            "out_bias": d_logit.sum(keepdims=True),
        }

    def score(self, column: pa.Array) -> pa.Array:
        x, sizes = passages(column)
        return pa.array(self.forward((x - self.mean) / self.scale, sizes)["score"] if len(sizes) else np.zeros(0))


def new_model(x: np.ndarray) -> QualityModel:
    random = np.random.default_rng(5)
    draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape)
    shapes = {"encode": (FEATURES, ENCODED), "tanh": (ENCODED, GATES), "gate": (ENCODED, GATES), "attend": (GATES,), "out": (ENCODED,)}
    parameters = {name: draw(*shape) for name, shape in shapes.items()} | {"encode_bias": np.zeros(ENCODED), "out_bias": np.zeros(1)}
    return QualityModel(x.mean(0), x.std(0) + 0.01, parameters)


def train(x: np.ndarray, sizes: np.ndarray, truth: np.ndarray, steps: int = STEPS) -> QualityModel:
    """Adam over the whole sample; the document labels are all it learns from."""
    model = new_model(x)
    x = (x - model.mean) / model.scale
    mean, square = ({name: np.zeros_like(value) for name, value in model.parameters.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for name, gradient in model.gradients(x, sizes, truth).items():
            gradient = gradient + DECAY * model.parameters[name] * (gradient.ndim > 1) / 10
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            square[name] = 0.999 * square[name] + 0.001 * gradient**2
            model.parameters[name] -= RATE * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> QualityModel:
    """Trains on the passages of at most ``sample`` labelled rows; without any, every text gets one half."""

    @F.arrow_udf("array<float>")
    def described(column: pa.Array) -> pa.Array:
        x, sizes = passages(column)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]) * FEATURES, pa.int32()), pa.array(x.astype(np.float32).ravel()))

    table = labelled_sample(documents, labels, "quality", sample, id_col, text_col).select("label", described("text").alias("x")).toArrow()
    if not len(table):
        model = new_model(np.zeros((1, FEATURES)))
        model.parameters["out"][:] = 0
        return model
    lists = table["x"].combine_chunks()
    x = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES).astype(float)
    return train(x, np.diff(lists.offsets.to_numpy()) // FEATURES, table["label"].to_numpy().astype(float))


def quality_report(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: whether it was held out, its score and whether it is good enough (0.3)."""
    model = fit_quality(documents, labels, id_col, text_col)
    scored = documents.select(id_col, F.arrow_udf(model.score, "double")(F.col(text_col)).alias("score"))
    return scored.select(id_col, held_out(id_col, 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
