"""Language-model scores by context-tree weighting over bytes.

A text is its lower-cased words, a space between them, then an end mark. Each byte is coded
as eight binary decisions. For each decision, every context of the last 0 to ``DEPTH`` bytes has a
Krichevsky-Trofimov estimate from the training texts, and context-tree weighting mixes the
estimates of all depths by how well each has coded them. The sum is the text's log probability;
over the bytes it is the code length.

The statistics grow with the corpus, so they are never gathered in one place. Documents are dealt
into blocks of bounded size. Each block sends its distinct n-grams and words with their counts to
parts, by context and by word; a part joins the counts of all blocks and answers each block with
the probabilities and word counts that it asked for; the block then scores its texts. Only
the two top levels of the tree (at most 256 x 255 nodes) pass through the driver.

Next to it stands a plain score: words on their own, with one added to each count.

Defined cases: null and blank texts are just the end mark; without training texts every
decision has even odds; null ids stay null and count as training texts.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import held_out
from stratum.session import new_work_dir

#: Bytes of context.
DEPTH = 5
#: Bytes of text in a block on average, and in one step inside it.
BLOCK, STEP = 32 << 20, 2 << 20
END = b"\n"


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, from ten steps further up."""
    up = x + 10
    series = (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + 1 / (12 * up) - 1 / (360 * up**3) + 1 / (1260 * up**5)
    return series - np.log(np.prod([x + i for i in range(10)], axis=0))


class Decisions:
    """Nodes of the trees for one depth: for each of the eight decisions, their keys, counts and own estimates."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys`` (sorted): context, latest byte first, then the coded byte."""
        self.nodes, self.zeros, self.ones, self.of = [], [], [], []
        context, byte = keys >> np.uint64(8), (keys & np.uint64(255)).astype(np.int64)
        for bit in range(8):
            node = (context << np.uint64(8)) | ((1 << bit) | (byte >> (8 - bit))).astype(np.uint64)
            first = np.concatenate([[True], node[1:] != node[:-1]])
            of = np.cumsum(first) - 1
            one = (byte >> (7 - bit)) & 1
            self.nodes.append(node[first])
            self.ones.append(np.bincount(of, counts * one))
            self.zeros.append(np.bincount(of, counts * (1 - one)))
            self.of.append(of)
        self.own = [log_kt(z, o) for z, o in zip(self.zeros, self.ones, strict=True)]


def shorter(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same bytes in contexts without their oldest byte, and where each key went."""
    cut = ((keys >> np.uint64(16)) << np.uint64(8)) | (keys & np.uint64(255))
    short, of = np.unique(cut, return_inverse=True)
    return short, np.bincount(of, counts, len(short)), of


def weigh(keys: np.ndarray, counts: np.ndarray, least: int = 2) -> tuple[np.ndarray, Decisions, list[np.ndarray]]:
    """Runs context-tree weighting from full contexts down to those of ``least`` bytes.

    Returns the probability of each key's eight bits given that subtree, the nodes at
    ``least`` bytes and the weighted log probability of each.
    """
    levels, paths = [Decisions(keys, counts)], [np.arange(len(keys))]
    for _ in range(DEPTH - least):
        keys, counts, of = shorter(keys, counts)
        levels.append(Decisions(keys, counts))
        paths.append(of[paths[-1]])
    weighted = levels[0].own
    odds = np.zeros((8, len(paths[0])))
    for level, (nodes, path) in enumerate(zip(levels, paths, strict=True)):
        now = []
        for bit in range(8):
            at = nodes.of[bit][path]
            own = (nodes.ones[bit] + 0.5) / (nodes.ones[bit] + nodes.zeros[bit] + 1)
            if level == 0:
                odds[bit] = own[at]
                now.append(weighted[bit])
                continue
            below = levels[level - 1].nodes[bit]
            parent = np.searchsorted(nodes.nodes[bit], ((below >> np.uint64(16)) << np.uint64(8)) | (below & np.uint64(255)))
            children = np.bincount(parent, weighted[bit], len(nodes.nodes[bit]))
            total = np.logaddexp(nodes.own[bit], children) - np.log(2)
            weight = np.exp(nodes.own[bit] - np.log(2) - total)
            odds[bit] = weight[at] * own[at] + (1 - weight[at]) * odds[bit]
            now.append(total)
        weighted = now
    return odds, levels[-1], weighted


def top_of_tree(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Mixes the root and one-byte contexts: the probability of a one is ``fixed + share * p`` if deeper contexts say ``p``.

    Both by last byte and decision. ``rows``: byte, decision, zeros, ones and log probability of the subtrees below.
    """
    zeros, ones, below = np.zeros((3, 256, 256))
    for r in rows:
        zeros[r["byte"], r["decision"]], ones[r["byte"], r["decision"]], below[r["byte"], r["decision"]] = r["zeros"], r["ones"], r["below"]
    own = log_kt(zeros, ones)
    total = np.logaddexp(own, below) - np.log(2)
    weight = np.exp(own - np.log(2) - total)
    root = log_kt(zeros.sum(0), ones.sum(0))
    root_weight = np.exp(root - np.logaddexp(root, total.sum(0)))
    estimate = lambda z, o: (o + 0.5) / (z + o + 1)
    fixed = root_weight * estimate(zeros.sum(0), ones.sum(0)) + (1 - root_weight) * weight * estimate(zeros, ones)
    return fixed, (1 - root_weight) * (1 - weight)


def coded(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For texts given as words: the n-gram (context, latest byte first, then the byte) of every coded byte, and each text's length."""
    texts = [b" ".join(text) + END for text in words]
    data = np.frombuffer(b"".join(END * DEPTH + text for text in texts), np.uint8).astype(np.uint64)
    sizes = np.array([len(text) for text in texts])
    at = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(sizes) + 1) * DEPTH, sizes)
    keys = data[at]
    for back in range(1, DEPTH + 1):
        keys |= data[at - back] << np.uint64(8 * (DEPTH + 1 - back))
    return keys, sizes


def _steps(table: pa.Table):
    """The block's texts as words, a few megabytes at a time, and their first row."""
    first, size, words = 0, 0, []
    for row, text in enumerate(table["text"].cast(pa.binary()).to_pylist()):
        words.append((text or b"").lower().split())
        size += len(text or b"")
        if size >= STEP or row + 1 == len(table):
            yield first, words
            first, size, words = row + 1, 0, []


def gather(block: pa.Table, parts: int) -> pa.Table:
    """The block's distinct n-grams and words, by part, with their counts in training texts."""
    counts, grams, seen = Counter(), np.zeros(0, np.uint64), np.zeros(0)
    training = ~block["held_out"].to_numpy()
    for first, words in _steps(block):
        learn = training[first : first + len(words)]
        for text, use in zip(words, learn, strict=True):
            if use:
                counts.update(text)
            else:
                for word in text:
                    counts.setdefault(word, 0)
        counts[END] += int(learn.sum())
        keys, sizes = coded(words)
        for use in (True, False):
            new, n = np.unique(keys[np.repeat(learn == use, sizes)], return_counts=True)
            grams, of = np.unique(np.concatenate([grams, new]), return_inverse=True)
            seen = np.bincount(of, np.concatenate([seen, n * use]), len(grams))
    by_part: list[list[bytes]] = [[] for _ in range(parts)]
    for word in counts:
        by_part[zlib.crc32(word) % parts].append(word)
    where = ((grams >> np.uint64(8 * (DEPTH - 1))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)
    by_where = np.argsort(where, kind="stable")  # n-grams stay sorted within a part
    grams, seen, ends = grams[by_where], seen[by_where].astype(np.int64), np.searchsorted(where[by_where], np.arange(parts + 1))
    rows = []
    for part, words in enumerate(by_part):
        own = slice(ends[part], ends[part + 1])
        if words or ends[part] < ends[part + 1]:
            packed = np.array([counts[w] for w in words], np.int64).tobytes()
            rows.append((part, block["block"][0].as_py(), grams[own].tobytes(), seen[own].tobytes(), b" ".join(words), packed))
    return pa.table(list(map(list, zip(*rows, strict=True))), schema=_schema("part", "block"))


def _schema(*keys: str) -> pa.Schema:
    return pa.schema([(k, pa.int32()) for k in keys] + [(k, pa.binary()) for k in ("grams", "gram_values", "words", "word_values")])


PACKED = "grams binary, gram_values binary, words binary, word_values binary"


def _joined(part: pa.Table) -> tuple[np.ndarray, np.ndarray, Counter]:
    """The counts of all blocks in one part of the n-grams and words."""
    grams = np.frombuffer(b"".join(part["grams"].to_pylist()), np.uint64)
    keys, of = np.unique(grams, return_inverse=True)
    counts = np.bincount(of, np.frombuffer(b"".join(part["gram_values"].to_pylist()), np.int64), len(keys))
    words: Counter = Counter()
    for names, values in zip(part["words"].to_pylist(), part["word_values"].to_pylist(), strict=True):
        for word, n in zip(names.split(b" ") if values else [], np.frombuffer(values, np.int64).tolist(), strict=True):
            words[word] += n
    return keys, counts, words


def summarise(part: pa.Table) -> pa.Table:
    """What the top of the tree and the plain score need of a part: one row for each last byte and decision, one for the words."""
    keys, counts, words = _joined(part)
    rows = [(-1, 0, float(sum(words.values())), float(sum(n > 0 for n in words.values())), 0.0)]
    if len(keys):
        _, nodes, weighted = weigh(keys, counts)
        for bit in range(8):
            # A node's key: last byte, the one before, decision.
            to, of = np.unique(((nodes.nodes[bit] >> np.uint64(16)) << np.uint64(8)) | (nodes.nodes[bit] & np.uint64(255)), return_inverse=True)
            sums = [np.bincount(of, x, len(to)).tolist() for x in (nodes.zeros[bit], nodes.ones[bit], weighted[bit])]
            rows += zip((to >> np.uint64(8)).tolist(), (to & np.uint64(255)).tolist(), *sums, strict=True)
    names = ["byte", "decision", "zeros", "ones", "below"]
    return pa.table(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)), pa.schema([(n, pa.int32() if i < 2 else pa.float64()) for i, n in enumerate(names)]))


def answer(part: pa.Table, fixed: np.ndarray, share: np.ndarray) -> pa.Table:
    """For each block: log10 probabilities of the n-grams and counts of the words that it asked for."""
    keys, counts, words = _joined(part)
    score = np.zeros(len(keys))
    if len(keys):
        odds, _, _ = weigh(keys, counts)
        last, byte = (keys >> np.uint64(8 * DEPTH)).astype(int), (keys & np.uint64(255)).astype(int)
        for bit in range(8):
            decision = (1 << bit) | (byte >> (8 - bit))
            one = fixed[last, decision] + share[last, decision] * odds[bit]
            score += np.log10(np.where((byte >> (7 - bit)) & 1, one, 1 - one))
    out = []
    for block, grams, names, values in zip(*(part[c].to_pylist() for c in ("block", "grams", "words", "word_values")), strict=True):
        found = score[np.searchsorted(keys, np.frombuffer(grams, np.uint64))]
        known = np.array([words[w] for w in names.split(b" ")] if values else [], np.int64)
        out.append((block, grams, found.tobytes(), names, known.tobytes()))
    return pa.table(list(map(list, zip(*out, strict=True))), schema=_schema("block"))


def score_block(block: pa.Table, answers: pa.Table, tokens: float, distinct: float) -> pa.Table:
    grams = np.frombuffer(b"".join(answers["grams"].to_pylist()), np.uint64)
    order = np.argsort(grams)
    grams, values = grams[order], np.frombuffer(b"".join(answers["gram_values"].to_pylist()), float)[order]
    counts: dict[bytes, int] = {}
    for names, known in zip(answers["words"].to_pylist(), answers["word_values"].to_pylist(), strict=True):
        counts.update(zip(names.split(b" ") if known else [], np.frombuffer(known, np.int64).tolist(), strict=True))
    n_tokens, n_known, base, score, n_bytes = [], [], [], [], []
    for _, words in _steps(block):
        keys, sizes = coded(words)
        each = np.concatenate([[0], np.cumsum(values[np.searchsorted(grams, keys)])])
        ends = np.cumsum(sizes)
        score.append(each[ends] - each[ends - sizes])
        n_bytes.append(sizes)
        for text in words:
            known = np.fromiter(map(counts.__getitem__, [*text, END]), np.int64, len(text) + 1)
            n_tokens.append(len(known))
            n_known.append(int((known > 0).sum()))
            base.append(float(np.log10(known + 1.0).sum() - len(known) * np.log10(tokens + distinct + 1)))
    joined = np.concatenate(score)
    return pa.table(
        {
            "id": block["id"], "held_out": block["held_out"], "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
            "train_tokens": pa.array(np.full(len(joined), int(tokens))), "base_score": base, "score": joined, "bits_per_byte": -joined / np.log10(2) / np.concatenate(n_bytes),
        }
    )


def language_model_scores(documents: DataFrame, is_held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: tokens, known tokens, the plain score and the tree's log10 probability. Held-out rows teach nothing."""
    size = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = int(size // BLOCK) + 1
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), is_held_out.alias("held_out"))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    kept = f"{new_work_dir(documents.sparkSession, 'context-tree')}/counts"
    texts.groupBy("block").applyInArrow(lambda block: gather(block, blocks), f"part int, block int, {PACKED}").write.option("compression", "zstd").parquet(kept)
    gathered = documents.sparkSession.read.parquet(kept)

    summary = gathered.groupBy("part").applyInArrow(summarise, "byte int, decision int, zeros double, ones double, below double")
    rows = summary.groupBy("byte", "decision").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).collect()  # one for each last byte and decision
    tokens, distinct = next(((r["zeros"], r["ones"]) for r in rows if r["byte"] < 0), (0.0, 0.0))
    fixed, share = top_of_tree([r for r in rows if r["byte"] >= 0])
    answers = gathered.groupBy("part").applyInArrow(lambda part: answer(part, fixed, share), f"block int, {PACKED}")
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda block, asked: score_block(block, asked, tokens, distinct),
        "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double",
    )
    return scored.withColumnRenamed("id", id_col)


def score_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents, learning from six of seven folds."""
    return language_model_scores(documents, held_out(id_col, 7, 2), id_col, text_col)
