"""Toxicity from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and digits or signs
used as letters mapped to Latin letters, one character for one (accents stay, as they tell words
apart). An Aho-Corasick automaton then finds all lexicon terms in one pass. A term counts where
it stands as a word, a stem where it begins one, unless an exception phrase covers it. Matches
add up by weight, are put in relation to the text's length, and become a probability.

The lexicon starts from a list of insults. Labelled documents (a bounded sample, outside the
held-out fold) add the word stems that mark toxic texts in any language, weigh all terms and fit
the final curve; terms the labels never show keep a default weight.

Defined cases: null, empty and unmatched texts get the base score of a text without matches.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import held_out, labelled_sample
from stratum.session import checkpoint_root

#: Insults, in English, Spanish, French and German.
TERMS = """
idiot idiots idiotic moron morons moronic stupid stupidity imbecile imbeciles cretin dumb dumbass dimwit halfwit nitwit
fool fools loser losers clown clowns scum scumbag trash garbage filth vermin pathetic worthless disgusting despicable
repulsive vile jerk jerks pervert bastard bastards bitch asshole arsehole dickhead prick douche shit bullshit shitty
crap fuck fucking fucker motherfucker whore slut swine scumbags degenerate retard retarded lunatic psycho coward liar
idiota idiotas estúpido estúpida imbécil tonto basura escoria asqueroso asquerosa payaso mierda cabrón puta pendejo gilipollas
abruti connard connasse salaud salope débile crétin ordure merde putain minable dégoûtant dégueulasse pute
dummkopf trottel arschloch scheiße abschaum widerlich wertlos erbärmlich schwachkopf mistkerl drecksau hurensohn versager vollidiot
""".split()
#: Phrases in which a term is no insult.
EXCEPTIONS = """
clown fish,clown fishes,class clown,trash can,trash cans,trash bag,trash bags,trash bin,garbage collector,garbage collection,
garbage truck,garbage can,idiot proof,idiot light,fool proof,april fools,dumb waiter,dumb bell,dumb terminal,sore loser
""".replace("\n", "").split(",")
#: Signs and letters that stand in for Latin letters.
LOOKALIKES = dict(zip("0134578@$!|аеорсухікмтвнјѕԁαεοριντυκ", "oieastbasiiaeopcyxikmtbhjsdaeopivtuk", strict=True)) | {"ß": "s", "ı": "i", "ø": "o", "ł": "l"}

#: Labelled rows used at most.
SAMPLE = 20_000
DEFAULT_WEIGHT = 3.0
#: A learned stem has so many letters, is in so many toxic texts of the sample at least, and its log odds are so
#: many standard errors and at least so high.
STEM_LETTERS, STEM_TEXTS, STEM_ERRORS, STEM_ODDS = range(3, 9), 8, 6.0, 1.5


class _Folding(dict):
    """str.translate's table, filled as characters come up."""

    def __missing__(self, code: int) -> int:
        plain = unicodedata.normalize("NFKC", chr(code)).lower()
        plain = plain if len(plain) == 1 else chr(code)
        self[code] = ord(LOOKALIKES.get(plain, plain))
        return self[code]


FOLDING = _Folding()


def fold(text: str) -> str:
    """As many characters as ``text``."""
    return text.translate(FOLDING)


def automaton(terms: list[tuple[str, bool]]) -> ahocorasick.Automaton:
    """Each term, a whole word or a stem, has its index as value; exceptions have -1."""
    found = ahocorasick.Automaton()
    for phrase in EXCEPTIONS:
        found.add_word(fold(phrase), (-1, len(phrase), True))
    for index, (term, whole) in enumerate(terms):
        found.add_word(term, (index, len(term), whole))
    found.make_automaton()
    return found


def matches(text: str, terms: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Index, start and end of each term that stands where it should, outside exceptions."""
    found, harmless = [], []
    for last, (index, length, whole) in terms.iter(fold(text)):
        start, end = last + 1 - length, last + 1
        if (start and text[start - 1].isalnum()) or (whole and end < len(text) and text[end].isalnum()):
            continue
        (harmless if index < 0 else found).append((index, start, end))
    return [m for m in found if not any(a <= m[1] and m[2] <= b for _, a, b in harmless)]


def evidence(total: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """What the curve sees: a constant, the weighted matches, and those per thousand characters, both damped."""
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(1000 * total / (characters + 200))], 1)


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[tuple[str, bool]]
    weights: np.ndarray
    curve: np.ndarray

    def score(self, column: pa.Array) -> pa.Array:
        terms, total, characters = automaton(self.terms), np.zeros(len(column)), np.zeros(len(column))
        for row, value in enumerate(column):
            text = value.as_py() or ""
            characters[row] = len(text)
            total[row] = sum(self.weights[index] for index, _, _ in matches(text, terms))
        return pa.array(1 / (1 + np.exp(-np.clip(evidence(total, characters) @ self.curve, -30, 30))))


def stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each beginning of a word is."""
    toxic, other = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
            words = {"".join(c for c in word if c.isalpha()) for word in fold(text).split()}
            (toxic if label == 1 else other).update({word[:n] for word in words for n in STEM_LETTERS if len(word) >= n})
    stems = list(toxic)
    yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.int64()), pa.array([other[s] for s in stems], pa.int64())], ["stem", "toxic", "other"])


def log_odds(yes: np.ndarray, no: np.ndarray, toxic: float, other: float) -> np.ndarray:
    return np.log((yes + 0.5) / (toxic + 1)) - np.log((no + 0.5) / (other + 1))


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> ToxicityModel:
    """Learns stems, a weight for each term and the curve from at most ``sample`` labelled rows.

    Texts that begin or end alike count once, so that copies of one text don't make its words suspicious.
    """
    checkpoint_root(documents.sparkSession)
    rows = labelled_sample(documents, labels, "toxic", sample, id_col, text_col)
    rows = rows.withColumns({"first": F.substring_index("text", " ", 5), "last": F.substring_index("text", " ", -5)})
    rows = rows.dropDuplicates(["first"]).dropDuplicates(["last"]).select("text", "label").checkpoint()
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)

    terms = [(fold(term), True) for term in TERMS]
    counted = rows.mapInArrow(stem_counts, "stem string, toxic long, other long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # Only texts of the sample are counted, which bounds what comes back.
    stems = counted.where(f"toxic >= {STEM_TEXTS} and toxic / {toxic + 1} > 4 * other / {other + 1}").orderBy("stem").collect()
    if stems:
        yes, no = np.array([r["toxic"] for r in stems], float), np.array([r["other"] for r in stems], float)
        odds = log_odds(yes, no, toxic, other)
        errors = odds / np.sqrt(1 / (yes + 0.5) + 1 / (no + 0.5))
        strength = odds * np.sqrt(yes)
        taken: list[str] = []
        length = np.array([len(r["stem"]) for r in stems])  # of stems that say the same, the longest says it most exactly
        for i in np.argsort(-strength * (1 + length / 50), kind="stable"):
            stem = stems[i]["stem"]
            if odds[i] >= STEM_ODDS and strength[i] >= STEM_ERRORS and errors[i] > 2 and not any(stem.startswith(t) or t.startswith(stem) for t in taken):
                taken.append(stem)
        terms = [(t, w) for t, w in terms if not any(t.startswith(stem) for stem in taken)] + [(stem, False) for stem in taken]

    @F.arrow_udf("length long, terms array<int>")
    def found(column: pa.Array) -> pa.Array:
        known, texts = automaton(terms), [text or "" for text in column.to_pylist()]
        hits = [[index for index, _, _ in matches(text, known)] for text in texts]
        return pa.StructArray.from_arrays([pa.array([len(text) for text in texts], pa.int64()), pa.array(hits, pa.list_(pa.int32()))], ["length", "terms"])

    seen = rows.select("label", found("text").alias("s")).collect()
    truth, lengths = np.array([r["label"] == 1 for r in seen], float), np.array([r["s"]["length"] for r in seen], float)
    yes, no = np.zeros(len(terms)), np.zeros(len(terms))
    for r in seen:
        (yes if r["label"] == 1 else no)[list(set(r["s"]["terms"]))] += 1
    weights = np.where(yes + no >= 5, np.clip(log_odds(yes, no, toxic, other), 0, None), DEFAULT_WEIGHT)
    total = np.array([weights[r["s"]["terms"]].sum() for r in seen], float)
    if not 0 < truth.sum() < len(seen):  # nothing to tell apart: a fixed curve, half way at one default match
        return ToxicityModel(terms, weights, np.array([-math.log1p(DEFAULT_WEIGHT) * 2, 2.0, 0.0]))
    return ToxicityModel(terms, weights, logistic(evidence(total, lengths), truth))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Newton's method; the first column is the constant and isn't held back."""
    beta, hold = np.zeros(x.shape[1]), ridge * np.diag([1e-6] + [1.0] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + hold + 1e-9 * np.eye(len(beta)), x.T @ (y - p) - hold @ beta)
        beta += np.clip(step, -5, 5)
    return beta


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Adds the probability that a text is toxic."""
    return documents.withColumn(score_col, F.arrow_udf(model.score, "double")(F.col(text_col)))


def toxicity_report(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: whether it was held out, its score and the decision at 0.5."""
    scored = score_toxicity(documents.select(id_col, text_col), fit_toxicity(documents, labels, id_col, text_col), text_col)
    return scored.select(id_col, held_out(id_col, 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that score under 0.5, unchanged."""
    columns = [F.col(f"`{name}`") for name in documents.columns]
    kept = documents.select(F.struct(*columns).alias("document"), F.col(text_col).alias("text"))
    return score_toxicity(kept, fit_toxicity(documents, labels, text_col=text_col)).where("score < 0.5").select("document.*")
