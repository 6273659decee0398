"""Secrets in texts: known shapes, and values whose context and guess cost give them away.

Three patterns find secrets by shape: an assignment to a credential name, access-key ids and
long hexadecimal runs. Values in a wider credential context ("pwd is ...", "Bearer ...") are
judged by how many guesses they would take: a dynamic program finds the cheapest way to
build the value from words, dates, repeats, keyboard walks and brute-force spans, and a value
that stays expensive is reported as ``context``. The words are those that guessers try first
and the most frequent ones of all the texts themselves, so ordinary prose stays cheap.

Spans are in characters, end exclusive. Defined cases: null and empty texts have none.
"""

from __future__ import annotations

import math
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.spelling import vocabulary
from stratum.session import checkpoint_root

KINDS = ("assign", "access", "hex", "context")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Wider credential contexts, up to the value: one run without white space or quotes. What one context takes for its value can be the next context.
CONTEXT = re.compile(
    r"""\b(?:pass(?:word|wd|phrase|code)?|pwd|credentials?|secret|token|bearer|auth(?:orization)?|(?:api|access|private|secret|client)[ _-]?(?:key|id|secret))"""
    r"""["']?(?:\x20*(?:[:=]|=>|->)\x20*|\x20+(?:is\x20+)?)["']?(?=[^\s"'<>,;]{8})""",
    re.IGNORECASE | re.ASCII,
)
VALUE = re.compile(r"""[^\s"'<>,;]+""", re.ASCII)
#: What a text with any finding has: one fast look that spares most texts the patterns above.
HINTS = (r"(?i)pass|pwd|secret|token|bearer|auth|credential|api_?key|(access|private|client|api)[ _-]?(key|id)", r"AKIA|[0-9a-f]{24}")
#: Guesses (as a power of ten) from which a value in context counts as a secret.
COSTLY = 10.0
#: Only values with a digit, or with capitals inside their words at least twice, are judged: prose has neither.
UNLIKE_PROSE = re.compile(r"\d|[a-z][A-Z].*?[a-z][A-Z]", re.DOTALL)
ADDRESS = re.compile(r"[a-z]+://", re.IGNORECASE | re.ASCII)
#: Most words learned from the texts, and the longest span (in characters) that one way of guessing covers.
LEARNED, LONGEST_SPAN = 200_000, 64

#: Words that guessers try first, most common first.
COMMON = """
password secret admin welcome login letmein dragon monkey master shadow qwerty iloveyou sunshine princess football baseball superman
batman trustno hello freedom whatever ninja summer winter spring autumn hunter ranger soccer hockey killer george michael jordan
charlie andrew thomas robert daniel jessica love test user guest root changeme default example sample token access private public
server client database service system computer internet google github email account company office money family friend
""".split()
KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
LETTERS = {"@": "a", "4": "a", "3": "e", "1": "i", "!": "i", "0": "o", "$": "s", "5": "s", "7": "t"}
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?$|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d$")
NEIGHBOURS = {a + b for row in KEYBOARD for a, b in zip(row, row[1:], strict=False)} | {b + a for row in KEYBOARD for a, b in zip(row, row[1:], strict=False)}


def _brute(character: str) -> float:
    """Guesses for one character on its own, as a power of ten."""
    if character.isdigit():
        return 1.0
    if character.isalpha():
        return math.log10(26) if character.islower() else math.log10(52)
    return math.log10(33)


class Guesser:
    """Guess costs of values, by words from most to least common."""

    def __init__(self, words: Iterable[str] = ()):
        self.ranks: dict[str, int] = {}
        for word in (*COMMON, *words):
            self.ranks.setdefault(word, len(self.ranks) + 1)
        self.longest = min(max(map(len, self.ranks)), LONGEST_SPAN)
        self._repeated = lru_cache(100_000)(self._cost)  # short values come up again and again; long ones would fill the memory

    def cost(self, value: str) -> float:
        """The least number of guesses, as a power of ten, over all ways to cut the value into spans."""
        return self._repeated(value) if len(value) <= 200 else self._cost(value)

    def _cost(self, value: str) -> float:
        low = value.lower()
        if len(low) != len(value):  # a few letters have a longer lower case
            low = value
        plain = "".join(LETTERS.get(c, c) for c in low)
        best = [0.0] + [math.inf] * len(value)
        same = walk = 0  # where the run of one character, or of neighbouring keys, that ends here began
        for end in range(1, len(value) + 1):
            last = end - 1
            if end > 1 and low[last] != low[last - 1]:
                same = last
            if end > 1 and low[last - 1 : end] not in NEIGHBOURS:
                walk = last
            ways = [best[last] + _brute(value[last])]
            ways += [best[start] + _brute(value[last]) + math.log10(end - start) for start in range(max(same, end - LONGEST_SPAN), end - 2)]
            ways += [best[start] + math.log10(100) + math.log10(end - start) for start in range(max(walk, end - LONGEST_SPAN), end - 2)]
            for start in range(max(0, end - self.longest), end - 3):
                if rank := self.ranks.get(low[start:end]) or self.ranks.get(plain[start:end]):
                    changed = (value[start:end] != low[start:end]) + (low[start:end] not in self.ranks)
                    ways.append(best[start] + math.log10(rank + 1) + changed * math.log10(4))
            for size in (4, 8, 10):
                if size <= end and low[last].isdigit() and DATE.match(value, end - size, end):
                    ways.append(best[end - size] + math.log10(120 if size == 4 else 120 * 365 * 4))
            for size in range(2, min(16, end // 2) + 1):  # a block said again
                if low[end - size : end] == low[end - 2 * size : end - size]:
                    ways.append(best[end - size] + math.log10(2))
            best[end] = min(ways)
        return best[-1]


COMMON_WORDS = Guesser()


class WordList(NamedTuple):
    """Words sent to the workers, under a name by which each worker knows the guesser made from them."""

    name: str
    words: list[str]


_workers: dict[str, Guesser] = {}


def guess_cost(value: str) -> float:
    """The guess cost with common words only."""
    return COMMON_WORDS.cost(value)


def find_secrets(text: str, guesser: Guesser = COMMON_WORDS) -> list[tuple[int, int, int, float]]:
    """Start, kind (place in ``KINDS``), end and guess cost of the value, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = sorted(start for start, *_ in found)
    until = list(accumulate((end for _, _, end, _ in sorted(found)), max))
    run = judged = 0  # ends of the last value seen and of the last one judged; what ends a cheap value is cheap too
    for start in (m.end() for m in CONTEXT.finditer(text)):
        if start >= run:
            run = VALUE.match(text, start).end()
        before = bisect_left(taken, run)
        if start < judged or before and until[before - 1] > start:
            continue
        if ADDRESS.match(text, start):
            continue  # but a credential inside an address has its own context
        judged, value = run, text[start:run].rstrip(".)!?")
        if len(value) >= 8 and UNLIKE_PROSE.search(value) and guesser.cost(value) >= COSTLY:
            found.append((start, 3, start + len(value), value))
    return [(start, kind, end, guesser.cost(value)) for start, kind, end, value in sorted(found)]


def frequent_words(texts: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent words of all texts, most frequent first, at most ``LEARNED``.

    Words are taken by levels of frequency as long as whole levels fit, so no more than these ever reach one place.
    """
    checkpoint_root(texts.sparkSession)
    counted = vocabulary(texts, text_col).withColumn("level", F.floor(F.log2("n") * 16)).checkpoint()
    least, total = None, 0
    for level, words in counted.groupBy("level").count().orderBy(F.desc("level")).collect():  # 16 for each doubling of the count
        total += words
        if total > LEARNED:
            break
        least = level
    rows = counted.where(F.col("level") >= least).select("word", "n").collect() if least is not None else []
    return [row.word for row in sorted(rows, key=lambda row: (-row.n, row.word))]


def searched(column: pa.Array, words: Broadcast) -> Iterator[tuple[str | None, list[tuple[int, int, int, float]]]]:
    """Each text with its findings."""
    if words.value.name not in _workers:
        _workers.clear()
        _workers[words.value.name] = Guesser(words.value.words)
    guesser = _workers[words.value.name]
    column = column.cast(pa.string())
    hinted = pc.fill_null(pc.or_(*[pc.match_substring_regex(column, hint) for hint in HINTS]), False)
    for text, look in zip(column.to_pylist(), hinted.to_pylist(), strict=True):
        yield text, find_secrets(text, guesser) if look else []


SPANS = "array<struct<kind:string,start:int,end:int,guesses:double>>"


def secret_spans(column: pa.Array, words: Broadcast) -> pa.Array:
    rows = [[{"kind": KINDS[kind], "start": start, "end": end, "guesses": cost} for start, kind, end, cost in found] for _, found in searched(column, words)]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("guesses", pa.float64())])))


def redacted(column: pa.Array, words: Broadcast) -> pa.Array:
    """Texts with every secret replaced by its kind in brackets; null stays null."""
    def clean(text: str | None, found: list[tuple[int, int, int, float]]) -> str | None:
        if not found:
            return text
        parts, at = [], 0
        for start, kind, end, _ in found:
            if end > at:
                parts += [text[at : max(at, start)], f"[{KINDS[kind]}]" if start >= at else ""]
                at = end
        return "".join(parts) + text[at:]

    return pa.array([clean(text, found) for text, found in searched(column, words)], pa.string())


def _with_words(documents: DataFrame, text_col: str, work: Callable[[pa.Array, Broadcast], pa.Array], kind: str) -> Column:
    words = documents.sparkSession.sparkContext.broadcast(WordList(uuid.uuid4().hex, frequent_words(documents, text_col)))

    @F.arrow_udf(kind)
    def applied(column: pa.Array) -> pa.Array:
        return work(column, words)

    return applied(F.col(text_col))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts by shape, a digest of the spans found by shape, and all spans."""
    spans = documents.select(id_col, _with_words(documents, text_col, secret_spans, SPANS).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_shape = F.filter("found", lambda s: s["kind"] != "context")
    return spans.select(id_col, *map(count, KINDS[:3]), F.sha2(_joined(by_shape), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def redact_secrets(documents: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The same documents without their secrets; the length column, if there is one, follows the text."""
    out = documents.withColumn(text_col, _with_words(documents, text_col, redacted, "string"))
    if length_col not in documents.columns:
        return out
    kind = documents.schema[length_col].dataType
    changed = F.coalesce(F.char_length(text_col).cast(kind), F.col(length_col))
    return out.withColumn(length_col, changed)
