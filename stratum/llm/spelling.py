"""Groups the spellings of a word: rare forms one letter away from a much more frequent one.

1. Tasks count the words as they read; the vocabulary keeps those that are long and frequent enough.
2. Each word's hash sets a few bits in one 64-bit block of the Bloom filter for words of its length.
   The filters are broadcast. Their size is bounded by ``MOST_BLOCKS``; a vocabulary beyond it
   only makes more probes pass that the next step has to remove.
3. Tasks form every word with one letter deleted or replaced by a later one and probe the filters.
   Hashes of all these edits come from sums over the word, without building them. (Insertions and
   replacements by earlier letters are the same pairs seen from the other word.)
4. Only edits that pass are written out and joined with the vocabulary, which removes the false ones.
5. A word's form is its most frequent neighbour if that is ``RATIO`` times as frequent. Forms are
   followed to the last one, doubling the distance at each step.

Defined cases: null and empty texts have no words; repeated rows count each time; other columns
are ignored; equally frequent neighbours: the first in code-point order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import mixed
from stratum.session import checkpoint_root

#: Letters that words consist of, A-Z in lower case.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A form is at least this many times as frequent as the word.
RATIO = 2
#: Most 64-bit blocks of all filters together (32 MB), and bits that a word sets in its block.
MOST_BLOCKS, BITS = 1 << 22, 5
#: Words in a block on average, while there are few enough.
LOAD = 4
#: A task passes its counts on when it holds this many.
MOST_COUNTS = 1_000_000

#: Every character as itself in lower case (letters) or as a space, in Latin-1.
_LETTERS = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalpha() else c if c >= 0xC0 else 32 for c in range(256))
_RANDOM = np.random.default_rng(17)
#: A word's hash is the sum of VALUES[letter i] * FACTOR to the power i + 1, spread over all bits. Odd numbers, the same in every task.
VALUES = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """The runs of Latin letters of a text, in Latin-1, A-Z in lower case. No other character is a letter."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split(b" ")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def passed_on() -> pa.RecordBatch:
        long = {word.decode("latin-1"): n for word, n in counts.items() if len(word) >= LEAST_LENGTH}
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(list(long), pa.string()), pa.array(list(long.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py()))
        if len(counts) > MOST_COUNTS:
            yield passed_on()
    yield passed_on()


def vocabulary(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """word and n: words of at least ``LEAST_LENGTH`` letters that occur ``LEAST_COUNT`` times or more."""
    found = documents.select(text_col).mapInArrow(_count_words, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _powers(length: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.full(length, FACTOR, np.uint64))


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words by length: the length, the rows and a matrix of their letters."""
    encoded = [word.encode("latin-1") for word in column.to_pylist()]
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, rows, np.frombuffer(b"".join(encoded[row] for row in rows), np.uint8).reshape(-1, length)


def _block_and_mask(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Which block of a filter a word belongs to, and its bits there."""
    hashes = mixed(sums)
    mask = np.zeros(hashes.shape, np.uint64)
    for i in range(BITS):
        mask |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return (hashes >> np.uint64(32)) % np.uint64(blocks), mask


def bloom_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for the words of each length, together at most ``MOST_BLOCKS`` blocks (and one for each length)."""
    sizes = {r["length"]: r["n"] for r in words.groupBy(F.length("word").alias("length")).count().withColumnRenamed("count", "n").collect()}
    share = min(1 / LOAD, MOST_BLOCKS / max(sum(sizes.values()), 1))
    blocks = {length: int(n * share) + 1 for length, n in sizes.items()}

    @F.arrow_udf("struct<length:int,block:int,mask:long>")
    def bits(column: pa.Array) -> pa.Array:
        out = np.zeros((3, len(column)), np.int64)
        with np.errstate(over="ignore"):
            for length, rows, letters in _by_length(column):
                block, mask = _block_and_mask((VALUES[letters] * _powers(length)).sum(1), blocks[length])
                out[:, rows] = np.full(len(rows), length), block, mask.view(np.int64)
        return pa.StructArray.from_arrays([pa.array(out[0], pa.int32()), pa.array(out[1], pa.int32()), pa.array(out[2])], ["length", "block", "mask"])

    set_bits = words.select(bits("word").alias("b")).groupBy("b.length", "b.block").agg(F.expr("bit_or(b.mask)").alias("mask")).toArrow()
    filters = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}
    length, block, mask = (set_bits[name].to_numpy() for name in ("length", "block", "mask"))
    for one in filters:
        own = length == one
        filters[one][block[own]] = mask[own].view(np.uint64)
    return filters


def _likely_edits(column: pa.Array, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """Row and text of the edits that pass the filters: one letter less, or one replaced by a later one."""
    codes = np.frombuffer(LETTERS.encode("latin-1"), np.uint8)
    for length, rows, letters in _by_length(column):
        with np.errstate(over="ignore"):
            powers = _powers(length)
            terms = VALUES[letters] * powers
            whole = terms.sum(1)
            shorter = VALUES[letters[:, 1:]] * powers[:-1]  # letters after a deleted one move forward
            after = np.concatenate([np.cumsum(shorter[:, ::-1], 1, np.uint64)[:, ::-1], np.zeros((len(rows), 1), np.uint64)], 1)
            before = np.cumsum(terms, 1, np.uint64) - terms
            if length - 1 in filters:
                for row, at in np.argwhere(_passes(before + after, filters[length - 1])).tolist():
                    if not at or letters[row, at] != letters[row, at - 1]:  # equal neighbours leave the same word
                        yield rows[row], np.delete(letters[row], at).tobytes().decode("latin-1")
            for at in range(length):
                rest = whole - terms[:, at]
                edited = rest[:, None] + VALUES[codes] * powers[at]
                for row, letter in np.argwhere(_passes(edited, filters[length]) & (codes > letters[:, at, None])).tolist():
                    changed = letters[row].copy()
                    changed[at] = codes[letter]
                    yield rows[row], changed.tobytes().decode("latin-1")


def _passes(sums: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    block, mask = _block_and_mask(sums, len(blocks))
    return blocks[block] & mask == mask


def neighbours(words: DataFrame) -> DataFrame:
    """word, near and near_n for each two words that differ by one inserted, deleted or replaced letter, both ways."""
    filters = words.sparkSession.sparkContext.broadcast(bloom_filters(words))

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                found = list(_likely_edits(part["word"], filters.value))
                own = part.take(pa.array([row for row, _ in found], pa.int64()))
                yield pa.RecordBatch.from_arrays([own["word"], own["n"], pa.array([edit for _, edit in found], pa.string())], ["word", "n", "near"])

    likely = words.mapInArrow(edits, "word string, n long, near string")
    pairs = likely.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root, from word and form: forms followed to the last. They must not lead back to a word."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        next_ = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(next_, "root", "left").checkpoint()
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """For each word of the vocabulary: form, root (the last form), n, n_near (neighbours) and form_n."""
    checkpoint_root(documents.sparkSession)
    words = vocabulary(documents, text_col).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumns({"form": F.col("best.near"), "form_n": -F.col("best.less")})
    is_form = F.col("form_n") >= RATIO * F.col("n")
    found = found.withColumns({"form": F.when(is_form, F.col("form")), "form_n": F.when(is_form, F.col("form_n"))}).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
