"""Arrow text columns as NumPy bytes, and the split of labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: the space and the codes 9 to 13.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row starts (with the end of the last). Null is empty."""
    column = column.cast(pa.string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def row_ranges(offsets: np.ndarray, most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``most`` bytes; a longer row is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin (after white space or at a row's start) and a 64-bit hash of each."""
    space = IS_SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    rows = starts[starts < len(data)]
    first[rows] = ~space[rows]
    begin = np.flatnonzero(first)
    if not len(begin):
        return begin, np.zeros(0, np.uint64)
    place = np.arange(begin[0], len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data))))
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
        value = np.where(space[begin[0] :], np.uint64(0), BYTE_VALUES[data[begin[0] :]] * powers[place])
        return begin, mixed(np.add.reduceat(value, begin - begin[0]))


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from. A row without id doesn't."""
    crc = F.crc32(F.col(id_col).cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str, text_col: str) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled rows outside the held-out fold, picked by a hash of the id.

    The bound keeps a classifier's training on one machine; all rows up to it are used.
    """
    usable = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col, 5, 0))
    picked = usable.select(id_col, F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64(id_col), id_col, "label").limit(most)
    texts = documents.select(id_col, F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    return texts.join(F.broadcast(picked), id_col).select("text", "label")
