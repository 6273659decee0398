"""Pick one row per key.

Implemented as ``row_number() = 1`` over a window: Spark keeps only the first row
per key of each task before the shuffle, so a key that holds a third of all rows
costs no more than any other, and columns that nobody reads later are never scanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    newest: bool = True,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest (``newest``) or least ``order``.

    ``order`` is compared as a tuple; NULL sorts lowest. Callers include a unique
    tie-breaker so the choice is deterministic.
    """
    payload = [c for c in df.columns if c not in keys]
    ordering = [c.desc_nulls_last() if newest else c.asc_nulls_first() for c in _cols(order)]
    picked = F.row_number().over(Window.partitionBy(*keys).orderBy(*ordering))
    return df.withColumn("_picked", picked).where("_picked = 1").select(*keys, *payload)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Newest row per key by ``order`` (NULL loses)."""
    return pick_per_key(df, keys, order, newest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Oldest row per key by ``order`` (NULL comes first, so callers filter NULLs they do not want)."""
    return pick_per_key(df, keys, order, newest=False)
