"""Join operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows; above it the
# join falls back to a shuffle join that AQE can re-plan at run time.
BROADCAST_MAX_ROWS = 1_000_000
# In a shuffle join, a key with more rows than HOT_ROWS is dealt over HOT_PARTS tasks.
HOT_ROWS, HOT_PARTS = 1_000_000, 64


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast after checking that it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the (small) side, so it costs
    little; a larger side is returned unhinted and joins by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_spread(
    df: DataFrame, dim: DataFrame, key: str, hot_rows: int = HOT_ROWS, parts: int = HOT_PARTS, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Left-join a dimension with unique ``key``, however unevenly ``df`` uses its keys.

    A dimension of at most ``max_broadcast_rows`` is broadcast. With a larger one, rows of a key that has more than
    ``hot_rows`` are dealt over ``parts`` tasks by a hash of the whole row, and that key's dimension row is copied for
    each. Other keys are joined as usual. There are at most rows / ``hot_rows`` hot keys.
    """
    if dim.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return df.join(F.broadcast(dim), key, "left")
    hot = df.groupBy(key).agg(F.count("*").alias("_rows")).where(F.col("_rows") > hot_rows).select(key, F.lit(True).alias("_hot"))
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64(*df.columns), F.lit(parts))).otherwise(0).cast("int")
    dealt = df.join(hot, key, "left").withColumn("_part", part).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    copied = dim.join(hot, key, "left").withColumn("_part", F.explode(copies)).drop("_hot")
    return dealt.join(copied, [key, "_part"], "left").drop("_part")


def join_dimension_roles(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: Mapping[str, tuple[str, Mapping[str, str]]],
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-join one dimension once per role.

    ``roles`` maps a role name to ``(fact_key, {dim_column: output_name})``. Each
    role gets its own renamed copy of the dimension, so the two joins never share
    ambiguous column names. The row count of ``fact`` is kept when ``dim_key`` is
    unique in ``dim``.
    """
    needed = sorted({c for _, cols in roles.values() for c in cols})
    slim = dim.select(dim_key, *needed).where(F.col(dim_key).isNotNull())
    slim = broadcast_if_small(slim, max_broadcast_rows)
    out = fact
    for _role, (fact_key, cols) in roles.items():
        renamed = slim.select(
            F.col(dim_key).alias(fact_key), *[F.col(src).alias(dst) for src, dst in cols.items()]
        )
        out = out.join(renamed, on=fact_key, how="left")
    return out


def lookup_natural_key(
    df: DataFrame, dim: DataFrame, keys: Sequence[str], id_col: str, out_col: str = "matched_id"
) -> DataFrame:
    """Attach the lowest ``id_col`` of ``dim`` whose ``keys`` equal the row's keys
    exactly (NULL keys never match); NULL when there is none.

    The dimension is first reduced to one row per key with a partial aggregate,
    so the join cannot multiply rows.
    """
    cond_cols = [F.col(k).isNotNull() for k in keys]
    present = dim
    for c in cond_cols:
        present = present.where(c)
    best = present.groupBy(*keys).agg(F.min(id_col).alias(out_col))
    return df.join(best, on=list(keys), how="left")
