"""Distributed global numbering and equal-count tiles.

``row_number()`` or ``ntile()`` over an unpartitioned window moves every row
into one task. Here the rows are range-partitioned on a total order and sorted
within each partition, then written to the session's reliable checkpoint folder
so partition contents and their order are fixed. Each row's number is the count
of rows in earlier partitions (a table with one row per partition, broadcast)
plus its position in its own partition (``monotonically_increasing_id`` of the
checkpointed, ordered data). No step holds more than one partition's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_number",
    start: int | Column = 0,
    partitions: int | None = None,
    total_name: str | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order``.

    ``order`` must be a total order (end it with a unique key) so the numbers do
    not depend on partitioning. ``start`` may be a column of a one-row-per-row
    value (for example the largest existing id). When ``total_name`` is given the
    row count of ``df`` is added under that name.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = _order_cols(order)
    # Without an explicit count, adaptive execution sizes the range partitions from the
    # data and may merge neighbouring ranges, which keeps the global order intact.
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ordered = ranged.sortWithinPartitions(*cols).checkpoint(eager=True)
    placed = ordered.withColumn("__nr_pid", F.spark_partition_id()).withColumn("__nr_mono", F.monotonically_increasing_id())
    # One row per partition: bounded by the partition count, safe to broadcast.
    counts = placed.groupBy("__nr_pid").agg(F.count(F.lit(1)).alias("__nr_cnt"))
    before = Window.orderBy("__nr_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__nr_pid",
        F.coalesce(F.sum("__nr_cnt").over(before), F.lit(0)).alias("__nr_before"),
        F.sum("__nr_cnt").over(Window.partitionBy()).alias("__nr_total"),
    )
    pos = F.col("__nr_mono") - F.shiftleft(F.col("__nr_pid").cast("long"), _POS_BITS)
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = placed.join(F.broadcast(offsets), "__nr_pid").withColumn(
        name, (start_col.cast("long") + F.col("__nr_before") + pos + 1).cast("long")
    )
    if total_name:
        out = out.withColumn(total_name, F.col("__nr_total").cast("long"))
    return out.drop("__nr_pid", "__nr_mono", "__nr_before", "__nr_total")


def tile_of(row_number: Column, total: Column, tiles: int) -> Column:
    """Equal-count tile (1..tiles) of a 1-based row number among ``total`` rows.

    Tiles differ in size by at most one and the larger tiles come first, as SQL
    ``NTILE`` assigns them.
    """
    i = row_number - 1
    q = F.floor(total / F.lit(tiles)).cast("long")
    r = total - q * tiles
    big = r * (q + 1)
    return (
        F.when(i < big, F.floor(i / (q + 1)) + 1)
        .otherwise(r + F.floor((i - big) / F.when(q == 0, F.lit(1)).otherwise(q)) + 1)
        .cast("int")
    )


def ntile(df: DataFrame, order: Sequence[Column | str], tiles: int, name: str) -> DataFrame:
    """Add ``name`` = NTILE(tiles) over ``order`` without a single-partition window."""
    numbered = number_rows(df, order, name="__nt_rn", total_name="__nt_n")
    return numbered.withColumn(name, tile_of(F.col("__nt_rn"), F.col("__nt_n"), tiles)).drop("__nt_rn", "__nt_n")
