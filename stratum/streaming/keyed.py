"""Merging micro-batches into plain Parquet tables, a few partitions at a time.

Rows lie in partitions by a hash of their key, or by a column such as a date. A batch reads and
rewrites only the partitions that hold its keys, through Spark's dynamic partition overwrite.

The merged partitions are written beside the table first (``<table>_pending``) and named after
their batch. If the job stops at any point, the repeated batch either merges again from an
untouched table or finds its finished result and puts that in place, so it counts once.

Tables with history keep rows that can still change apart from closed ones. Closed rows go to
``<table>_closed`` and are never read or written again by a merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.joins import broadcast_if_small

#: Partitions of a table whose rows lie by a hash of their key. Fixed for the life of a table.
BUCKETS = 64
BUCKET, BATCH = "_bucket", "_batch"


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # nothing stored yet, or only writes without rows
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return None


def _rows(stored: DataFrame, partition: str, key: str) -> DataFrame:
    """The rows of a table. A partition that lost its last row holds one without key, as no write can empty it."""
    return stored.withColumn(partition, F.col(partition).cast("int")).where(F.col(key).isNotNull())


def read_keyed(spark: SparkSession, table: str, key: str, partition: str = BUCKET, closed: bool = True) -> DataFrame:
    """All rows of a merged table; without ``closed``, only those that can still change."""
    stored = _stored(spark, table)
    if stored is None:
        raise RuntimeError(f"nothing has been merged into {table}")
    rows, history = _rows(stored, partition, key), _stored(spark, f"{table}_closed") if closed else None
    if history is not None:
        rows = rows.unionByName(history.drop(BATCH), allowMissingColumns=True)
    return rows.drop(BUCKET)


def merge_batch(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    batch_id: int,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    key: str,
    partition: str = BUCKET,
    partition_of: Column | None = None,
    current: str | None = None,
    stream: str | None = None,
    buckets: int = BUCKETS,
) -> None:
    """Merge one micro-batch into ``table``, once.

    ``merge`` gets the stored rows of the touched partitions (None for a new table) and the batch, and has to treat
    every key on its own. By default, rows lie in ``buckets`` by a hash of ``key``. With ``partition``, an integer
    column of the merged rows, they lie by that one; ``partition_of`` computes it from the batch's rows, and the stored
    place of each key is looked up. ``current`` names a boolean column: rows where it is false are closed for good.

    ``stream`` tells streams apart; in a streaming query it is by default the query's own id.
    """
    stream = stream or spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    writer, pending = f"{stream}-{batch_id}", f"{table}_pending"
    finished = _stored_text(spark, f"{pending}_batch")
    if finished != writer:
        stored = _stored(spark, table)
        target, touched = None, []
        if stored is not None:
            touched = _touched(_rows(stored, partition, key), batch, key, partition, partition_of, buckets)
            named = F.col(partition).isin([value for value in touched if value is not None])
            target = _rows(stored.where(named | F.col(partition).isNull() if None in touched else named), partition, key).drop(BUCKET)
        merged = merge(target, batch)
        if partition == BUCKET:
            merged = merged.withColumn(BUCKET, bucket_of(key, buckets))
        merged.write.mode("overwrite").parquet(pending)
        _keep_emptied(spark, pending, partition, touched, current)
        spark.createDataFrame([(writer,)], "value string").coalesce(1).write.mode("overwrite").text(f"{pending}_batch")
    rows = spark.read.parquet(pending)
    if current is not None:
        _replace(rows.where(~F.col(current)).drop(BUCKET).withColumn(BATCH, F.lit(writer)), BATCH, f"{table}_closed")
        rows = rows.where(F.coalesce(F.col(current), F.lit(True)))
    _replace(rows, partition, table)


def _stored_text(spark: SparkSession, path: str) -> str | None:
    try:
        row = spark.read.text(path).first()
    except Exception as exc:  # nothing stored yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None
    return row and row.value


def _touched(stored: DataFrame, batch: DataFrame, key: str, partition: str, partition_of: Column | None, buckets: int) -> list[int | None]:
    """The partitions that a batch can change: one row for each comes back."""
    if partition == BUCKET:
        return [r[0] for r in batch.select(bucket_of(key, buckets)).distinct().collect()]
    keys = broadcast_if_small(batch.select(key).distinct())
    held = stored.select(key, partition).join(keys, key, "left_semi").select(partition)
    return [r[0] for r in held.union(batch.select(partition_of.alias(partition))).distinct().collect()]


def _keep_emptied(spark: SparkSession, pending: str, partition: str, touched: list[int | None], current: str | None) -> None:
    """Adds a row without key for each touched partition that has no other row left."""
    rows = spark.read.parquet(pending)
    filled = rows.where(F.coalesce(F.col(current), F.lit(True))) if current else rows
    empty = set(touched) - {r[0] for r in filled.select(partition).distinct().collect()}
    if empty:
        nothing = spark.createDataFrame([(value,) for value in sorted(empty, key=str)], f"{partition} int")
        rows.limit(0).unionByName(nothing, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(pending)


def _replace(rows: DataFrame, partition: str, path: str) -> None:
    """Writes the partitions that ``rows`` has; all others stay. A large partition gets several files."""
    together = rows.hint("rebalance", partition)
    together.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
