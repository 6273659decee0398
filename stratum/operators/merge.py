"""Change merges on plain Parquet tables, as functions (target, changes) -> new target.

Parquet has no row-level MERGE, so each merge computes the whole new table and
the caller writes it to a new folder. Every merge here also accepts a batch that
holds several *runs* (micro-batches or daily loads, told apart by ``run_col``):
the result equals applying the runs one after another, which lets a backfill of
a year of daily loads run as one distributed job instead of hundreds of
sequential ones. Rows of the existing target count as an earlier run than any
row of ``changes``.

The choice of one row per key reduces every task's rows to one per key before the
shuffle (``max_by`` aggregates, or a rank filter where callers may need few columns),
so a key holding a large share of the rows does not land in one task with all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.timefn import epoch_micros
from stratum.operators.numbering import number_rows

ORIGIN = "_origin"
RUN = "_run"


def _stack(
    target: DataFrame | None,
    changes: DataFrame,
    columns: Sequence[str],
    run_col: str,
    target_run_col: str,
    ties: Sequence[str],
) -> DataFrame:
    """Union of target (origin 0) and changes (origin 1) with run time and tie columns."""
    tie_types = {t: changes.schema[t].dataType for t in ties}
    ch = changes.select(
        *columns,
        F.lit(1).alias(ORIGIN),
        F.col(run_col).cast("timestamp_ntz").alias(RUN),
        *[F.col(t).alias(f"_tie_{t}") for t in ties],
    )
    if target is None:
        return ch
    tg = target.select(
        *columns,
        F.lit(0).alias(ORIGIN),
        F.col(target_run_col).cast("timestamp_ntz").alias(RUN),
        *[F.lit(None).cast(tie_types[t]).alias(f"_tie_{t}") for t in ties],
    )
    return tg.unionByName(ch)


def merge_if_newer(
    target: DataFrame | None,
    changes: DataFrame,
    key: str,
    version: str,
    columns: Sequence[str],
    run_col: str,
    ties: Sequence[str] = (),
    keep_from_first: Sequence[str] = (),
    updated_col: str = "_updated_at",
) -> DataFrame:
    """Type-1 merge guarded by a version column.

    Per run, the row with the greatest (``version``, ``ties``...) represents a
    key (NULL version lowest). A new key is inserted. A stored key is replaced
    only when the incoming version is strictly greater, so NULL on either side
    blocks the update. ``keep_from_first`` columns keep the value of the first
    stored row. ``updated_col`` is the run time of the row's last write.
    """
    stacked = _stack(target, changes, columns, run_col, updated_col, ties)
    neg_origin = -F.col(ORIGIN)
    neg_run = -epoch_micros(F.col(RUN))
    tie_cols = [F.col(f"_tie_{t}") for t in ties]
    row = F.struct(*[F.col(c) for c in columns if c != key], F.col(RUN).alias(RUN))
    first = F.max_by(row, F.struct(neg_origin, neg_run, F.col(version), *tie_cols))
    best = F.max_by(row, F.struct(F.col(version), neg_origin, neg_run, *tie_cols))
    picked = stacked.groupBy(key).agg(first.alias("_first"), best.alias("_best"))
    final = F.when(F.col(f"_first.{version}").isNull(), F.col("_first")).otherwise(F.col("_best"))
    out = picked.select(key, final.alias("_final"), F.col("_first").alias("_first"))
    return out.select(
        *[
            F.col(key)
            if c == key
            else (F.col(f"_first.{c}") if c in keep_from_first else F.col(f"_final.{c}")).alias(c)
            for c in columns
            if c != updated_col
        ],
        F.col(f"_final.{RUN}").alias(updated_col),
    )


def upsert_latest(
    target: DataFrame | None,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    run_col: str,
    ties: Sequence[str] = (),
    updated_col: str = "_updated_at",
) -> DataFrame:
    """Type-1 merge without a guard: the row of the latest run replaces the stored
    one unconditionally; within a run the greatest ``ties`` wins. Nothing is deleted.

    A rank filter rather than ``max_by``: columns that the caller drops are then never read.
    """
    stacked = _stack(target, changes, [c for c in columns if c != updated_col], run_col, updated_col, ties)
    newest = Window.partitionBy(key).orderBy(*[F.desc_nulls_last(c) for c in (ORIGIN, RUN, *(f"_tie_{t}" for t in ties))])
    picked = stacked.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1)
    return picked.select(*[c for c in columns if c != updated_col], F.col(RUN).alias(updated_col))


def replace_by_key(
    target: DataFrame | None,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    run_col: str,
    updated_col: str = "_updated_at",
) -> DataFrame:
    """All rows of a key in the latest run that has it replace all stored rows of
    that key; keys absent from later runs keep their rows.

    One shuffle by key and a window per key. A key's rows are the rows it has in
    each run (for order lines: the lines of one order naming one product), so a
    window group stays small however the data grows, and the input is computed
    once instead of once per side of a join.
    """
    stacked = _stack(target, changes, [c for c in columns if c != updated_col], run_col, updated_col, [])
    stamp = F.struct(F.col(ORIGIN), F.col(RUN))
    latest = F.max(stamp).over(Window.partitionBy(key))
    kept = stacked.withColumn("_latest", latest).where(stamp == F.col("_latest"))
    return kept.select(*[c for c in columns if c != updated_col], F.col(RUN).alias(updated_col))


def scd2_apply(
    history: DataFrame | None,
    changes: DataFrame,
    key: str,
    tracked: Sequence[str],
    columns: Sequence[str],
    run_col: str,
    effective_col: str,
    ties: Sequence[str] = (),
    version: str | None = None,
    surrogate: str = "product_key",
    updated_col: str = "_updated_at",
    numbered: bool = True,
    last_key: int | None = None,
) -> DataFrame:
    """Type-2 history.

    Per run, one row per key represents it (greatest ``version``, then ``ties``).
    A key with no open version is inserted; a key whose ``tracked`` columns
    differ (NULL-safe) from its open version gets that version closed
    (``end_date`` and ``updated_col`` = run time, ``is_current`` false) and a new
    open version; otherwise nothing changes, so untracked changes are dropped.
    New versions take ``effective_col`` as ``effective_date`` and surrogate keys
    that continue after the largest existing one, increasing with run then key.
    Numbering sorts and checkpoints the new versions; ``numbered=False`` leaves their
    keys NULL, for results that neither store nor return them. A ``history`` that holds only the
    open versions of some keys is enough when ``last_key``, the largest existing surrogate key, is given.

    ``columns`` are the business columns of a version (key included). After the
    per-run reduction a key has at most one row per run, so the window that
    compares consecutive versions spans a bounded number of rows per key.
    """
    biz = list(columns)
    order_cols = ([F.col(version)] if version else []) + [F.col(t) for t in ties]
    per_run = changes.select(*biz, F.col(run_col).cast("timestamp_ntz").alias(RUN), *[F.col(t) for t in ties], *(
        [F.col(version)] if version and version not in biz else []
    ))
    row = F.struct(*[F.col(c) for c in biz if c != key])
    winners = per_run.groupBy(key, RUN).agg(F.max_by(row, F.struct(*order_cols) if order_cols else F.lit(0)).alias("_w"))
    winners = winners.select(key, RUN, *[F.col(f"_w.{c}").alias(c) for c in biz if c != key])
    winners = winners.withColumn(ORIGIN, F.lit(1))

    if history is not None:
        open_rows = history.where(F.col("is_current"))
        closed_rows = history.where(~F.col("is_current"))
        opened = open_rows.select(
            *[F.col("effective_date").alias(c) if c == effective_col else F.col(c) for c in biz],
            F.col(updated_col).alias(RUN), F.lit(0).alias(ORIGIN), F.col(surrogate).alias("_old_key"),
            F.col("effective_date").alias("_old_eff"),
        )
        seq = winners.withColumn("_old_key", F.lit(None).cast("long")).withColumn(
            "_old_eff", F.lit(None).cast("timestamp_ntz")
        ).unionByName(opened)
        max_key = history.agg(F.coalesce(F.max(surrogate), F.lit(0)).alias("_max_key"))
    else:
        closed_rows = None
        seq = winners.withColumn("_old_key", F.lit(None).cast("long")).withColumn(
            "_old_eff", F.lit(None).cast("timestamp_ntz")
        )
        max_key = None

    w = Window.partitionBy(key).orderBy(F.col(ORIGIN), F.col(RUN))
    same = None
    for t in tracked:
        eq = F.col(t).eqNullSafe(F.lag(t).over(w))
        same = eq if same is None else (same & eq)
    first = F.row_number().over(w) == 1
    flagged = seq.withColumn("_new_version", first | ~same)
    versions = flagged.where(F.col("_new_version"))
    versions = versions.withColumn("_next_run", F.lead(F.col(RUN)).over(w))

    is_current = F.col("_next_run").isNull()
    inserted = versions.where(F.col(ORIGIN) == 1)
    kept_open = versions.where(F.col(ORIGIN) == 0)

    if numbered:
        # The largest existing surrogate key is one scalar, read with a single aggregate.
        if last_key is None:
            last_key = int(max_key.first()["_max_key"]) if max_key is not None else 0
        inserted = number_rows(inserted, [F.col(RUN), F.col(key)], name=surrogate, start=last_key)
    else:
        inserted = inserted.withColumn(surrogate, F.lit(None).cast("long"))

    def shape(df: DataFrame, key_col: Column, eff: Column) -> DataFrame:
        return df.select(
            key_col.cast("long").alias(surrogate),
            *[c for c in biz if c != effective_col],
            eff.alias("effective_date"),
            F.when(is_current, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("_next_run")).alias("end_date"),
            is_current.alias("is_current"),
            F.when(is_current, F.col(RUN)).otherwise(F.col("_next_run")).alias(updated_col),
        )

    new_rows = shape(inserted, F.col(surrogate), F.col(effective_col).cast("timestamp_ntz"))
    out = new_rows
    if history is not None:
        out = out.unionByName(shape(kept_open, F.col("_old_key"), F.col("_old_eff")))
        out = out.unionByName(closed_rows.select(*out.columns))
    return out
