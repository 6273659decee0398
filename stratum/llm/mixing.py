"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mixture times the size
of the mixture, over its own size. Each document draws its number of copies from the Poisson
distribution with that mean, by inverting the distribution at a uniform number made from
a hash of its content and the seed. The draw needs no state and no second pass, is the same on
every run and after any lost task, and does not depend on partitions. The copies are then
shuffled globally by another hash.

Without explicit weights, shares are proportional to ``size ** temper``: below 1, small
sources gain and large ones give way. Sizes are measured in UTF-8 bytes of text, plus one per row.

Defined cases: null sources are one source of their own; a source without weight gets none
of the mixture; repeated rows draw as one and are repeated alike; an empty table stays
empty; all columns are kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.joins import broadcast_if_small
from stratum.session import checkpoint_root

TEMPER = 0.7
SEED = 17
#: Up to so many sources are broadcast to their documents; more are joined by shuffle.
BROADCAST_SOURCES = 100_000


def source_rates(
    documents: DataFrame, weights: Mapping[str, float] | None, epochs: float, temper: float, source_col: str, text_col: str
) -> DataFrame:
    """source, size, share and rate (mean copies of each of its documents)."""
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + 1
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(temper)))
    else:
        given = documents.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        weighted = sizes.join(given, sizes["source"].eqNullSafe(given["source"]), "left").select(
            sizes["source"], "size", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    totals = weighted.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights"))
    share = F.when(F.col("weights") > 0, F.col("weight") / F.col("weights")).otherwise(0.0)
    return weighted.join(F.broadcast(totals), F.lit(True)).select(
        "source", "size", share.alias("share"), (share * epochs * F.col("all") / F.col("size")).alias("rate")
    )


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2 ... copies, until less than about 1e-15 is left."""
    most = F.ceil(rate + 9 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.lit(0.0).alias("log_factorial"), F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_factorial = state["log_factorial"] + F.when(k > 0, F.log(F.greatest(k, F.lit(1)).cast("double"))).otherwise(0.0)
        total = state["sum"] + F.exp(k * F.log(rate) - rate - log_factorial)
        return F.struct(log_factorial.alias("log_factorial"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(0), most), start, add, lambda state: state["steps"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) from a hash: its upper 53 bits."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / F.lit(float(2**53))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
    temper: float = TEMPER,
    seed: int = SEED,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The mixture, shuffled: all columns of ``documents``, each row as often as it was drawn.

    ``epochs`` is the size of the mixture as a multiple of the input.
    """
    columns = [F.col(f"`{name}`") for name in documents.columns]
    checkpoint_root(documents.sparkSession)
    rates = source_rates(documents, weights, epochs, temper, source_col, text_col).checkpoint()
    steps = broadcast_if_small(rates.select("source", poisson_steps(F.col("rate")).alias("steps")), BROADCAST_SOURCES)
    drawn = uniform(F.lit(seed), *[F.col(f"`{name}`") for name, kind in documents.dtypes if "map<" not in kind])
    rows = documents.select(F.struct(*columns).alias("document"), F.col(source_col).alias("of"), drawn.alias("u"))
    joined = rows.join(steps, rows["of"].eqNullSafe(steps["source"]))
    copies = F.size(F.filter("steps", lambda p: p <= F.col("u")))
    repeated = joined.select("document", "u", copies.alias("copies")).where("copies > 0").select(
        "document", "u", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    )
    order = F.xxhash64(F.lit(seed + 1), "u", "copy")
    return repeated.withColumn("order", order).orderBy("order").select("document.*")
