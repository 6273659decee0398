"""Source mixing: exact inversion, target shares, repeatability and odd rows."""

import math

from pyspark.sql import functions as F

from stratum.llm.mixing import mix_sources, poisson_steps, source_rates

DOCS = "doc_id long, text string, source string, copies int"


def test_steps_are_the_poisson_distribution(spark):
    rates = [0.0, 0.01, 0.5, 3.0, 40.0, 2000.0]
    df = spark.createDataFrame([(r,) for r in rates], "rate double").select("rate", poisson_steps(F.col("rate")).alias("steps"))
    for rate, steps in df.collect():
        total = 0.0
        for k, step in enumerate(steps):
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else float(k == 0)
            assert abs(step - total) < 1e-9
        assert steps[-1] > 1 - 1e-9


def test_shares_reach_the_weights_and_runs_repeat(spark):
    rows = [(i, "word " * 10, "big" if i % 10 else "small", 0) for i in range(20_000)] + [(-1, None, None, None)]
    df = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(df, {"big": 1.0, "small": 1.0, "absent": 3.0}, epochs=1.0)
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert None not in n and mixed.columns == df.columns
    assert abs(n["big"] - 10_000) < 500 and abs(n["small"] - 10_000) < 900
    again = mix_sources(df.repartition(7), {"big": 1.0, "small": 1.0}, epochs=1.0)
    assert sorted(r.doc_id for r in again.collect()) == sorted(r.doc_id for r in mixed.collect())
    order = [r.doc_id for r in mixed.limit(500).collect()]
    assert order != sorted(order)


def test_tempered_shares_and_odd_rows(spark):
    rows = [(1, None, None, 0), (2, "", "a", 0), (2, "", "a", 0), (3, "x" * 100_000, "b", None)]
    df = spark.createDataFrame(rows, DOCS)
    rates = {r.source: r.rate for r in source_rates(df, None, 1.0, 0.5, "source", "text").collect()}
    assert rates[None] > rates["a"] > rates["b"] > 0
    assert {r.doc_id for r in mix_sources(df).collect()} <= {1, 2, 3}
    assert mix_sources(df.limit(0)).collect() == []
