"""Generic operators on small frames built in the test, including odd rows."""

from __future__ import annotations

import datetime as dt
import gc
import glob
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratum.functions import half_up_ratio, is_blank, is_email, mean_half_up, minutes_between
from stratum.operators.joins import join_spread
from stratum.operators.latest import earliest_per_key, latest_per_key
from stratum.operators.numbering import ntile, number_rows
from stratum.sources import ensure_table, register_view, scan_table
from tests.plans import plan_text


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 7, 13, 60])
def test_distributed_ntile_equals_builtin(spark, n):
    # Ties on the score are broken by the key, so the order is total.
    df = spark.createDataFrame([(i, (i * 7) % 5) for i in range(n)], "k long, score int")
    got = {r["k"]: r["t"] for r in ntile(df, [F.col("score"), F.col("k")], 5, "t").collect()}
    want = {
        r["k"]: r["t"]
        for r in df.withColumn("t", F.ntile(5).over(Window.orderBy("score", "k"))).collect()
    }
    assert got == want


def test_seven_tied_customers_get_tiles_in_key_order(spark):
    df = spark.createDataFrame([(f"c{i}", 1) for i in range(7)], "customer_id string, score int")
    got = [r["t"] for r in ntile(df, [F.col("score"), F.col("customer_id")], 5, "t").orderBy("customer_id").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_numbering_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumn("g", (F.col("id") * 7919) % 101)
    a = {r["id"]: r["n"] for r in number_rows(df, [F.col("g"), F.col("id")], "n", start=10).collect()}
    b = {r["id"]: r["n"] for r in number_rows(df.repartition(13), [F.col("g"), F.col("id")], "n", start=10, partitions=3).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(11, 5011))


def test_latest_and_earliest_per_key_with_nulls(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        ("a", None, "f1"),
        ("a", t, "f2"),
        ("a", t, "f3"),
        ("b", None, "f4"),
        ("c", t + dt.timedelta(days=1), "f5"),
        ("c", t, "f6"),
    ]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, f string")
    latest = {r["k"]: r["f"] for r in latest_per_key(df, ["k"], [F.col("ts"), F.col("f")]).collect()}
    assert latest == {"a": "f3", "b": "f4", "c": "f5"}
    earliest = {r["k"]: r["f"] for r in earliest_per_key(df.where("ts is not null"), ["k"], [F.col("ts"), F.col("f")]).collect()}
    assert earliest == {"a": "f2", "c": "f6"}


def test_hot_key_is_combined_before_the_shuffle(spark):
    # One key holds most rows; each task has to keep only its best row before exchanging.
    df = spark.range(0, 20000).select(F.when(F.col("id") % 10 < 8, F.lit(0)).otherwise(F.col("id")).alias("k"), "id")
    tree = plan_text(latest_per_key(df, ["k"], [F.col("id")]), "simple")
    assert "WindowGroupLimit" in tree.split("Exchange")[-1]


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (15, 10), (-15, 10), (1, 3), (2, 3), (0, 5)], "s long, n long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("s"), F.col("n"))).collect()]
    assert got == [1, -1, 2, -2, 0, 1, 0]
    # sums of cents and counts: 25.00/2, 25.05/2, 0.25/2, -0.75/2, 1.50/10, 0/5
    cents = spark.createDataFrame([(2500, 2), (2505, 2), (25, 2), (-75, 2), (150, 10), (0, 5)], "s long, n long")
    means = [r[0] for r in cents.select(mean_half_up(F.col("s"), F.col("n"), 2, 1)).collect()]
    assert means == [12.5, 12.5, 0.1, -0.4, 0.2, 0.0]


def test_minutes_truncate_toward_zero(spark):
    base = dt.datetime(2025, 1, 1, 0, 0, 50)
    rows = [(base, base + dt.timedelta(seconds=20)), (base, base - dt.timedelta(seconds=90)),
            (base, base + dt.timedelta(minutes=61)), (base, None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [0, -1, 61, None]


def test_blank_and_email_rules(spark):
    # Made-up form values for the test.
    vals = [None, "", " \t\n", " ", "　", "x", "a@b.co", "a@b", "a b@c.de", "a@b.co\n", "@b.co", "a@.co", "a@b."]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    out = df.select(is_blank("v").alias("blank"), is_email("v").alias("email")).collect()
    assert [r["blank"] for r in out] == [True, True, True, True, True] + [False] * 8
    assert [r["email"] for r in out] == [False] * 6 + [True] + [False] * 6


def test_catalog_helpers(spark, tmp_dir):
    name = "stratum_test_contacts"
    created = ensure_table(spark, name, "id BIGINT, full_name STRING NOT NULL", f"{tmp_dir}/contacts")
    assert created and not ensure_table(spark, name, "id BIGINT, full_name STRING NOT NULL", f"{tmp_dir}/contacts")
    spark.sql(f"INSERT INTO {name} VALUES (1, 'Ann')")
    assert scan_table(spark, name).count() == 1
    register_view(spark.range(3), "stratum_three")
    assert spark.sql("select count(*) from stratum_three").first()[0] == 3
    spark.sql(f"DROP TABLE {name}")


def test_insert_with_default_and_describe(spark, tmp_dir):
    from stratum.sources import describe_table, insert_rows, set_column_default

    name = "stratum_test_defaults"
    ensure_table(spark, name, "id BIGINT, note STRING NOT NULL, created_at TIMESTAMP_NTZ", f"{tmp_dir}/defaults")
    set_column_default(spark, name, "created_at", "TIMESTAMP_NTZ'2025-01-01 00:00:00'")
    insert_rows(spark.createDataFrame([(1, "hi")], "id long, note string"), name)
    row = scan_table(spark, name).first()
    assert (row["id"], row["note"], row["created_at"]) == (1, "hi", dt.datetime(2025, 1, 1))
    assert "note" in {r["col_name"] for r in describe_table(spark, name).collect()}
    spark.sql(f"DROP TABLE {name}")


def test_hot_key_of_a_large_dimension_is_dealt_over_tasks(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.col("id").cast("string"))
    rows = spark.range(3000).select(key.alias("k"), "id")
    dim = spark.createDataFrame([("hot", 1)] + [(str(i), i) for i in range(0, 3000, 2)], "k string, v int")
    joined = join_spread(rows, dim, "k", hot_rows=500, parts=8, max_broadcast_rows=10)
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, rows.join(dim, "k", "left").collect()), key=str)
    assert "_part" in plan_text(joined) and joined.columns == ["k", "id", "v"]
    assert "BroadcastHashJoin" in plan_text(join_spread(rows, dim, "k"), "simple")


def test_numbering_leaves_no_checkpoint_files(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(glob.glob(f"{folder}/rdd-*"))
    new = lambda: set(glob.glob(f"{folder}/rdd-*")) - before
    numbered = number_rows(spark.range(100), [F.col("id")])
    assert numbered.count() == 100 and new()
    del numbered
    for _ in range(40):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        if not new():
            break
        time.sleep(0.5)
    assert not new()
