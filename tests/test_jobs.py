"""Streaming ingest and whole jobs: reference SQL, restarts and replays."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratum.operators.merge import scd2_apply
from stratum.plans import commerce, commerce_job, commerce_sql, trips, trips_sql, webhook_job, webhooks_sql
from stratum.streaming.keyed import merge_batch, read_keyed
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "query,sql",
    [
        (commerce_job.landing_inventory_report, commerce_sql.COMMERCE_LANDING_INVENTORY),
        (trips.batch_job_report, trips_sql.TRIPS_BATCH_JOB),
    ],
    ids=["inventory", "trips_job"],
)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, which, query, sql):
    d = f"{data_root}/{which}"
    assert_same_rows(query(spark, d), sql, d)


@pytest.mark.parametrize(
    "query,sql",
    [
        (commerce_job.bronze_orders_report, commerce_sql.BRONZE_ORDERS_INGEST),
        (commerce_job.bronze_customers_report, commerce_sql.BRONZE_CUSTOMERS_INGEST),
        (commerce_job.bronze_products_report, commerce_sql.BRONZE_PRODUCTS_INGEST),
    ],
    ids=["orders", "customers", "products"],
)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_bronze_matches_reference_sql_and_has_the_time_of_its_run(spark, data_root, which, query, sql):
    d, before = f"{data_root}/{which}", commerce_job.run_time()
    bronze = query(spark, d)
    assert_same_rows(bronze.drop("_ingest_timestamp", "_ingest_date"), sql, d)
    ((stamp, day),) = bronze.select("_ingest_timestamp", "_ingest_date").distinct().collect()
    assert before <= stamp <= commerce_job.run_time() and day == stamp.date()


@pytest.fixture(scope="module")
def tables_in_parts(spark, data_root):
    """The tables as folders of several part files instead of single files."""
    folder = tempfile.mkdtemp(prefix="stratum-parts-")
    for table in ("shop_customers", "shop_orders", "shop_products", "webhook_requests"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_bronze_customers_reads_a_table_in_parts(spark, data_root, tables_in_parts):
    got = commerce_job.bronze_customers_report(spark, tables_in_parts).drop("_ingest_timestamp", "_ingest_date")
    assert_same_rows(got, commerce_sql.BRONZE_CUSTOMERS_INGEST, f"{data_root}/sf0.001")


def test_bronze_orders_reads_a_table_in_parts(spark, data_root, tables_in_parts):
    got = commerce_job.bronze_orders_report(spark, tables_in_parts).drop("_ingest_timestamp", "_ingest_date")
    assert_same_rows(got, commerce_sql.BRONZE_ORDERS_INGEST, f"{data_root}/sf0.001")


def test_bronze_products_reads_a_table_in_parts(spark, data_root, tables_in_parts):
    got = commerce_job.bronze_products_report(spark, tables_in_parts).drop("_ingest_timestamp", "_ingest_date")
    assert_same_rows(got, commerce_sql.BRONZE_PRODUCTS_INGEST, f"{data_root}/sf0.001")


def test_daily_job_reads_tables_in_parts(spark, data_root, tables_in_parts):
    assert_same_rows(commerce_job.daily_job_report(spark, tables_in_parts), commerce_sql.COMMERCE_DAILY_JOB, f"{data_root}/sf0.001")


def test_webhook_job_reads_a_table_in_parts(spark, data_root, tables_in_parts):
    assert_same_rows(webhook_job.webhook_job_report(spark, tables_in_parts), webhooks_sql.WEBHOOK_STREAM_JOB, f"{data_root}/sf0.001")


def test_json_files_are_read_once_each(spark, data_root, tmp_dir):
    """A shop's delivery: one JSON file for each record."""
    landing, tables, n = f"{tmp_dir}/landing", {"orders": "shop_orders", "customers": "shop_customers", "products": "shop_products"}, 6

    def land(first):
        for entity, table in tables.items():
            os.makedirs(f"{landing}/{entity}", exist_ok=True)
            rows = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").drop("source_file", "landed_at").dropDuplicates([f"{entity[:-1]}_id"])
            for i, row in enumerate(rows.orderBy(f"{entity[:-1]}_id").limit(first + n).toJSON().collect()[first:]):
                with open(f"{landing}/{entity}/{first + i}.json", "w") as file:
                    file.write(row.replace(",", ",\n", 1))

    for runs in (1, 2):
        land(runs * n - n)
        counts = {}
        for _ in range(runs):  # the last time with nothing new
            counts = {r["table_name"]: r["row_count"] for r in commerce_job.run_daily_job(spark, landing, f"{tmp_dir}/wh", fmt="json").collect()}
        for name in ("bronze_orders_ingest", "bronze_customers_ingest", "bronze_products_ingest", "silver_customers", "silver_orders", "silver_products_scd2"):
            assert counts[name] == runs * n, name
    assert commerce_job.current_silver(spark, f"{tmp_dir}/wh/silver/orders").where("total > 0 and order_date is not null").count() == 2 * n


def written(table, files={}):
    """Partitions of a table that have new files since the last call."""
    now = {f for f in glob.glob(f"{table}/*/*.parquet")}
    new, files[table] = now - files.get(table, set()), now
    return {f.split("/")[-2] for f in new}


def test_small_batch_leaves_other_partitions_unwritten(spark, tmp_dir):
    table, schema = f"{tmp_dir}/t", "id int, day int, v string"

    def merge(target, batch):
        return batch if target is None else target.join(batch, "id", "left_anti").unionByName(batch)

    def land(rows, number):
        merge_batch(spark, table, spark.createDataFrame(rows, schema), number, merge, "id", "day", F.col("day"), stream="s")
        return written(table)

    land([(1, 1, "a"), (2, 1, "a"), (3, 2, "a"), (4, 3, "a"), (5, None, "a")], 0)
    assert land([(3, 4, "b")], 1) == {"day=2", "day=4"}  # moves to another day and leaves its old one empty
    assert land([(5, None, "c"), (6, 1, "c")], 2) == {"day=1", "day=__HIVE_DEFAULT_PARTITION__"}
    land([(5, None, "c"), (6, 1, "c")], 2)
    rows = sorted((r.id, r.day, r.v) for r in read_keyed(spark, table, "id", "day").collect())
    assert rows == [(1, 1, "a"), (2, 1, "a"), (3, 4, "b"), (4, 3, "a"), (5, None, "c"), (6, 1, "c")]


def test_few_customers_touch_few_buckets(spark, sf_dir, tmp_dir):
    bronze, table = commerce.backfill_bronze(spark, sf_dir, "shop_customers"), f"{tmp_dir}/customers"
    merge = lambda target, batch: commerce.merge_customers(target.drop("_is_current") if target is not None else None, batch)
    merge_batch(spark, table, bronze, 0, merge, "customer_id")
    assert len(written(table)) > 20
    some = bronze.select("customer_id").distinct().orderBy("customer_id").limit(5)
    merge_batch(spark, table, bronze.join(some, "customer_id"), 1, merge, "customer_id")
    assert 1 <= len(written(table)) <= 5


def test_closed_versions_are_never_written_again(spark, tmp_dir):
    # Made-up product files for the test: each changes one price.
    t = lambda day: dt.datetime(2025, 1, day)
    columns = "product_id string, price decimal(10,2), stock_quantity int, at timestamp_ntz"

    def merge(opened, changes):
        last = read_keyed(spark, f"{tmp_dir}/p", "product_id", closed=False).agg(F.max("product_key")).first()[0] if opened is not None else 0
        return scd2_apply(opened, changes, "product_id", ["price"], ["product_id", "price", "stock_quantity", "at"], "at", "at", last_key=last)

    closed = []
    for number, rows in enumerate([[("a", 1, 1, t(1)), ("b", 1, 1, t(1))], [("a", 2, 1, t(2))], [("a", 3, 1, t(3)), ("c", 1, 1, t(3))], [("b", 1, 9, t(4))]]):
        batch = spark.createDataFrame([(p, Decimal(price), stock, at) for p, price, stock, at in rows], columns)
        for _ in range(2):  # each batch is repeated, as after a failure
            merge_batch(spark, f"{tmp_dir}/p", batch, number, merge, "product_id", current="is_current")
        closed.append({f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_dir}/p_closed/*/*.parquet")})
    assert closed[3].items() >= closed[2].items() and len(closed[3]) == 2
    got = sorted((r.product_id, int(r.price), r.product_key, r.is_current) for r in read_keyed(spark, f"{tmp_dir}/p", "product_id").collect())
    assert got == [("a", 1, 1, False), ("a", 2, 3, False), ("a", 3, 4, True), ("b", 1, 2, True), ("c", 1, 5, True)]


def test_daily_job_counts_and_rerun(spark, sf_dir):
    wh = tempfile.mkdtemp(prefix="stratum-job-")
    first = commerce_job.run_daily_job(spark, sf_dir, wh)
    assert_same_rows(first, commerce_sql.COMMERCE_DAILY_JOB, sf_dir)
    silver_before = commerce_job.current_silver(spark, f"{wh}/silver/orders").collect()
    again = commerce_job.run_daily_job(spark, sf_dir, wh)
    assert sorted(first.collect()) == sorted(again.collect())
    assert sorted(silver_before) == sorted(commerce_job.current_silver(spark, f"{wh}/silver/orders").collect())


def test_webhook_job_counts_and_rerun(spark, sf_dir):
    wh = tempfile.mkdtemp(prefix="stratum-wh-")
    first = webhook_job.run_webhook_job(spark, sf_dir, wh, "webhook_requests.parquet")
    assert_same_rows(first, webhooks_sql.WEBHOOK_STREAM_JOB, sf_dir)
    again = webhook_job.run_webhook_job(spark, sf_dir, wh, "webhook_requests.parquet")
    assert sorted(first.collect()) == sorted(again.collect())


def test_bronze_restart_reads_only_new_files(spark, sf_dir):
    """Land, drain, land more, drain, drain with nothing new."""
    landing = tempfile.mkdtemp(prefix="stratum-landing-")
    wh = tempfile.mkdtemp(prefix="stratum-wh-")
    orders = spark.read.parquet(f"{sf_dir}/shop_orders.parquet")
    cut = dt.datetime(2025, 8, 1)
    orders.where(F.col("landed_at") < F.lit(cut)).write.mode("append").parquet(landing)
    commerce_job.ingest_bronze(spark, landing, "orders", wh)
    n1 = spark.read.parquet(f"{wh}/bronze/orders").count()
    # more files land in the same folder; the stream resumes from its checkpoint
    orders.where(F.col("landed_at") >= F.lit(cut)).write.mode("append").parquet(landing)
    commerce_job.ingest_bronze(spark, landing, "orders", wh)
    n2 = spark.read.parquet(f"{wh}/bronze/orders").count()
    commerce_job.ingest_bronze(spark, landing, "orders", wh)
    n3 = spark.read.parquet(f"{wh}/bronze/orders").count()
    assert 0 < n1 < n2 == n3 == orders.select("source_file").distinct().count()


def test_folder_inventory_lists_paths_only(spark, tmp_dir):
    root = f"{tmp_dir}/landing"
    for entity, n in (("orders", 12), ("customers", 3)):
        os.makedirs(f"{root}/{entity}", exist_ok=True)
        for i in range(n):
            with open(f"{root}/{entity}/rec_{i:03d}.json", "w") as fh:
                fh.write("{}")
    got = {r["entity"]: r for r in commerce_job.folder_inventory(spark, root, ["orders", "customers", "products"]).collect()}
    assert (got["orders"]["file_count"], got["customers"]["file_count"], got["products"]["file_count"]) == (12, 3, 0)
    assert got["all"]["file_count"] == 15
    assert [p.rsplit("/", 1)[1] for p in got["orders"]["first_files"]] == [f"rec_{i:03d}.json" for i in range(10)]


def test_inventory_top_n_is_partial_before_the_shuffle(spark, sf_dir):
    from tests.plans import plan_text

    assert "WindowGroupLimit" in plan_text(commerce_job.landing_inventory(spark, sf_dir))


def test_daily_job_in_two_landings_equals_one_pass(spark, sf_dir, tmp_dir):
    """Land the files that arrived before a cut, run; land the rest, run again."""
    cut = dt.datetime(2025, 9, 1)
    folders = {e: f"{tmp_dir}/landing/{e}" for e in ("orders", "customers", "products")}
    tables = {"orders": "shop_orders", "customers": "shop_customers", "products": "shop_products"}
    wh = f"{tmp_dir}/wh"
    for step in (F.col("landed_at") < F.lit(cut), F.col("landed_at") >= F.lit(cut)):
        for entity, table in tables.items():
            spark.read.parquet(f"{sf_dir}/{table}.parquet").where(step).write.mode("append").parquet(folders[entity])
        commerce_job.run_daily_job(spark, folders, wh)
    expected = {
        "customers": commerce.silver_customers_table(spark, sf_dir),
        "orders": commerce.silver_orders_table(spark, sf_dir),
        "order_items": commerce.silver_order_items_table(spark, sf_dir),
        "products": commerce.product_history_table(spark, sf_dir),
    }
    for name, want in expected.items():
        got = commerce_job.current_silver(spark, f"{wh}/silver/{name}").select(*want.columns)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str), name


def test_repeated_batch_counts_once(spark, tmp_dir):
    def merge(target, batch):
        return batch if target is None else target.unionByName(batch)

    table = f"{tmp_dir}/t"
    for stream, batch_id, low in (("old", 0, 0), ("old", 1, 10), ("old", 1, 10), ("new", 0, 20), ("new", 0, 20)):
        merge_batch(spark, table, spark.range(low, low + 10), batch_id, merge, "id", stream=stream)
    ids = lambda: sorted(r.id for r in read_keyed(spark, table, "id").collect())
    assert ids() == list(range(30))

    # The job stops after it merged and before all partitions were put in place: the repeated batch mends them.
    pending = [r[0] for r in spark.read.parquet(f"{table}_pending").select("_bucket").distinct().collect()]
    for bucket in pending[:3]:
        os.replace(f"{table}/_bucket={bucket}", f"{tmp_dir}/{bucket}")
    assert ids() != list(range(30))
    merge_batch(spark, table, spark.range(20, 30), 0, merge, "id", stream="new")
    assert ids() == list(range(30))


def test_registered_trip_job_leaves_its_layers(spark, sf_dir):
    first = sorted(trips.batch_job_report(spark, sf_dir).collect())
    assert {"trips_bronze", "trips_silver", "trips_gold"} <= {r[0] for r in spark.sql("SHOW SCHEMAS").collect()}
    assert sorted(trips.batch_job_report(spark, sf_dir).collect()) == first


def test_trip_job_creates_layers_and_reruns_to_the_same_tables(spark, sf_dir, tmp_dir):
    first = sorted(trips.run_batch_job(spark, sf_dir, f"{tmp_dir}/wh", namespace_prefix="tripstest").collect())
    schemas = {r[0] for r in spark.sql("SHOW SCHEMAS").collect()}
    assert {"tripstest_bronze", "tripstest_silver", "tripstest_gold"} <= schemas
    assert spark.table("tripstest_gold.daily_trip_summary").count() == dict(first)["trips_daily_summary"]
    again = sorted(trips.run_batch_job(spark, sf_dir, f"{tmp_dir}/wh", namespace_prefix="tripstest").collect())
    assert first == again


def test_backlog_in_bounded_micro_batches_gives_the_same_bronze(spark, sf_dir, tmp_dir):
    landing = f"{tmp_dir}/landing"
    products = spark.read.parquet(f"{sf_dir}/shop_products.parquet")
    # land the files in four deliveries, so the stream sees four landing files
    for low, high in ((dt.datetime(2000, 1, 1), dt.datetime(2025, 3, 1)), (dt.datetime(2025, 3, 1), dt.datetime(2025, 6, 1)),
                      (dt.datetime(2025, 6, 1), dt.datetime(2025, 9, 1)), (dt.datetime(2025, 9, 1), dt.datetime(2100, 1, 1))):
        products.where((F.col("landed_at") >= F.lit(low)) & (F.col("landed_at") < F.lit(high))).write.mode("append").parquet(landing)
    commerce_job.ingest_bronze(spark, landing, "products", f"{tmp_dir}/a", now=dt.datetime(2026, 1, 1))
    commerce_job.ingest_bronze(spark, landing, "products", f"{tmp_dir}/b", now=dt.datetime(2026, 1, 1), max_files_per_trigger=1)
    a = commerce_job.bronze_rows(spark, f"{tmp_dir}/a/bronze/products", "products")
    b = commerce_job.bronze_rows(spark, f"{tmp_dir}/b/bronze/products", "products")
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_storage_detail_agrees_with_the_written_tables(spark, sf_dir, tmp_dir):
    from stratum.plans import storage

    detail = {r["table_name"]: r for r in storage.write_and_describe(spark, sf_dir, f"{tmp_dir}/wh").collect()}
    trips_rows = spark.read.parquet(f"{sf_dir}/trip_records.parquet").count()
    files = spark.read.parquet(f"{sf_dir}/shop_orders.parquet").select("source_file").distinct().count()
    assert detail["trips_bronze"]["num_rows"] == trips_rows
    assert detail["bronze_orders"]["num_rows"] == files
    assert detail["bronze_orders"]["partition_columns"] == ["_ingest_date"]
    for name, row in detail.items():
        on_disk = spark.read.parquet(row["location"]).inputFiles()
        assert row["num_files"] == len(on_disk)
        assert row["size_in_bytes"] == sum(os.path.getsize(f.removeprefix("file:")) for f in on_disk)
