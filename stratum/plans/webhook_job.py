"""The whole webhook path as restartable streams.

1. New request files are read once. Refused requests go to a rejects table;
   accepted ones are landed as JSON envelope lines under one folder per entity
   (``prefix=orders``, ``prefix=customers``, ...), many envelopes per file.
2. A JSON file stream over the landed ``orders`` envelopes appends bronze rows
   with ingest audit columns, partitioned by ingest date.
3. A bronze stream feeds silver orders (first event per order) and silver items.
   The orders seen so far are state of the stream, which never expires: a batch
   looks up its own orders only, and a restart carries on from the checkpoint.
4. The three marts are rebuilt from silver.

Every file sink commits through its metadata log, so a second run with no new
requests adds no rows anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.plans import webhooks
from stratum.sources import write_overwrite
from stratum.streaming.first import STATE_ON_DISK, first_per_key
from stratum.streaming.ingest import drain_to_table, landed_source, landed_stream


def _land(spark: SparkSession, requests_folder: str, file_glob: str | None, base: str) -> None:
    path, options = landed_source(requests_folder, file_glob)
    requests = landed_stream(spark, requests_folder, spark.read.options(**options).parquet(path).schema, file_glob)
    drain_to_table(webhooks.rejects(requests), f"{base}/rejects", f"{base}/_checkpoints/rejects")
    lines = webhooks.envelopes(requests).select(F.col("envelope").alias("value"), "prefix")
    drain_to_table(lines, f"{base}/landing", f"{base}/_checkpoints/landing", partition_by=["prefix"], fmt="text")


def _bronze(spark: SparkSession, base: str) -> None:
    schema = T.StructType([*webhooks.ENVELOPE_SCHEMA.fields, T.StructField("prefix", T.StringType())])
    landed = spark.readStream.format("json").schema(schema).load(f"{base}/landing")
    orders = landed.where(F.col("prefix") == F.lit(webhooks.PREFIXES["order"])).drop("prefix")
    now = F.current_timestamp().cast("timestamp_ntz")
    bronze = orders.select(
        "*",
        now.alias("_ingest_timestamp"),
        F.to_date(now).alias("_ingest_date"),
        F.col("_metadata.file_path").alias("_source_file"),
    )
    drain_to_table(bronze, f"{base}/bronze", f"{base}/_checkpoints/bronze", partition_by=["_ingest_date"])


def _silver(spark: SparkSession, base: str) -> None:
    bronze_schema = spark.read.parquet(f"{base}/bronze").schema
    headers = webhooks.order_headers(landed_stream(spark, f"{base}/bronze", bronze_schema))
    firsts = first_per_key(headers, "order_id", ["received_at", "_source_file"]).select(*webhooks.ORDER_COLUMNS)
    drain_to_table(firsts, f"{base}/silver_orders", f"{base}/_checkpoints/silver_orders", settings=STATE_ON_DISK)
    items = webhooks.order_items(landed_stream(spark, f"{base}/bronze", bronze_schema))
    drain_to_table(items, f"{base}/silver_order_items", f"{base}/_checkpoints/silver_order_items")


def run_webhook_job(spark: SparkSession, requests_folder: str, warehouse: str, file_glob: str | None = None) -> DataFrame:
    """Run every stage in order; returns (table_name, row_count) per table written."""
    base = warehouse.rstrip("/")
    _land(spark, requests_folder, file_glob, base)
    _bronze(spark, base)
    _silver(spark, base)
    orders = spark.read.parquet(f"{base}/silver_orders")
    items = spark.read.parquet(f"{base}/silver_order_items")
    marts = {
        "webhook_daily_sales": webhooks.daily_sales(orders),
        "webhook_sales_by_country": webhooks.sales_by_country(orders),
        "webhook_product_sales": webhooks.product_sales(items),
    }
    for name, df in marts.items():
        write_overwrite(df, f"{base}/{name}")
    tables = {
        "webhook_rejects": spark.read.parquet(f"{base}/rejects"),
        "webhook_envelopes": spark.read.text(f"{base}/landing"),
        "webhook_bronze": spark.read.parquet(f"{base}/bronze"),
        "webhook_orders": orders,
        "webhook_order_items": items,
        **{name: spark.read.parquet(f"{base}/{name}") for name in marts},
    }
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def webhook_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from stratum.session import new_work_dir

    return run_webhook_job(spark, data_dir, new_work_dir(spark, "webhooks"), "webhook_requests.parquet")
