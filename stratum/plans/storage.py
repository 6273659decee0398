"""Storage details of the tables the jobs write.

Writes the trips bronze table and the shop's bronze orders (partitioned by
ingest date, as the daily job does) into a fresh folder, then reports for each
table its format, location, file count, bytes, rows, partition columns and
schema. The numbers come from a distributed scan of file metadata, not from
listing files on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans import commerce, trips
from stratum.sources import read_table, table_detail, write_overwrite


def write_and_describe(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Write the trips bronze table and the partitioned bronze orders under ``warehouse`` and describe both."""
    base = warehouse.rstrip("/")
    tables = {
        "trips_bronze": (f"{base}/bronze/yellow_trips_raw", trips.bronze(read_table(spark, data_dir, "trip_records")), []),
        "bronze_orders": (
            f"{base}/bronze/orders",
            commerce.backfill_bronze(spark, data_dir, "shop_orders").select(*commerce.BRONZE_ORDER_COLUMNS),
            ["_ingest_date"],
        ),
    }
    out = None
    for name, (path, df, parts) in tables.items():
        write_overwrite(df, path, partition_by=parts)
        detail = table_detail(spark, name, path).withColumn(
            "partition_columns", F.array(*[F.lit(p) for p in parts]).cast("array<string>")
        )
        out = detail if out is None else out.unionByName(detail)
    return out


def table_storage_detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from stratum.session import new_work_dir

    return write_and_describe(spark, data_dir, new_work_dir(spark, "storage"))
