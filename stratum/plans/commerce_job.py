"""The shop's daily job: landing inventory, streaming bronze ingest, silver change
merges, then gold mart rebuilds.

Every stage is restartable. Bronze streams remember the files they read; silver
streams remember the bronze rows they merged, and a repeated micro-batch counts
once; gold marts are rebuilt from the silver tables. Running the
job again with no new files reads nothing new, changes no silver table and
rebuilds the same marts.

Bronze stamps every row with the time of the run that read its file. The silver
merges go by the day each file landed instead (``commerce.run_of_landing``), so a first
run over a backlog of landed files reproduces the history of daily loads.

Landed files are Parquet tables or, as a shop delivers them, JSON files of one record each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.timefn import date_key
from stratum.plans import commerce
from stratum.sources import read_table, write_overwrite
from stratum.streaming.ingest import ingest_files, landed_source, landed_stream
from stratum.streaming.keyed import merge_batch, read_keyed

# Landing entities and the landed table (or folder) holding their files.
ENTITIES = {"orders": "shop_orders", "customers": "shop_customers", "products": "shop_products"}
FIRST_FILES = 10


# ---------------------------------------------------------------- landing inventory


def file_inventory(spark: SparkSession, files: DataFrame, entities: list[str], first_n: int = FIRST_FILES) -> DataFrame:
    """Per entity: number of distinct files and the ``first_n`` smallest names; plus an ``all`` row.

    ``files`` has columns (entity, source_file). The first names come from a
    ``row_number() <= n`` filter, which Spark runs as a partial top-n in every task
    before the shuffle, so an entity holding most of the files costs no more than
    n rows per task; the counts are a plain aggregate.
    """
    distinct_files = files.where(F.col("source_file").isNotNull()).select("entity", "source_file").distinct()
    counts = distinct_files.groupBy("entity").agg(F.count(F.lit(1)).alias("file_count"))
    w = Window.partitionBy("entity").orderBy("source_file")
    firsts = (
        distinct_files.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= first_n)
        .groupBy("entity")
        .agg(F.array_sort(F.collect_list("source_file")).alias("first_files"))
    )
    names = spark.createDataFrame([(e,) for e in entities], "entity string")
    per_entity = names.join(counts, "entity", "left").join(firsts, "entity", "left").select(
        "entity",
        F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
        F.coalesce("first_files", F.array().cast("array<string>")).alias("first_files"),
    )
    total = per_entity.agg(F.sum("file_count").cast("long").alias("file_count")).select(
        F.lit("all").alias("entity"), "file_count", F.array().cast("array<string>").alias("first_files")
    )
    return per_entity.unionByName(total)


def landing_inventory(spark: SparkSession, data_dir: str, entities: dict[str, str] = ENTITIES, first_n: int = FIRST_FILES) -> DataFrame:
    """Inventory of landed tables: each distinct ``source_file`` value is one landed file."""
    files = None
    for entity, table in entities.items():
        part = read_table(spark, data_dir, table).select(F.lit(entity).alias("entity"), F.col("source_file"))
        files = part if files is None else files.unionByName(part)
    return file_inventory(spark, files, list(entities), first_n)


def folder_inventory(spark: SparkSession, landing_root: str, entities: list[str], first_n: int = FIRST_FILES) -> DataFrame:
    """The same inventory for landing folders (``<root>/<entity>/...``), listed through the
    ``binaryFile`` source: only paths are read, never file content. A missing folder counts 0."""
    files = None
    for entity in entities:
        try:
            listing = (
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", "true")
                .load(f"{landing_root.rstrip('/')}/{entity}")
                .select(F.lit(entity).alias("entity"), F.col("path").alias("source_file"))
            )
        except Exception as exc:  # an entity without a landing folder has no files
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            continue
        files = listing if files is None else files.unionByName(listing)
    if files is None:
        files = spark.createDataFrame([], "entity string, source_file string")
    return file_inventory(spark, files, entities, first_n)


# ---------------------------------------------------------------- bronze


def run_time() -> dt.datetime:
    """The time of a run that starts now, in UTC."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


BRONZE = {
    "orders": (commerce.typed_orders, ["_ingest_date"], commerce.BRONZE_ORDER_COLUMNS),
    "customers": (commerce.typed_customers, [], commerce.BRONZE_CUSTOMER_COLUMNS),
    "products": (commerce.typed_products, [], commerce.BRONZE_PRODUCT_COLUMNS),
}


def ingest_bronze(
    spark: SparkSession,
    landing: str,
    entity: str,
    warehouse: str,
    now: dt.datetime | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> str:
    """Append new landed files of one entity to its bronze table; returns the table path.

    With ``fmt="json"``, each file is one record; its path and modification time say where and when it landed.
    """
    typer, partition_by, _ = BRONZE[entity]
    base = warehouse.rstrip("/")
    target = f"{base}/bronze/{entity}"
    now = now or run_time()
    if fmt == "json":
        schema = T.StructType.fromDDL(commerce.LANDED_JSON[entity])
        landed = {"source_file": F.col("_metadata.file_path"), "landed_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz")}
    else:
        path, options = landed_source(landing, file_glob)
        schema = spark.read.options(**options).parquet(path).schema
        landed = {}
    ingest_files(
        spark,
        landing,
        schema,
        lambda files: typer(files.withColumns(landed) if landed else files, now),
        target,
        f"{base}/_checkpoints/bronze_{entity}",
        file_glob=file_glob,
        dedupe_on=[commerce.SOURCE],
        partition_by=partition_by,
        max_files_per_trigger=max_files_per_trigger,
        fmt=fmt,
    )
    return target


def bronze_rows(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """A bronze table with its published columns (the landing time stays internal)."""
    return spark.read.parquet(path).select(*BRONZE[entity][2])


# ---------------------------------------------------------------- silver


SILVER = {"silver_customers": "customers", "silver_orders": "orders", "silver_order_items": "order_items", "silver_products_scd2": "products"}


def _merge_stream(spark: SparkSession, bronze_path: str, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    schema = spark.read.parquet(bronze_path).schema
    stream = landed_stream(spark, bronze_path, schema)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        handle(batch, batch_id)

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def merge_silver(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """Merge new bronze rows into the four silver tables; returns their roots.

    Orders and their lines are partitioned by order date and a batch rewrites only the dates it touches. Customers and
    open product versions lie in buckets of their key, of which a batch rewrites those of its keys. Closed product
    versions are only ever added.
    """
    base = warehouse.rstrip("/")
    roots = {name: f"{base}/silver/{folder}" for name, folder in SILVER.items()}

    def customers(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, roots["silver_customers"], batch, batch_id,
                    lambda t, b: commerce.merge_customers(t.drop("_is_current") if t is not None else None, b), "customer_id")

    def orders(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        by_date = {"key": "order_id", "partition": "order_date_key", "partition_of": date_key("order_date")}
        merge_batch(spark, roots["silver_orders"], batch, batch_id, commerce.merge_orders, **by_date)
        merge_batch(spark, roots["silver_order_items"], batch, batch_id,
                    lambda t, b: commerce.merge_items(t, b).withColumn("order_date_key", date_key("order_date")), **by_date)
        batch.unpersist()

    def products(batch: DataFrame, batch_id: int) -> None:
        def merge(opened: DataFrame | None, changes: DataFrame) -> DataFrame:
            # The newest version of all is always an open one, so it has the largest key.
            stored = read_keyed(spark, roots["silver_products_scd2"], "product_id", closed=False) if opened is not None else None
            last = stored.agg(F.max("product_key")).first()[0] if stored is not None else 0
            return commerce.merge_products(opened, changes, last_key=last or 0)

        merge_batch(spark, roots["silver_products_scd2"], batch, batch_id, merge, "product_id", current="is_current")

    _merge_stream(spark, f"{base}/bronze/customers", f"{base}/_checkpoints/silver_customers", customers)
    _merge_stream(spark, f"{base}/bronze/orders", f"{base}/_checkpoints/silver_orders", orders)
    _merge_stream(spark, f"{base}/bronze/products", f"{base}/_checkpoints/silver_products", products)
    return roots


def current_silver(spark: SparkSession, root: str) -> DataFrame:
    """All rows of a silver table."""
    keys = {"customers": ("customer_id",), "orders": ("order_id", "order_date_key"), "order_items": ("order_id", "order_date_key"), "products": ("product_id",)}
    return read_keyed(spark, root, *keys[root.rsplit("/", 1)[-1]])


# ---------------------------------------------------------------- gold and the job


def rebuild_gold(spark: SparkSession, warehouse: str, roots: dict[str, str], as_of: dt.date) -> dict[str, str]:
    """Rebuild the nine marts from the silver tables; returns their paths."""
    base = warehouse.rstrip("/")
    customers = current_silver(spark, roots["silver_customers"])
    orders = current_silver(spark, roots["silver_orders"])
    items = current_silver(spark, roots["silver_order_items"])
    history = current_silver(spark, roots["silver_products_scd2"])
    commerce.register_current_products(history)
    marts = {
        "gold_daily_sales": commerce.daily_sales(orders),
        "gold_sales_by_country": commerce.sales_by_country(orders),
        "gold_product_performance": commerce.product_performance(items, history),
        "gold_sales_by_category": commerce.sales_by_category(items, history),
        "gold_monthly_trends": commerce.monthly_trends(orders),
        "gold_customer_ltv": commerce.customer_ltv(customers, orders, as_of),
        "gold_customer_rfm": commerce.customer_rfm(customers, orders, as_of),
        "gold_customer_cohorts": commerce.customer_cohorts(orders),
        "gold_customer_geography": commerce.customer_geography(customers),
    }
    paths = {}
    for name, df in marts.items():
        paths[name] = f"{base}/gold/{name}"
        write_overwrite(df, paths[name])
    return paths


def run_daily_job(
    spark: SparkSession,
    landing: str | dict[str, str],
    warehouse: str,
    as_of: dt.date = commerce.DEFAULT_AS_OF,
    now: dt.datetime | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Landing inventory -> bronze -> silver -> gold; returns (table_name, row_count).

    ``landing`` is either one folder holding ``shop_orders.parquet``,
    ``shop_customers.parquet`` and ``shop_products.parquet``, or a mapping from
    entity (orders, customers, products) to a folder of that entity's landed files.
    With ``fmt="json"`` it is a folder with one folder of JSON files for each entity.
    """
    base = warehouse.rstrip("/")
    now = now or run_time()
    if fmt == "json":
        folders = {e: f"{str(landing).rstrip('/')}/{e}" for e in ENTITIES}
        globs: dict[str, str | None] = {e: None for e in ENTITIES}
        inventory = folder_inventory(spark, str(landing), list(ENTITIES))
    elif isinstance(landing, dict):
        folders = dict(landing)
        globs = {e: None for e in ENTITIES}
        files = None
        for entity, folder in folders.items():
            part = spark.read.parquet(folder).select(F.lit(entity).alias("entity"), F.col("source_file"))
            files = part if files is None else files.unionByName(part)
        inventory = file_inventory(spark, files, list(ENTITIES))
    else:
        folders = {e: landing for e in ENTITIES}
        globs = {e: f"{t}.parquet" for e, t in ENTITIES.items()}
        inventory = landing_inventory(spark, landing)
    write_overwrite(inventory, f"{base}/ops/landing_inventory")
    bronze_paths = {}
    for entity in ("orders", "customers", "products"):
        bronze_paths[entity] = ingest_bronze(spark, folders[entity], entity, base, now, globs[entity], fmt=fmt)
    roots = merge_silver(spark, base)
    gold = rebuild_gold(spark, base, roots, as_of)

    counts: list[tuple[str, DataFrame]] = [("commerce_landing_inventory", spark.read.parquet(f"{base}/ops/landing_inventory"))]
    counts += [(f"bronze_{e}_ingest", spark.read.parquet(p)) for e, p in bronze_paths.items()]
    counts += [(name, current_silver(spark, root)) for name, root in roots.items()]
    counts += [(name, spark.read.parquet(p)) for name, p in gold.items()]
    out = None
    for name, df in counts:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- entry points (spark, data_dir)


def landing_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_inventory(spark, data_dir)


def _bronze_report(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    from stratum.session import new_work_dir

    work = new_work_dir(spark, f"bronze-{entity}")
    path = ingest_bronze(spark, data_dir, entity, work, None, f"{ENTITIES[entity]}.parquet")
    return bronze_rows(spark, path, entity)


def bronze_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_report(spark, data_dir, "orders")


def bronze_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_report(spark, data_dir, "customers")


def bronze_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_report(spark, data_dir, "products")


def daily_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from stratum.session import new_work_dir

    return run_daily_job(spark, data_dir, new_work_dir(spark, "commerce"))

