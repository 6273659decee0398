"""Reading landed tables and writing layer tables.

Layer tables are Parquet folders, optionally registered in the session catalog
under a layer namespace (``<prefix>_bronze``, ``<prefix>_silver``, ...). Writes
replace or append whole folders; nothing here deletes a path it did not write.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed Parquet table ``<data_dir>/<name>.parquet`` (schema from the footer)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, glob: str) -> DataFrame:
    """Every Parquet file matching a wildcard."""
    return spark.read.parquet(glob)


#: Stands for an empty quoted CSV field while Spark's reader makes NULL of an empty one without quotes.
_EMPTY_TEXT = "\u0001"


def scan_csv(spark: SparkSession, path: str, columns: Iterable[str], damaged: str = "_damaged") -> DataFrame:
    """CSV files with a header, every column as text, exactly as written.

    Quoted fields may hold commas, doubled quotes, backslashes, outer spaces and line breaks (which become LF). An empty
    field is NULL without quotes and empty text with them. A record with more or fewer fields than ``columns`` has its
    raw text in ``damaged`` and the fields that could be told. Records may span lines, so one task reads a whole file.
    """
    names = list(columns)
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*names, damaged]])
    options = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "emptyValue": _EMPTY_TEXT, "columnNameOfCorruptRecord": damaged, "enforceSchema": "true"}
    rows = spark.read.schema(schema).options(**options).csv(path)
    exact = lambda name: F.when(F.col(name) == _EMPTY_TEXT, "").otherwise(F.regexp_replace(name, "\r\n?", "\n")).alias(name)
    return rows.select(*map(exact, names), damaged)


def ensure_layers(spark: SparkSession, names: Iterable[str], warehouse: str) -> list[str]:
    """Create layer namespaces if absent (idempotent); returns all namespaces."""
    for name in names:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION '{warehouse.rstrip('/')}/{name}.db'")
    return [r[0] for r in spark.sql("SHOW SCHEMAS").collect()]


def _register(spark: SparkSession, table: str | None, path: str) -> None:
    if table is None:
        return
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")


def write_overwrite(
    df: DataFrame,
    path: str,
    table: str | None = None,
    partition_by: Iterable[str] = (),
) -> None:
    """Replace a table's contents with ``df``; register it in the catalog when named."""
    writer = df.write.mode("overwrite").format("parquet")
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(path)
    _register(df.sparkSession, table, path)


def write_append(df: DataFrame, path: str, table: str | None = None, partition_by: Iterable[str] = ()) -> None:
    """Append ``df`` to a table folder, creating it if absent."""
    writer = df.write.mode("append").format("parquet")
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(path)
    if table is not None and not df.sparkSession.catalog.tableExists(table):
        _register(df.sparkSession, table, path)


def row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """(table_name, row_count) for each named Parquet folder, as one DataFrame.

    Each count is its own small Spark job reading only Parquet footers and row
    groups; the results are combined with ``unionByName``.
    """
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name, path in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_detail(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Storage details of a Parquet table: files, bytes, location and schema.

    Reads the file metadata of each data file (``_metadata``), so the work is
    distributed over the files and no data rows reach the driver.
    """
    df = spark.read.parquet(path)
    schema_text = df.schema.simpleString()
    files = df.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"))
    per_file = files.groupBy("file_path").agg(F.max("file_size").alias("file_size"), F.count(F.lit(1)).alias("rows"))
    return per_file.agg(
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("file_size"), F.lit(0)).cast("long").alias("size_in_bytes"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("num_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        F.lit("parquet").alias("format"),
        F.lit(path).alias("location"),
        "num_files",
        "size_in_bytes",
        "num_rows",
        F.lit(len(df.columns)).alias("num_columns"),
        F.lit(schema_text).alias("schema"),
    )


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by name."""
    return spark.table(name)


def ensure_table(spark: SparkSession, name: str, ddl_columns: str, path: str, partition_by: Iterable[str] = ()) -> bool:
    """Declare a typed Parquet table at ``path`` if it does not exist; True when it was created.

    ``ddl_columns`` is the column list in SQL DDL, for example
    ``"id BIGINT, name STRING NOT NULL, created_at TIMESTAMP_NTZ DEFAULT current_timestamp()"``.
    """
    if spark.catalog.tableExists(name):
        return False
    parts = list(partition_by)
    clause = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns}) USING parquet{clause} LOCATION '{path}'")
    return True


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for SQL users (a temporary view of the session)."""
    df.createOrReplaceTempView(name)
    return df


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns, types and storage properties of a catalog table (``DESCRIBE TABLE EXTENDED``)."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}")


def set_column_default(spark: SparkSession, table: str, column: str, expression: str) -> None:
    """Give a column a default, used when an INSERT omits it (for example ``current_timestamp()``)."""
    spark.sql(f"ALTER TABLE {table} ALTER COLUMN {column} SET DEFAULT {expression}")


def insert_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to a catalog table by column name; columns ``df`` lacks take their defaults.

    Runs ``INSERT INTO table (cols) SELECT cols FROM <view>`` so a subset of the
    table's columns can be given, as a form submission does.
    """
    view = f"_insert_{abs(hash((table, tuple(df.columns)))):x}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    df.sparkSession.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {view}")
    df.sparkSession.catalog.dropTempView(view)
