"""Streaming ingest of JSON records whose columns and types come from the records themselves.

A run reads only the files that landed since the last one. It looks at the fields of their
records, gives every new field a column with a type that fits all its values of this run, and
appends the records. A column never changes its type: later values that don't fit are NULL there
and kept as JSON text in ``_rescued`` (or stop the run, if the caller prefers).

The table is a Parquet folder with one partition for each run. Beside it, ``<table>_columns``
lists which run added which column. Both are written by replacing the run's own partition,
so a run that is repeated after a failure leaves nothing twice.

Field names are compared without case, and the last value of a name in a record counts. Nested
objects and lists are kept whole as VARIANT, so their inner fields may vary freely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.streaming.ingest import SchemaConflict, start_with

#: Column types and how they are stored.
STORED = {"BIGINT": "bigint", "DOUBLE": "double", "BOOLEAN": "boolean", "STRING": "string", "STRUCT": "variant", "ARRAY": "variant"}
#: A run with more new fields than this stops: such records have data in their field names.
MOST_COLUMNS = 2000
RUN, RESCUED, BROKEN = "_run", "_rescued", "_broken_record"
#: Lets a nested object repeat a key; its last value counts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
_COLUMNS = "column_name string, column_type string, added_in_run int"


def kind_of(value: Column) -> Column:
    """The column type that one VARIANT value asks for; NULL for a JSON null."""
    found = F.schema_of_variant(value)
    return (
        F.when(found.startswith("OBJECT"), "STRUCT")
        .when(found.startswith("ARRAY"), "ARRAY")
        .when(found.startswith("DECIMAL") | found.isin("DOUBLE", "FLOAT"), "DOUBLE")
        .when(found.isin("BIGINT", "BOOLEAN", "STRING"), found)
    )


def common_type(kinds: set[str]) -> str:
    """The column type for values of these kinds."""
    if len(kinds) == 1:
        return next(iter(kinds))
    return "DOUBLE" if kinds == {"BIGINT", "DOUBLE"} else "STRING"


def fits(kind: str, column_type: str) -> bool:
    return column_type in (kind, "STRING") or (kind, column_type) == ("BIGINT", "DOUBLE")


def _last_values(fields: Column) -> Column:
    """(name, value, kind) of each field that isn't null: names in lower case, the last value of each."""
    latest_first = F.reverse(F.map_entries(fields))
    names = F.transform(latest_first, lambda field: F.lower(field["key"]))
    last = F.filter(latest_first, lambda field, i: F.array_position(names, F.lower(field["key"])) == i + 1)
    named = F.transform(last, lambda field: F.struct(F.lower(field["key"]).alias("name"), field["value"].alias("value"), kind_of(field["value"]).alias("kind")))
    return F.filter(named, lambda field: field["kind"].isNotNull())


def known_columns(spark: SparkSession, table: str, before_run: int | None = None) -> dict[str, tuple[str, int]]:
    """Type and first run of each column that a run (before ``before_run``) added, in the order of the runs."""
    try:
        log = spark.read.schema(f"{_COLUMNS}, {RUN} int").parquet(f"{table}_columns")
    except Exception as exc:  # no run yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return {}
    rows = log.where(F.col(RUN) < before_run) if before_run is not None else log
    return {r.column_name: (r.column_type, r.added_in_run) for r in rows.orderBy("added_in_run", "column_name").collect()}


def _replace_run(rows: DataFrame, run: int, path: str) -> None:
    rows.withColumn(RUN, F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(path)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ingest_inferred(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    payload: str = "data",
    keep: T.StructType | None = None,
    conflicts: str = "rescue",
) -> dict[str, tuple[str, int]]:
    """Append the records of new JSON files (one record a line) to ``table``; returns all its columns.

    The fields of the object ``payload`` become columns; ``keep`` are fields beside it with fixed types. A payload field
    named like one of those is rescued. Lines that aren't JSON are kept in ``_broken_record``. With ``conflicts="fail"``,
    a value that doesn't fit its column stops the run before anything is written.
    """
    fixed = (keep.fields if keep else []) + [T.StructField(BROKEN, T.StringType())]
    schema = T.StructType([*fixed, T.StructField(payload, T.MapType(T.StringType(), T.VariantType()))])
    reserved = {field.name.lower() for field in fixed} | {RUN, RESCUED}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session, run = batch.sparkSession, batch_id + 1
        records = batch.select(*[field.name for field in fixed], _last_values(F.col(payload)).alias("_fields")).persist()
        seen = records.select(F.explode("_fields").alias("f")).groupBy("f.name").agg(F.collect_set("f.kind").alias("kinds"))
        kinds = {r["name"]: set(r.kinds) for r in seen.limit(MOST_COLUMNS + 1).collect() if r["name"] not in reserved}
        if len(kinds) > MOST_COLUMNS:
            raise SchemaConflict(f"more than {MOST_COLUMNS} different fields: their names seem to hold data")
        columns = {name: column_type for name, (column_type, _) in known_columns(session, table, run).items()}
        misfits = sorted(name for name in kinds.keys() & columns.keys() if not all(fits(kind, columns[name]) for kind in kinds[name]))
        if conflicts == "fail" and misfits:
            raise SchemaConflict(f"values of another type in {', '.join(misfits)}")
        new = {name: common_type(found) for name, found in sorted(kinds.items()) if name not in columns}
        columns |= new

        types = F.create_map(*[F.lit(text) for item in columns.items() for text in item]) if columns else F.create_map().cast("map<string,string>")
        column_type = lambda field: F.coalesce(F.try_element_at(types, field["name"]), F.lit(""))
        fitting = lambda field: (column_type(field) == "STRING") | (column_type(field) == field["kind"]) | ((column_type(field) == "DOUBLE") & (field["kind"] == "BIGINT"))
        as_map = lambda fields: F.map_from_entries(F.transform(fields, lambda field: F.struct(field["name"], field["value"])))
        misfit = F.transform(F.filter("_fields", lambda field: ~fitting(field)), lambda field: F.struct(field["name"], F.to_json(field["value"])))
        split = records.withColumns({"_fitting": as_map(F.filter("_fields", fitting)), RESCUED: F.map_from_entries(misfit)})

        def typed(name: str) -> Column:
            value, stored = F.try_element_at("_fitting", F.lit(name)), STORED[columns[name]]
            return (value if stored == "variant" else F.try_variant_get(value, "$", stored)).alias(name)

        # New columns are listed first: rows of a run that broke off in between are replaced when it is repeated.
        _replace_run(session.createDataFrame([(name, column_type, run) for name, column_type in new.items()], _COLUMNS).coalesce(1), run, f"{table}_columns")
        _replace_run(split.select(*[field.name for field in fixed], *map(typed, columns), RESCUED), run, table)
        records.unpersist()

    reader = spark.readStream.schema(schema).option("columnNameOfCorruptRecord", BROKEN)
    writer = reader.json(landing).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = start_with(writer, {REPEATED_KEYS: "true"})
    query.awaitTermination()
    return known_columns(spark, table)


def read_inferred(spark: SparkSession, table: str, keep: T.StructType | None = None) -> DataFrame:
    """The table with the columns of all runs. The column list gives the schema, so no file is opened to find it."""
    columns = [T.StructField(name, T._parse_datatype_string(STORED[column_type])) for name, (column_type, _) in known_columns(spark, table).items()]
    fixed = (keep.fields if keep else []) + [T.StructField(BROKEN, T.StringType())]
    rescued = T.StructField(RESCUED, T.MapType(T.StringType(), T.StringType()))
    return spark.read.schema(T.StructType([*fixed, *columns, rescued, T.StructField(RUN, T.IntegerType())])).parquet(table)


def column_report(spark: SparkSession, table: str) -> DataFrame:
    """For each column: its type, the run that added it, and the records whose value fits (filled) or doesn't (rescued)."""
    columns = known_columns(spark, table)
    listed = spark.createDataFrame([(name, *found) for name, found in columns.items()], _COLUMNS)
    rows = read_inferred(spark, table)
    counts = rows.agg(*[F.count(_quoted(name)).alias(name) for name in columns])
    filled = counts.select(F.explode(F.create_map(*[part for name in columns for part in (F.lit(name), F.col(_quoted(name)))])).alias("column_name", "filled_rows")) if columns else spark.createDataFrame([], "column_name string, filled_rows long")
    rescued = rows.select(F.explode(F.map_keys(RESCUED)).alias("column_name")).groupBy("column_name").agg(F.count("*").alias("rescued_rows"))
    joined = listed.join(filled, "column_name", "left").join(rescued, "column_name", "left")
    return joined.select("column_name", "column_type", "added_in_run", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("filled_rows", "rescued_rows")])
