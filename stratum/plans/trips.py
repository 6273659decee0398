"""Taxi trips: bronze -> silver (cleansed, enriched) -> gold daily summary, plus reports.

The stages are pure DataFrame functions so the batch job, the reports and the
tests share them. Reports over the enriched trips recompute the plan from the
raw files; Catalyst prunes the columns each report needs, pushes the pickup
range into the Parquet scan and broadcasts the small zone dimension, so every
report is one scan, one map-side join and one aggregation.

Money and distances are two-place decimals; means are rounded half away from
zero on the exact value (see ``stratum.functions.numeric``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import (
    decode,
    first_match,
    half_up_ratio,
    mean_half_up,
    minutes_between,
    to_cents,
    ts_literal,
    units_to_double,
    week_start,
)
from stratum.operators.joins import join_dimension_roles
from stratum.sources import ensure_layers, read_table, row_counts, write_overwrite

# Vendor codes and their company names.
VENDORS = {1: "Creative Mobile Technologies, LLC", 2: "Curb Mobility, LLC", 6: "Myle Technologies Inc", 7: "Helix"}
# Rate codes and their tariff names.
RATE_TYPES = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated Fare",
    6: "Group Ride",
}
# Payment codes and their names (there is no code 5).
PAYMENT_TYPES = {0: "Flex Fare trip", 1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 6: "Voided trip"}
UNKNOWN = "Unknown"

# The half-year the silver layer keeps: pickups in [start, end).
PICKUP_START = dt.datetime(2025, 1, 1)
PICKUP_END = dt.datetime(2025, 7, 1)
# Fixed run time used by the registered queries, so their output is reproducible.
DEFAULT_RUN_TIME = dt.datetime(2025, 7, 2, 0, 0, 0)

ENRICHED_COLUMNS = [
    "vendor",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_duration",
    "passenger_count",
    "trip_distance",
    "rate_type",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "processed_timestamp",
    "pu_borough",
    "pu_zone",
    "do_borough",
    "do_zone",
]


# ---------------------------------------------------------------- stages


def bronze(raw: DataFrame, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Every raw row and column, unchanged, plus ``processed_timestamp = now``."""
    return raw.withColumn("processed_timestamp", ts_literal(now))


def zones(lookup: DataFrame, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The all-text zone lookup typed, with validity columns."""
    return lookup.select(
        F.col("LocationID").try_cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
        ts_literal(now).alias("effective_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"),
    )


def cleanse(
    bronze_trips: DataFrame, start: dt.datetime = PICKUP_START, end: dt.datetime = PICKUP_END
) -> DataFrame:
    """Keep pickups in [start, end), decode three codes, add whole-minute duration, rename."""
    pickup = F.col("tpep_pickup_datetime")
    kept = bronze_trips.where((pickup >= ts_literal(start)) & (pickup < ts_literal(end)))
    return kept.select(
        decode("VendorID", VENDORS, UNKNOWN).alias("vendor"),
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration"),
        "passenger_count",
        "trip_distance",
        decode("RatecodeID", RATE_TYPES, UNKNOWN).alias("rate_type"),
        "store_and_fwd_flag",
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"),
        decode("payment_type", PAYMENT_TYPES, UNKNOWN).alias("payment_type"),
        "fare_amount",
        "extra",
        "mta_tax",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
        F.col("Airport_fee").alias("airport_fee"),
        "cbd_congestion_fee",
        "processed_timestamp",
    )


def enrich(cleansed: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Attach pickup and dropoff borough and zone; one output row per cleansed row."""
    joined = join_dimension_roles(
        cleansed,
        zone_dim,
        "location_id",
        {
            "pickup": ("pu_location_id", {"borough": "pu_borough", "zone": "pu_zone"}),
            "dropoff": ("do_location_id", {"borough": "do_borough", "zone": "do_zone"}),
        },
    )
    return joined.select(*ENRICHED_COLUMNS)


def daily_summary(joined: DataFrame) -> DataFrame:
    """Trips, averages and revenue per pickup date."""
    fare_c = to_cents("fare_amount")
    dist_c = to_cents("trip_distance")
    return (
        joined.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("passenger_count").alias("_pax_sum"),
            F.count("passenger_count").alias("_pax_n"),
            F.sum(dist_c).alias("_dist_sum"),
            F.count(dist_c).alias("_dist_n"),
            F.sum(fare_c).alias("_fare_sum"),
            F.count(fare_c).alias("_fare_n"),
            F.max("fare_amount").alias("max_fare"),
            F.min("fare_amount").alias("min_fare"),
            F.sum(to_cents("total_amount")).alias("_rev_sum"),
        )
        .select(
            "pickup_date",
            "total_trips",
            mean_half_up(F.col("_pax_sum"), F.col("_pax_n"), 0, 1).alias("average_passengers"),
            mean_half_up(F.col("_dist_sum"), F.col("_dist_n"), 2, 1).alias("average_distance"),
            mean_half_up(F.col("_fare_sum"), F.col("_fare_n"), 2, 2).alias("average_fare_per_trip"),
            "max_fare",
            "min_fare",
            units_to_double(F.col("_rev_sum"), 2).alias("total_revenue"),
        )
    )


# ---------------------------------------------------------------- inputs


def load_enriched(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Raw trips and zones from ``data_dir`` through bronze, cleansing and enrichment."""
    raw = read_table(spark, data_dir, "trip_records")
    lookup = read_table(spark, data_dir, "zone_lookup")
    return enrich(cleanse(bronze(raw, now)), zones(lookup, now))


def load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files through to the gold daily summary."""
    return daily_summary(load_enriched(spark, data_dir))


def _sums() -> list:
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(to_cents("fare_amount")).alias("_fare_sum"),
        F.count("fare_amount").alias("_fare_n"),
        F.sum(to_cents("trip_distance")).alias("_dist_sum"),
        F.count("trip_distance").alias("_dist_n"),
        F.sum(to_cents("total_amount")).alias("_rev_sum"),
    ]


def _avg_fare(places: int = 2):
    return mean_half_up(F.col("_fare_sum"), F.col("_fare_n"), 2, places)


def _avg_dist(places: int = 2):
    return mean_half_up(F.col("_dist_sum"), F.col("_dist_n"), 2, places)


def _revenue():
    return units_to_double(F.col("_rev_sum"), 2)


# ---------------------------------------------------------------- reports over joined trips


def vendor_revenue(joined: DataFrame) -> DataFrame:
    """Revenue (sum of total_amount), trips and mean fare per decoded vendor, 'Unknown' included; by revenue descending."""
    return (
        joined.groupBy("vendor")
        .agg(*_sums())
        .select("vendor", _revenue().alias("total_revenue"), F.col("_n").alias("total_trips"), _avg_fare().alias("avg_fare"))
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("vendor"))
    )


def borough_totals(joined: DataFrame, borough_col: str) -> DataFrame:
    """Trips and revenue per non-NULL borough of ``borough_col``; 'Unknown' and 'N/A' are real groups."""
    return (
        joined.where(F.col(borough_col).isNotNull())
        .groupBy(borough_col)
        .agg(*_sums())
        .select(borough_col, F.col("_n").alias("total_trips"), _revenue().alias("total_revenue"))
        .orderBy(F.desc("total_trips"), F.asc(borough_col))
    )


def top_journeys(joined: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup-to-dropoff borough pairs with most trips (both boroughs known), with mean fare and distance; ties by borough names."""
    return (
        joined.where(F.col("pu_borough").isNotNull() & F.col("do_borough").isNotNull())
        .groupBy("pu_borough", "do_borough")
        .agg(*_sums())
        .select(
            "pu_borough",
            "do_borough",
            F.col("_n").alias("total_trips"),
            _avg_fare().alias("avg_fare"),
            _avg_dist().alias("avg_distance"),
        )
        .orderBy(F.desc("total_trips"), F.asc("pu_borough"), F.asc("do_borough"))
        .limit(k)
    )


def top_pickup_zones(joined: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones, grouped by zone name and borough so ids sharing a name form one group."""
    return (
        joined.where(F.col("pu_zone").isNotNull() & F.col("pu_borough").isNotNull())
        .groupBy("pu_zone", "pu_borough")
        .agg(F.count(F.lit(1)).alias("total_trips"))
        .orderBy(F.desc("total_trips"), F.asc("pu_zone"), F.asc("pu_borough"))
        .limit(k)
    )


def payment_share(joined: DataFrame) -> DataFrame:
    """Trips, share of all trips (percent, 2 places) and revenue per decoded payment type."""
    # The window spans the few payment labels only (one row per label), never trips.
    per_type = joined.groupBy("payment_type").agg(*_sums())
    total = F.sum("_n").over(Window.partitionBy())
    return per_type.select(
        "payment_type",
        F.col("_n").alias("trip_count"),
        units_to_double(half_up_ratio(F.col("_n") * F.lit(10000), total), 2).alias("percentage"),
        _revenue().alias("total_revenue"),
    ).orderBy(F.desc("trip_count"), F.asc("payment_type"))


def rate_type_fares(joined: DataFrame) -> DataFrame:
    """Trips, mean fare, mean distance and mean known duration per rate type."""
    return (
        joined.groupBy("rate_type")
        .agg(*_sums(), F.sum("trip_duration").alias("_dur_sum"), F.count("trip_duration").alias("_dur_n"))
        .select(
            "rate_type",
            F.col("_n").alias("trip_count"),
            _avg_fare().alias("avg_fare"),
            _avg_dist().alias("avg_distance"),
            mean_half_up(F.col("_dur_sum"), F.col("_dur_n"), 0, 1).alias("avg_duration_mins"),
        )
        .orderBy(F.desc("trip_count"), F.asc("rate_type"))
    )


def airport_routes(joined: DataFrame, k: int = 10, marker: str = "Airport") -> DataFrame:
    """The ``k`` most frequent (pickup zone, dropoff zone) pairs where either zone name contains ``marker``; the other zone may be NULL."""
    touches = F.col("pu_zone").contains(marker) | F.col("do_zone").contains(marker)
    return (
        joined.where(touches)
        .groupBy("pu_zone", "do_zone")
        .agg(*_sums())
        .select(
            "pu_zone",
            "do_zone",
            F.col("_n").alias("trip_count"),
            _avg_fare().alias("avg_fare"),
            _avg_dist().alias("avg_distance"),
        )
        .orderBy(F.desc("trip_count"), F.asc_nulls_last("pu_zone"), F.asc_nulls_last("do_zone"))
        .limit(k)
    )


def route_fares(cleansed: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Median and 90th percentile of fare and whole minutes for every pair of pickup and dropoff zone, to quote prices and arrival times.

    Trips without a positive fare and duration don't count. Each figure is one that was observed: the smallest with at least
    that share of the route's trips at or below it. Trips are first counted per route and value, so what is
    sorted for a busy route are its distinct fares and durations.
    """
    route = ["pu_location_id", "do_location_id"]
    trips = cleansed.where((F.col("fare_amount") > 0) & (F.col("trip_duration") > 0))
    measures = [F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")) for name in ("fare_amount", "trip_duration")]
    counted = trips.select(*route, F.inline(F.array(*measures))).groupBy(*route, "measure", "value").agg(F.count(F.lit(1)).alias("_n"))
    each = Window.partitionBy(*route, "measure")
    ranked = counted.select("*", F.sum("_n").over(each.orderBy("value")).alias("_upto"), F.sum("_n").over(each).alias("_all"))

    def least(measure: str, percent: int) -> Column:
        reached = (F.col("measure") == measure) & (F.col("_upto") * 100 >= F.col("_all") * percent)
        return F.min(F.when(reached, F.col("value")))

    fares = ranked.groupBy(*route).agg(
        F.max("_all").alias("trip_count"),
        least("fare_amount", 50).alias("median_fare"),
        least("fare_amount", 90).alias("p90_fare"),
        least("trip_duration", 50).cast("long").alias("median_minutes"),
        least("trip_duration", 90).cast("long").alias("p90_minutes"),
    )
    named = join_dimension_roles(
        fares, zone_dim, "location_id", {"pickup": ("pu_location_id", {"zone": "pu_zone"}), "dropoff": ("do_location_id", {"zone": "do_zone"})}
    )
    return named.select(*route, "pu_zone", "do_zone", "trip_count", "median_fare", "p90_fare", "median_minutes", "p90_minutes")


def hourly_demand(joined: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and mean duration per weekday (1 = Sunday) and pickup hour."""
    pickup = F.col("tpep_pickup_datetime")
    return (
        joined.groupBy(F.dayofweek(pickup).alias("day_of_week"), F.hour(pickup).alias("pickup_hour"))
        .agg(*_sums(), F.sum("trip_duration").alias("_dur_sum"), F.count("trip_duration").alias("_dur_n"))
        .select(
            "day_of_week",
            "pickup_hour",
            F.col("_n").alias("trip_count"),
            _revenue().alias("total_revenue"),
            _avg_fare().alias("avg_fare"),
            mean_half_up(F.col("_dur_sum"), F.col("_dur_n"), 0, 1).alias("avg_duration_mins"),
        )
        .orderBy("day_of_week", "pickup_hour")
    )


def null_profile(joined: DataFrame) -> DataFrame:
    """One row: joined rows and the NULL counts of vendor, pickup borough, dropoff borough and payment type."""
    return joined.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("vendor").isNull()).alias("null_vendor"),
        F.count_if(F.col("pu_borough").isNull()).alias("null_pu_borough"),
        F.count_if(F.col("do_borough").isNull()).alias("null_do_borough"),
        F.count_if(F.col("payment_type").isNull()).alias("null_payment_type"),
    )


def duration_buckets(joined: DataFrame) -> DataFrame:
    """Trips per duration bucket: Negative, Zero (under a minute either way), 1-60, 61-120 and 120+ minutes (NULL included)."""
    d = F.col("trip_duration")
    bucket = first_match(
        [
            (d < 0, "Negative"),
            (d == 0, "Zero"),
            (d.between(1, 60), "1-60 mins"),
            (d.between(61, 120), "61-120 mins"),
        ],
        "120+ mins",
    )
    return (
        joined.groupBy(bucket.alias("duration_bucket"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("duration_bucket")
    )


def enrichment_check(joined: DataFrame) -> DataFrame:
    """Trips per known pickup borough, to confirm the zone join matched."""
    return (
        joined.where(F.col("pu_borough").isNotNull())
        .groupBy("pu_borough")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy(F.desc("trip_count"), F.asc("pu_borough"))
    )


# ---------------------------------------------------------------- reports over the daily summary


def daily_series(daily: DataFrame) -> DataFrame:
    """Pickup date, trips and revenue, in date order, for charting."""
    return daily.select("pickup_date", "total_trips", "total_revenue").orderBy("pickup_date")


def weekly_summary(daily: DataFrame) -> DataFrame:
    """Per ISO week (Monday 00:00): trips, revenue and the unweighted mean of the days' mean fares."""
    fare_c = to_cents("average_fare_per_trip")
    return (
        daily.groupBy(week_start("pickup_date").alias("week_start"))
        .agg(
            F.sum("total_trips").alias("weekly_trips"),
            F.sum(to_cents("total_revenue")).alias("_rev_sum"),
            F.sum(fare_c).alias("_fare_sum"),
            F.count(fare_c).alias("_fare_n"),
        )
        .select(
            "week_start",
            "weekly_trips",
            _revenue().alias("weekly_revenue"),
            _avg_fare().alias("avg_fare"),
        )
        .orderBy("week_start")
    )


DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Per day of week (1 = Sunday): trips and the mean trips of such days, rounded half up."""
    dow = F.dayofweek("pickup_date")
    names = decode(dow, {i + 1: n for i, n in enumerate(DAY_NAMES)}, None)
    return (
        daily.groupBy(dow.alias("day_of_week"), names.alias("day_name"))
        .agg(F.sum("total_trips").alias("total_trips"), F.count("total_trips").alias("_days"))
        .select(
            "day_of_week",
            "day_name",
            "total_trips",
            mean_half_up(F.col("total_trips"), F.col("_days"), 0, 0).alias("avg_daily_trips"),
        )
        .orderBy(F.desc("total_trips"), F.asc("day_of_week"))
    )


def top_days(daily: DataFrame, measure: str, columns: list[str], k: int = 5) -> DataFrame:
    """The ``k`` days with the largest ``measure``, ties by earlier date; values copied from the summary."""
    return daily.select(*columns).orderBy(F.desc(measure), F.asc("pickup_date")).limit(k)


def overall_stats(daily: DataFrame) -> DataFrame:
    """One row: all trips, the unweighted mean of daily mean fares, and all revenue."""
    fare_c = to_cents("average_fare_per_trip")
    return daily.agg(
        F.sum("total_trips").alias("total_trips_all_time"),
        F.sum(fare_c).alias("_fare_sum"),
        F.count(fare_c).alias("_fare_n"),
        F.sum(to_cents("total_revenue")).alias("_rev_sum"),
    ).select(
        F.col("total_trips_all_time").cast("long").alias("total_trips_all_time"),
        _avg_fare().alias("avg_fare"),
        _revenue().alias("total_revenue_all_time"),
    )


# ---------------------------------------------------------------- the batch job


def run_batch_job(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    now: dt.datetime = DEFAULT_RUN_TIME,
    start: dt.datetime = PICKUP_START,
    end: dt.datetime = PICKUP_END,
    namespace_prefix: str | None = None,
) -> DataFrame:
    """Raw files through every layer, each stage written as a table, in order.

    Each stage reads the table the previous stage wrote, so a stage's plan is
    short and a lost executor recomputes from storage, not from the raw files.
    Returns ``(table_name, row_count)`` per table written, plus the rows before
    and after the pickup-range filter.
    """
    base = warehouse.rstrip("/")
    if namespace_prefix:
        ensure_layers(spark, [f"{namespace_prefix}_{layer}" for layer in ("bronze", "silver", "gold")], base)

    def table(layer: str, name: str) -> str | None:
        return f"{namespace_prefix}_{layer}.{name}" if namespace_prefix else None

    paths = {
        "trips_bronze": f"{base}/bronze/yellow_trips_raw",
        "trips_zones": f"{base}/silver/taxi_zone_lookup",
        "trips_cleanse": f"{base}/silver/yellow_trips_cleansed",
        "trips_enrich": f"{base}/silver/yellow_trips_joined",
        "trips_daily_summary": f"{base}/gold/daily_trip_summary",
    }
    write_overwrite(bronze(read_table(spark, data_dir, "trip_records"), now), paths["trips_bronze"], table("bronze", "yellow_trips_raw"))
    write_overwrite(zones(read_table(spark, data_dir, "zone_lookup"), now), paths["trips_zones"], table("silver", "taxi_zone_lookup"))
    write_overwrite(
        cleanse(spark.read.parquet(paths["trips_bronze"]), start, end),
        paths["trips_cleanse"],
        table("silver", "yellow_trips_cleansed"),
    )
    write_overwrite(
        enrich(spark.read.parquet(paths["trips_cleanse"]), spark.read.parquet(paths["trips_zones"])),
        paths["trips_enrich"],
        table("silver", "yellow_trips_joined"),
    )
    write_overwrite(
        daily_summary(spark.read.parquet(paths["trips_enrich"])),
        paths["trips_daily_summary"],
        table("gold", "daily_trip_summary"),
    )
    return row_counts(spark, paths)


# ---------------------------------------------------------------- monthly loads

MONTHLY = {"bronze": "bronze/trips", "cleansed": "silver/trips_cleansed", "joined": "silver/trips_joined", "daily": "gold/trips_daily"}


def load_month(spark: SparkSession, raw: DataFrame, lookup: DataFrame, warehouse: str, month: dt.date, now: dt.datetime = DEFAULT_RUN_TIME) -> None:
    """Take one month's trip file through every layer, in place of what the month had there.

    Each table has a partition for each month. Only this month's are read and written, so a month can be issued again,
    in any order, at the cost of that month alone. Trips with a pickup in another month are left out after bronze.
    """
    start = dt.datetime(month.year, month.month, 1)
    end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
    part = {layer: f"{warehouse.rstrip('/')}/{folder}/pickup_month={start:%Y%m}" for layer, folder in MONTHLY.items()}
    write_overwrite(bronze(raw, now), part["bronze"])
    write_overwrite(cleanse(spark.read.parquet(part["bronze"]), start, end), part["cleansed"])
    write_overwrite(enrich(spark.read.parquet(part["cleansed"]), zones(lookup, now)), part["joined"])
    write_overwrite(daily_summary(spark.read.parquet(part["joined"])), part["daily"])


def monthly_daily_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """The daily summary of all months loaded so far."""
    return spark.read.parquet(f"{warehouse.rstrip('/')}/{MONTHLY['daily']}").drop("pickup_month")


# ---------------------------------------------------------------- entry points (spark, data_dir)


def bronze_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze(read_table(spark, data_dir, "trip_records"))


def zones_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones(read_table(spark, data_dir, "zone_lookup"))


def cleanse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse(bronze(read_table(spark, data_dir, "trip_records")))


def enrich_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enriched(spark, data_dir)


def daily_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_daily(spark, data_dir).orderBy("pickup_date")


def vendor_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_revenue(load_enriched(spark, data_dir))


def pickup_boroughs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_totals(load_enriched(spark, data_dir), "pu_borough")


def dropoff_boroughs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_totals(load_enriched(spark, data_dir), "do_borough")


def top_journeys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_journeys(load_enriched(spark, data_dir))


def top_pickup_zones_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pickup_zones(load_enriched(spark, data_dir))


def payment_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_share(load_enriched(spark, data_dir))


def rate_type_fares_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_type_fares(load_enriched(spark, data_dir))


def airport_routes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_routes(load_enriched(spark, data_dir))


def hourly_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_demand(load_enriched(spark, data_dir))


def route_fares_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_fares(cleanse_report(spark, data_dir), zones_report(spark, data_dir))


def null_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(load_enriched(spark, data_dir))


def duration_buckets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_buckets(load_enriched(spark, data_dir))


def enrichment_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment_check(load_enriched(spark, data_dir))


def daily_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series(load_daily(spark, data_dir))


def weekly_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_summary(load_daily(spark, data_dir))


def weekday_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_profile(load_daily(spark, data_dir))


def top_revenue_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_days(load_daily(spark, data_dir), "total_revenue", ["pickup_date", "total_trips", "total_revenue"])


def busiest_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_days(load_daily(spark, data_dir), "total_trips", ["pickup_date", "total_trips", "average_fare_per_trip"])


def overall_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return overall_stats(load_daily(spark, data_dir))


def batch_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole trip job into a fresh folder under the session's shared root."""
    from stratum.session import new_work_dir

    return run_batch_job(spark, data_dir, new_work_dir(spark, "trips"), namespace_prefix="trips")
