"""Reference SQL (DuckDB dialect) for the trip reports, used as an independent test.

Each constant reads the landed tables registered as views under their own
names (``trip_records``, ``zone_lookup``) and states what the matching Spark
report returns. Means are rounded half away from zero with integer arithmetic
on cents, as the Spark side does.
"""

from __future__ import annotations


def _mean(sum_expr: str, n_expr: str, unit_places: int, places: int) -> str:
    up = 10 ** max(places - unit_places, 0)
    down = 10 ** max(unit_places - places, 0)
    s = f"(({sum_expr}) * {up})"
    d = f"(({n_expr}) * {down})"
    return (
        f"CASE WHEN {d} = 0 THEN NULL ELSE CAST((CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs({s}) + {d}) // (2 * {d})) AS DOUBLE) / {float(10**places)} END"
    )


def _cents(col: str) -> str:
    return f"CAST(round({col} * 100) AS BIGINT)"


_JOINED = """
WITH zones AS (
  SELECT TRY_CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone
  FROM zone_lookup
),
cleansed AS (
  SELECT
    CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
      WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END AS vendor,
    tpep_pickup_datetime, tpep_dropoff_datetime,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN NULL ELSE
      (CASE WHEN epoch_us(tpep_dropoff_datetime) < epoch_us(tpep_pickup_datetime) THEN -1 ELSE 1 END)
      * (abs(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 60000000) END AS trip_duration,
    passenger_count, trip_distance,
    CASE RatecodeID WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
      WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated Fare' WHEN 6 THEN 'Group Ride'
      ELSE 'Unknown' END AS rate_type,
    store_and_fwd_flag, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
    CASE payment_type WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
      WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided trip' ELSE 'Unknown' END AS payment_type,
    fare_amount, extra, mta_tax, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    Airport_fee AS airport_fee, cbd_congestion_fee,
    TIMESTAMP '2025-07-02 00:00:00' AS processed_timestamp
  FROM trip_records
  WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2025-07-01 00:00:00'
),
joined AS (
  SELECT c.vendor, c.tpep_pickup_datetime, c.tpep_dropoff_datetime, c.trip_duration, c.passenger_count,
         c.trip_distance, c.rate_type, c.payment_type, c.fare_amount, c.extra, c.mta_tax, c.tolls_amount,
         c.improvement_surcharge, c.total_amount, c.congestion_surcharge, c.airport_fee, c.cbd_congestion_fee,
         c.processed_timestamp, pz.borough AS pu_borough, pz.zone AS pu_zone,
         dz.borough AS do_borough, dz.zone AS do_zone
  FROM cleansed c
  LEFT JOIN zones pz ON pz.location_id = c.pu_location_id
  LEFT JOIN zones dz ON dz.location_id = c.do_location_id
)"""

_DAILY = (
    _JOINED
    + f""",
daily AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         count(*) AS total_trips,
         {_mean('sum(passenger_count)', 'count(passenger_count)', 0, 1)} AS average_passengers,
         {_mean(f'sum({_cents("trip_distance")})', 'count(trip_distance)', 2, 1)} AS average_distance,
         {_mean(f'sum({_cents("fare_amount")})', 'count(fare_amount)', 2, 2)} AS average_fare_per_trip,
         max(fare_amount) AS max_fare, min(fare_amount) AS min_fare,
         CAST(sum({_cents("total_amount")}) AS DOUBLE) / 100.0 AS total_revenue
  FROM joined GROUP BY 1
)"""
)

_FARE = _mean(f"sum({_cents('fare_amount')})", "count(fare_amount)", 2, 2)
_DIST = _mean(f"sum({_cents('trip_distance')})", "count(trip_distance)", 2, 2)
_REV = f"CAST(sum({_cents('total_amount')}) AS DOUBLE) / 100.0"

TRIPS_BRONZE = "SELECT *, TIMESTAMP '2025-07-02 00:00:00' AS processed_timestamp FROM trip_records"

TRIPS_ZONES = """SELECT TRY_CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone,
  service_zone, TIMESTAMP '2025-07-02 00:00:00' AS effective_date, CAST(NULL AS TIMESTAMP) AS end_date
FROM zone_lookup"""

TRIPS_CLEANSE = _JOINED + "\nSELECT * FROM cleansed"

TRIPS_ENRICH = _JOINED + "\nSELECT * FROM joined"

TRIPS_DAILY_SUMMARY = _DAILY + "\nSELECT * FROM daily ORDER BY pickup_date"

TRIPS_VENDOR_REVENUE = (
    _JOINED
    + f"\nSELECT vendor, {_REV} AS total_revenue, count(*) AS total_trips, {_FARE} AS avg_fare"
    + "\nFROM joined GROUP BY vendor ORDER BY total_revenue DESC"
)

TRIPS_PICKUP_BOROUGHS = (
    _JOINED
    + f"\nSELECT pu_borough, count(*) AS total_trips, {_REV} AS total_revenue"
    + "\nFROM joined WHERE pu_borough IS NOT NULL GROUP BY pu_borough ORDER BY total_trips DESC"
)

TRIPS_DROPOFF_BOROUGHS = (
    _JOINED
    + f"\nSELECT do_borough, count(*) AS total_trips, {_REV} AS total_revenue"
    + "\nFROM joined WHERE do_borough IS NOT NULL GROUP BY do_borough ORDER BY total_trips DESC"
)

TRIPS_TOP_JOURNEYS = (
    _JOINED
    + f"\nSELECT pu_borough, do_borough, count(*) AS total_trips, {_FARE} AS avg_fare, {_DIST} AS avg_distance"
    + "\nFROM joined WHERE pu_borough IS NOT NULL AND do_borough IS NOT NULL"
    + "\nGROUP BY pu_borough, do_borough ORDER BY total_trips DESC, pu_borough, do_borough LIMIT 10"
)

TRIPS_TOP_PICKUP_ZONES = (
    _JOINED
    + "\nSELECT pu_zone, pu_borough, count(*) AS total_trips FROM joined"
    + "\nWHERE pu_zone IS NOT NULL AND pu_borough IS NOT NULL"
    + "\nGROUP BY pu_zone, pu_borough ORDER BY total_trips DESC, pu_zone, pu_borough LIMIT 10"
)

TRIPS_PAYMENT_SHARE = (
    _JOINED
    + f""",
per_type AS (SELECT payment_type, count(*) AS trip_count, {_REV} AS total_revenue FROM joined GROUP BY payment_type)
SELECT payment_type, trip_count,
  {_mean('trip_count * 10000', 'sum(trip_count) OVER ()', 0, 0).replace('/ 1.0', '/ 100.0')} AS percentage,
  total_revenue
FROM per_type ORDER BY trip_count DESC"""
)

TRIPS_RATE_TYPE_FARES = (
    _JOINED
    + f"\nSELECT rate_type, count(*) AS trip_count, {_FARE} AS avg_fare, {_DIST} AS avg_distance,"
    + f"\n  {_mean('sum(trip_duration)', 'count(trip_duration)', 0, 1)} AS avg_duration_mins"
    + "\nFROM joined GROUP BY rate_type ORDER BY trip_count DESC"
)

TRIPS_AIRPORT_ROUTES = (
    _JOINED
    + f"\nSELECT pu_zone, do_zone, count(*) AS trip_count, {_FARE} AS avg_fare, {_DIST} AS avg_distance"
    + "\nFROM joined WHERE contains(pu_zone, 'Airport') OR contains(do_zone, 'Airport')"
    + "\nGROUP BY pu_zone, do_zone ORDER BY trip_count DESC, pu_zone NULLS LAST, do_zone NULLS LAST LIMIT 10"
)

TRIPS_NULL_PROFILE = (
    _JOINED
    + """
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE vendor IS NULL) AS null_vendor,
  count(*) FILTER (WHERE pu_borough IS NULL) AS null_pu_borough,
  count(*) FILTER (WHERE do_borough IS NULL) AS null_do_borough,
  count(*) FILTER (WHERE payment_type IS NULL) AS null_payment_type
FROM joined"""
)

TRIPS_DURATION_BUCKETS = (
    _JOINED
    + """
SELECT CASE WHEN trip_duration < 0 THEN 'Negative' WHEN trip_duration = 0 THEN 'Zero'
            WHEN trip_duration BETWEEN 1 AND 60 THEN '1-60 mins'
            WHEN trip_duration BETWEEN 61 AND 120 THEN '61-120 mins' ELSE '120+ mins' END AS duration_bucket,
       count(*) AS trip_count
FROM joined GROUP BY 1 ORDER BY 1"""
)

TRIPS_ENRICHMENT_CHECK = (
    _JOINED
    + "\nSELECT pu_borough, count(*) AS trip_count FROM joined WHERE pu_borough IS NOT NULL"
    + "\nGROUP BY pu_borough ORDER BY trip_count DESC"
)

TRIPS_DAILY_SERIES = _DAILY + "\nSELECT pickup_date, total_trips, total_revenue FROM daily ORDER BY pickup_date"

_DAILY_FARE = _mean(f"sum({_cents('average_fare_per_trip')})", "count(average_fare_per_trip)", 2, 2)
_DAILY_REV = f"CAST(sum({_cents('total_revenue')}) AS DOUBLE) / 100.0"

TRIPS_WEEKLY_SUMMARY = (
    _DAILY
    + f"\nSELECT CAST(date_trunc('week', pickup_date) AS TIMESTAMP) AS week_start,"
    + f"\n  CAST(sum(total_trips) AS BIGINT) AS weekly_trips, {_DAILY_REV} AS weekly_revenue, {_DAILY_FARE} AS avg_fare"
    + "\nFROM daily GROUP BY 1 ORDER BY 1"
)

TRIPS_WEEKDAY_PROFILE = (
    _DAILY
    + f"\nSELECT CAST(dayofweek(pickup_date) + 1 AS INTEGER) AS day_of_week, dayname(pickup_date) AS day_name,"
    + f"\n  CAST(sum(total_trips) AS BIGINT) AS total_trips,"
    + f"\n  {_mean('sum(total_trips)', 'count(total_trips)', 0, 0)} AS avg_daily_trips"
    + "\nFROM daily GROUP BY 1, 2 ORDER BY total_trips DESC"
)

TRIPS_TOP_REVENUE_DAYS = (
    _DAILY + "\nSELECT pickup_date, total_trips, total_revenue FROM daily ORDER BY total_revenue DESC, pickup_date LIMIT 5"
)

TRIPS_BUSIEST_DAYS = (
    _DAILY
    + "\nSELECT pickup_date, total_trips, average_fare_per_trip FROM daily ORDER BY total_trips DESC, pickup_date LIMIT 5"
)

TRIPS_OVERALL_STATS = (
    _DAILY
    + f"\nSELECT CAST(sum(total_trips) AS BIGINT) AS total_trips_all_time, {_DAILY_FARE} AS avg_fare,"
    + f"\n  {_DAILY_REV} AS total_revenue_all_time FROM daily"
)

TRIPS_BATCH_JOB = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in {
        "trips_bronze": TRIPS_BRONZE,
        "trips_zones": TRIPS_ZONES,
        "trips_cleanse": TRIPS_CLEANSE,
        "trips_enrich": TRIPS_ENRICH,
        "trips_daily_summary": TRIPS_DAILY_SUMMARY,
    }.items()
)

TRIPS_HOURLY_DEMAND = (
    _JOINED
    + f"\nSELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,"
    + f"\n  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count,"
    + f"\n  {_REV} AS total_revenue, {_FARE} AS avg_fare,"
    + f"\n  {_mean('sum(trip_duration)', 'count(trip_duration)', 0, 1)} AS avg_duration_mins"
    + "\nFROM joined GROUP BY 1, 2 ORDER BY 1, 2"
)

TRIPS_ROUTE_FARES = (
    _JOINED
    + """
SELECT pu_location_id, do_location_id, any_value(p.zone) AS pu_zone, any_value(d.zone) AS do_zone, count(*) AS trip_count,
  quantile_disc(fare_amount, 0.5) AS median_fare, quantile_disc(fare_amount, 0.9) AS p90_fare,
  quantile_disc(trip_duration, 0.5) AS median_minutes, quantile_disc(trip_duration, 0.9) AS p90_minutes
FROM cleansed LEFT JOIN zones p ON p.location_id = pu_location_id LEFT JOIN zones d ON d.location_id = do_location_id
WHERE fare_amount > 0 AND trip_duration > 0 GROUP BY 1, 2"""
)
