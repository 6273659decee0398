"""Hand-written cases for the rules that are easy to get wrong. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stratum.plans import commerce, trips

D = dt.datetime


# ---------------------------------------------------------------- trips


def _joined(spark, rows):
    schema = (
        "tpep_pickup_datetime timestamp_ntz, fare_amount double, trip_duration long, pu_zone string, "
        "pu_borough string, do_zone string, do_borough string, trip_distance double, total_amount double"
    )
    return spark.createDataFrame(rows, schema)


def test_weekly_fare_is_the_mean_of_daily_means(spark):
    # One fare of 10 on Monday, three of 20 on Tuesday: 15.00, not 17.50.
    rows = [(D(2025, 1, 6, 9), 10.0, 5, "A", "X", "B", "Y", 1.0, 10.0)] + [
        (D(2025, 1, 7, 9), 20.0, 5, "A", "X", "B", "Y", 1.0, 20.0)
    ] * 3
    joined = _joined(spark, rows).withColumn("passenger_count", F.lit(1).cast("long"))
    week = trips.weekly_summary(trips.daily_summary(joined)).first()
    assert (week["week_start"], week["weekly_trips"], week["avg_fare"]) == (D(2025, 1, 6), 4, 15.0)


def test_duration_buckets(spark):
    base = D(2025, 1, 1, 12)
    ends = [base - dt.timedelta(seconds=90), base - dt.timedelta(seconds=30), base + dt.timedelta(minutes=60),
            base + dt.timedelta(minutes=61), base + dt.timedelta(minutes=121), None]
    raw = spark.createDataFrame([(base, e) for e in ends], "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    durations = raw.select(trips.minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration"))
    got = sorted((r["duration_bucket"], r["trip_count"]) for r in trips.duration_buckets(durations).collect())
    assert got == [("1-60 mins", 1), ("120+ mins", 2), ("61-120 mins", 1), ("Negative", 1), ("Zero", 1)]


def test_cleanse_bounds_codes_and_enrich_unknown_zone(spark):
    schema = (
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count long, "
        "trip_distance double, RatecodeID long, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
        "payment_type long, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
        "improvement_surcharge double, total_amount double, congestion_surcharge double, Airport_fee double, "
        "cbd_congestion_fee double"
    )

    def trip(vendor, pickup, pu, do, pay):
        return (vendor, pickup, pickup + dt.timedelta(minutes=5), 1, 1.0, 1, "N", pu, do, pay,
                10.0, 0.0, 0.5, 1.0, 0.0, 0.3, 11.8, 2.5, 0.0, 0.0)

    raw = spark.createDataFrame(
        [trip(None, D(2025, 1, 1), 1, 2, 5), trip(2, D(2025, 7, 1), 1, 2, 1), trip(1, D(2025, 3, 1), 1, 999, 1),
         trip(1, D(2025, 3, 2), 2, 3, 1)],
        schema,
    )
    lookup = spark.createDataFrame(
        [("1", "Queens", "Same Name", "Boro Zone"), ("2", "Queens", "Same Name", "Boro Zone"), ("3", "EWR", "Other", "EWR")],
        "LocationID string, Borough string, Zone string, service_zone string",
    )
    cleansed = trips.cleanse(trips.bronze(raw))
    rows = cleansed.collect()
    assert len(rows) == 3  # the pickup on the end bound is dropped, the one on the start bound kept
    first = [r for r in rows if r["tpep_pickup_datetime"] == D(2025, 1, 1)][0]
    assert (first["vendor"], first["payment_type"]) == ("Unknown", "Unknown")
    joined = trips.enrich(cleansed, trips.zones(lookup))
    assert joined.count() == 3
    unmatched = joined.where(F.col("tpep_pickup_datetime") == F.lit(D(2025, 3, 1))).first()
    assert (unmatched["do_borough"], unmatched["do_zone"]) == (None, None)
    zones = trips.top_pickup_zones(joined).collect()
    assert [(z["pu_zone"], z["pu_borough"], z["total_trips"]) for z in zones] == [("Same Name", "Queens", 3)]


# ---------------------------------------------------------------- shop silver


CUSTOMER_SCHEMA = (
    "customer_id string, email string, first_name string, last_name string, username string, date_created string, "
    "date_modified string, billing struct<address_1:string,city:string,state:string,postcode:string,country:string,phone:string>, "
    "shipping struct<address_1:string,city:string,state:string,postcode:string,country:string>, source_file string, "
    "landed_at timestamp_ntz"
)


def _customer(cid, modified, city, landed, file):
    return (cid, "e@x.io", "Ann", "Lee", "ann", "2024-01-01T00:00:00", modified,
            ("1 Road", city, "VIC", "3000", "AU", "000"), None, file, landed)


def test_customer_updates_only_when_strictly_newer(spark):
    rows = [
        _customer("1", "2024-05-01T00:00:00", "Old", D(2025, 1, 1, 8), "f1"),
        _customer("1", "2024-06-01T00:00:00", "Newer", D(2025, 1, 2, 8), "f2"),
        _customer("1", "2024-06-01T00:00:00", "Equal", D(2025, 1, 3, 8), "f3"),
        _customer("1", "2024-04-01T00:00:00", "Older", D(2025, 1, 4, 8), "f4"),
        _customer("1", None, "NullVersion", D(2025, 1, 5, 8), "f5"),
        _customer("2", None, "FirstNull", D(2025, 1, 1, 8), "g1"),
        _customer("2", "2024-06-01T00:00:00", "Blocked", D(2025, 1, 2, 8), "g2"),
    ]
    landed = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    silver = {r["customer_id"]: r for r in commerce.merge_customers(None, commerce.typed_customers(commerce.daily_runs(landed))).collect()}
    assert silver["1"]["billing_city"] == "Newer"
    assert silver["1"]["_updated_at"] == D(2025, 1, 3)
    assert silver["1"]["date_created"] == D(2024, 1, 1)
    assert silver["2"]["billing_city"] == "FirstNull"  # a NULL stored version blocks every update
    assert silver["1"]["full_name"] == "Ann Lee"


ORDER_SCHEMA = (
    "order_id string, customer_id string, order_date string, status string, total string, currency string, "
    "payment_method string, billing_address struct<first_name:string,last_name:string,address_1:string,city:string,"
    "state:string,postcode:string,country:string,email:string,phone:string>, "
    "line_items array<struct<product_id:string,name:string,quantity:int,price:string,sku:string>>, "
    "source_file string, landed_at timestamp_ntz"
)


def _order(oid, status, lines, landed, file, date="2025-03-01T10:00:00", total="30.00", customer="7"):
    billing = ("Ann", "Lee", "1 Road", "Town", "VIC", "3000", "AU", "a@b.co", "000")
    return (oid, customer, date, status, total, "AUD", "card", billing, lines, file, landed)


def test_resend_keeps_removed_line_and_two_lines_of_one_product(spark):
    def line(pid, quantity, price):
        return (pid, f"P{pid}", quantity, price, f"S{pid}")

    rows = [
        _order("9", "pending", [line("1", 1, "10.00"), line("2", 1, "5.00"), line("2", 2, "5.00")], D(2025, 3, 1, 9), "o9_0"),
        _order("9", "completed", [line("2", 3, "5.00")], D(2025, 3, 5, 9), "o9_1"),
    ]
    bronze = commerce.typed_orders(commerce.daily_runs(spark.createDataFrame(rows, ORDER_SCHEMA)))
    orders = commerce.merge_orders(None, bronze).collect()
    assert [(o["status"], o["item_count"], o["order_date_key"]) for o in orders] == [("completed", 1, 20250301)]
    items = sorted((i["order_item_id"], i["quantity"], i["line_total"]) for i in commerce.merge_items(None, bronze).collect())
    # product 1 was dropped by the resend but stays; product 2's two lines were replaced by the resend's one line
    assert items == [("9-1", 1, Decimal("10.00")), ("9-2", 3, Decimal("15.00"))]


PRODUCT_SCHEMA = (
    "product_id string, name string, slug string, sku string, price string, regular_price string, sale_price string, "
    "stock_quantity int, stock_status string, categories array<struct<id:string,name:string>>, date_created string, "
    "date_modified string, source_file string, landed_at timestamp_ntz"
)


def _product(pid, name, price, stock, modified, landed, file, categories=None, sale=""):
    return (pid, name, "slug", "sku", price, price, sale, stock, "instock", categories, "2024-01-01T00:00:00",
            modified, file, landed)


def test_type2_history_price_name_and_null_changes(spark):
    rows = [
        _product("1", "Mug", "10.00", 5, "2024-02-01T00:00:00", D(2025, 1, 1, 9), "p1a", [("3", "Kitchen")]),
        _product("1", "Mug renamed", "10.00", 5, "2024-03-01T00:00:00", D(2025, 1, 2, 9), "p1b", [("3", "Kitchen")]),
        _product("1", "Mug", "12.00", 5, "2024-04-01T00:00:00", D(2025, 1, 3, 9), "p1c", [("3", "Kitchen")]),
        _product("2", "Pot", "", 1, "2024-02-01T00:00:00", D(2025, 1, 1, 9), "p2a", []),
        _product("2", "Pot", "8.00", 1, "2024-02-02T00:00:00", D(2025, 1, 2, 9), "p2b", []),
    ]
    bronze = commerce.typed_products(commerce.daily_runs(spark.createDataFrame(rows, PRODUCT_SCHEMA)))
    hist = sorted(commerce.merge_products(None, bronze).collect(), key=lambda r: (r["product_id"], r["effective_date"]))
    got = [(r["product_id"], r["name"], r["price"], r["is_current"], r["end_date"], r["category_name"], r["sale_price"]) for r in hist]
    assert got == [
        ("1", "Mug", Decimal("10.00"), False, D(2025, 1, 4), "Kitchen", None),
        ("1", "Mug", Decimal("12.00"), True, None, "Kitchen", None),
        ("2", "Pot", None, False, D(2025, 1, 3), None, None),
        ("2", "Pot", Decimal("8.00"), True, None, None, None),
    ]
    keys = [r["product_key"] for r in hist]
    assert len(set(keys)) == 4


# ---------------------------------------------------------------- shop gold


def _silver_orders(spark, rows):
    schema = (
        "order_id string, customer_id string, order_date timestamp_ntz, status string, total decimal(10,2), "
        "billing_country string, item_count int"
    )
    return spark.createDataFrame(rows, schema)


def test_monthly_change_skips_empty_months_and_zero_revenue(spark):
    orders = _silver_orders(
        spark,
        [("1", "a", D(2025, 1, 5), "completed", Decimal("100.00"), "AU", 1),
         ("2", "a", D(2025, 3, 5), "completed", Decimal("0.00"), "AU", 1),
         ("3", "a", D(2025, 4, 5), "completed", Decimal("50.00"), "AU", 1),
         ("4", "a", D(2025, 2, 5), "cancelled", Decimal("70.00"), "AU", 1)],
    )
    got = {r["month"]: (r["revenue_change"], r["revenue_change_pct"]) for r in commerce.monthly_trends(orders).collect()}
    assert got == {
        D(2025, 1, 1): (None, None),
        D(2025, 3, 1): (Decimal("-100.00"), -100.0),
        D(2025, 4, 1): (Decimal("50.00"), None),
    }


def test_customer_status_boundaries(spark):
    as_of = dt.date(2026, 2, 1)
    days = [30, 31, 90, 91, 180, 181]
    orders = _silver_orders(
        spark,
        [(str(i), f"c{i}", D(2026, 2, 1) - dt.timedelta(days=d), "completed", Decimal("1.00"), "AU", 1) for i, d in enumerate(days)],
    )
    customers = spark.createDataFrame(
        [(f"c{i}", "n", "e", "AU", "T", D(2024, 1, 1)) for i in range(len(days) + 1)],
        "customer_id string, full_name string, email string, billing_country string, billing_city string, date_created timestamp_ntz",
    )
    got = {r["customer_id"]: (r["customer_status"], r["total_orders"]) for r in commerce.customer_ltv(customers, orders, as_of).collect()}
    assert [got[f"c{i}"][0] for i in range(len(days) + 1)] == [
        "Active", "At Risk", "At Risk", "Dormant", "Dormant", "Churned", "Churned"
    ]
    assert got["c6"][1] == 0


def test_null_and_unknown_categories_are_two_rows(spark):
    items = spark.createDataFrame(
        [("1", "p1", 1, Decimal("5.00")), ("2", "p2", 2, Decimal("6.00")), ("3", "p3", 1, Decimal("1.00"))],
        "order_id string, product_id string, quantity int, line_total decimal(10,2)",
    )
    history = spark.createDataFrame(
        [("p1", None, Decimal("5.00"), True), ("p2", "Unknown", Decimal("3.00"), True), ("p3", "Unknown", Decimal("1.00"), False)],
        "product_id string, category_name string, price decimal(10,2), is_current boolean",
    )
    got = sorted((r["category"], r["total_revenue"], r["unique_products"]) for r in commerce.sales_by_category(items, history).collect())
    # p3 has no current version, so it joins no category and falls into the NULL group with p1
    assert got == [("Unknown", Decimal("6.00"), 1), ("Unknown", Decimal("6.00"), 2)]


def test_cohort_gap_months_have_no_row(spark):
    orders = _silver_orders(
        spark,
        [("1", "c", D(2025, 1, 3), "completed", Decimal("1.00"), "AU", 1),
         ("2", "c", D(2025, 3, 9), "completed", Decimal("1.00"), "AU", 1),
         ("3", "c", None, "completed", Decimal("1.00"), "AU", 1)],
    )
    got = sorted(
        ((r["months_since_first"], r["active_customers"], r["cumulative_customers"]) for r in commerce.customer_cohorts(orders).collect()),
        key=lambda t: (t[0] is not None, t[0]),
    )
    assert got == [(None, 1, 1), (0, 1, 2), (2, 1, 3)]


def test_invalid_statuses_leave_sales_marts_but_count_for_products(spark):
    orders = _silver_orders(
        spark,
        [("1", "a", D(2025, 5, 1), "completed", Decimal("10.00"), "AU", 1),
         ("2", "b", D(2025, 5, 1), "cancelled", Decimal("20.00"), "AU", 1),
         ("3", "c", D(2025, 5, 1), None, Decimal("30.00"), "AU", 1)],
    )
    daily = commerce.daily_sales(orders).collect()
    assert [(r["total_orders"], r["gross_revenue"]) for r in daily] == [(1, Decimal("10.00"))]
    items = spark.createDataFrame(
        [(o, "p1", "Mug", 1, Decimal("10.00"), Decimal("10.00")) for o in ("1", "2", "3")],
        "order_id string, product_id string, product_name string, quantity int, unit_price decimal(10,2), line_total decimal(10,2)",
    )
    history = spark.createDataFrame([("p1", "Kitchen", Decimal("10.00"), True)], "product_id string, category_name string, price decimal(10,2), is_current boolean")
    perf = commerce.product_performance(items, history).first()
    assert (perf["order_count"], perf["total_revenue"], perf["avg_selling_price"]) == (3, Decimal("30.00"), Decimal("10.000000"))


def test_price_change_of_a_late_product_record(spark):
    # Made-up versions: the second one was opened by a record with an older date.
    rows = [("1", "pan", 1, "2025-03-01", "10.00"), ("1", "pan", 2, "2025-02-01", "12.00"), ("1", "pan", 3, "2025-04-01", "15.00")]
    history = spark.createDataFrame(rows, "product_id string, name string, product_key long, effective_date string, price string")
    got = commerce.price_changes(history.withColumn("price", F.col("price").cast("decimal(10,2)"))).collect()
    assert sorted((float(r.old_price), float(r.new_price)) for r in got) == [(10.0, 12.0), (12.0, 15.0)]


def test_approximate_customers_on_days_with_few(spark):
    orders = spark.range(2000 * 12).select(
        F.col("id").cast("string").alias("order_id"), F.col("id").cast("string").alias("customer_id"), F.lit("completed").alias("status"),
        F.date_add(F.lit("2000-01-01").cast("date"), (F.col("id") % 2000).cast("int")).cast("timestamp_ntz").alias("order_date"),
        F.lit(1).cast("decimal(10,2)").alias("total"), F.lit(1).alias("item_count"),
    )
    assert {r.unique_customers for r in commerce.daily_sales_approx(orders).collect()} == {12}


def test_status_summary_reads_only_what_it_needs(spark, sf_dir):
    plan = commerce.order_status_summary_report(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "billing_address" not in plan.split("ReadSchema:")[1].splitlines()[0]
