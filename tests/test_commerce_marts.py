"""Shop silver tables and gold marts against the reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stratum.plans import commerce, commerce_sql
from tests.oracle import assert_same_rows

CASES = [
    (commerce.silver_orders_table, commerce_sql.SILVER_ORDERS),
    (commerce.silver_order_items_table, commerce_sql.SILVER_ORDER_ITEMS),
    (commerce.silver_customers_table, commerce_sql.SILVER_CUSTOMERS),
    (commerce.product_history_table, commerce_sql.SILVER_PRODUCTS_SCD2),
    (commerce.current_products_view, commerce_sql.CURRENT_PRODUCTS),
    (commerce.product_version_counts_check, commerce_sql.PRODUCT_VERSION_COUNTS),
    (commerce.product_price_history_report, commerce_sql.PRODUCT_PRICE_HISTORY),
    (commerce.gold_daily_sales_mart, commerce_sql.GOLD_DAILY_SALES),
    (commerce.gold_sales_by_country_mart, commerce_sql.GOLD_SALES_BY_COUNTRY),
    (commerce.gold_monthly_trends_mart, commerce_sql.GOLD_MONTHLY_TRENDS),
    (commerce.order_status_summary_report, commerce_sql.ORDER_STATUS_SUMMARY),
    (commerce.gold_product_performance_mart, commerce_sql.GOLD_PRODUCT_PERFORMANCE),
    (commerce.gold_sales_by_category_mart, commerce_sql.GOLD_SALES_BY_CATEGORY),
    (commerce.gold_customer_ltv_mart, commerce_sql.GOLD_CUSTOMER_LTV),
    (commerce.gold_customer_rfm_mart, commerce_sql.GOLD_CUSTOMER_RFM),
    (commerce.rfm_segment_summary_report, commerce_sql.RFM_SEGMENT_SUMMARY),
    (commerce.gold_customer_cohorts_mart, commerce_sql.GOLD_CUSTOMER_COHORTS),
    (commerce.gold_customer_geography_mart, commerce_sql.GOLD_CUSTOMER_GEOGRAPHY),
    (commerce.customer_country_counts_report, commerce_sql.CUSTOMER_COUNTRY_COUNTS),
    (commerce.customer_key_uniqueness_check, commerce_sql.CUSTOMER_KEY_UNIQUENESS),
    (commerce.order_status_flow_report, commerce_sql.ORDER_STATUS_FLOW),
    (commerce.sales_restatement_mart, commerce_sql.SALES_RESTATEMENT),
    (commerce.product_price_changes_report, commerce_sql.PRODUCT_PRICE_CHANGES),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, which, query, sql):
    d = f"{data_root}/{which}"
    assert_same_rows(query(spark, d), sql, d)


def test_approximate_daily_sales_within_tolerance(spark, sf_dir):
    exact = {r["sale_date"]: r for r in commerce.gold_daily_sales_mart(spark, sf_dir).collect()}
    approx = {r["sale_date"]: r for r in commerce.gold_daily_sales_approx_mart(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    for day, e in exact.items():
        a = approx[day]
        assert abs(a["unique_customers"] - e["unique_customers"]) <= 0.05 * e["unique_customers"]
        for col in ("total_orders", "gross_revenue", "avg_order_value", "total_items_sold"):
            assert a[col] == e[col]


def test_restated_sales_of_a_refunded_and_a_moved_order(spark):
    at = lambda month, day=5: dt.datetime(2025, month, day)
    rows = [
        ("a", "completed", Decimal(100), at(3), at(3), "1"),
        ("a", "refunded", Decimal(100), at(3), at(4), "2"),
        ("b", "completed", Decimal(10), at(3), at(3), "3"),
        ("b", "completed", Decimal(10), at(2), at(5), "4"),  # its date is corrected to February
        ("c", "completed", None, None, at(3), "5"),
        ("d", "failed", Decimal(7), at(3), at(3, 6), "6"),
        ("d", "completed", Decimal(7), at(3), at(3, 5), "7"),  # an earlier version of the same month
    ]
    bronze = spark.createDataFrame(rows, "order_id string, status string, total decimal(10,2), order_date timestamp_ntz, _landed_at timestamp_ntz, _source_file string")
    got = {(r.sale_month and r.sale_month.month, r.booking_month.month): tuple(r)[2:] for r in commerce.sales_restatement(bronze).collect()}
    assert got == {(3, 3): (2, 110, 110), (3, 4): (-1, -100, 10), (3, 5): (-1, -10, 0), (2, 5): (1, 10, 10), (None, 3): (1, 0, 0)}
