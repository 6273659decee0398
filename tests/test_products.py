"""Product marts against the reference SQL, and on small baskets, versions and stocks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stratum.plans import products, products_sql
from tests.oracle import assert_same_rows

CASES = [
    (products.product_pairs_mart, products_sql.PRODUCT_PAIRS),
    (products.sales_by_product_version_mart, products_sql.SALES_BY_PRODUCT_VERSION),
    (products.stock_cover_mart, products_sql.STOCK_COVER),
]
ITEMS = "order_id string, product_id string, order_date timestamp_ntz, quantity int, line_total decimal(10,2)"
HISTORY = (
    "product_id string, name string, category_name string, price decimal(10,2), stock_quantity int, "
    "effective_date timestamp_ntz, end_date timestamp_ntz, is_current boolean"
)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, which, query, sql):
    d = f"{data_root}/{which}"
    assert_same_rows(query(spark, d), sql, d)


def test_pairs_of_ten_baskets(spark):
    # A is in baskets 0-3, B in 1-5; every basket has a product, one line is repeated and one has no product.
    rows = [(str(i), p) for i in range(10) for p in (["A"] if i < 4 else []) + (["B"] if 1 <= i < 6 else []) + ([f"only {i}"] if i > 5 else [])]
    items = spark.createDataFrame([(*r, None, 1, None) for r in [*rows, ("1", "A"), ("2", None), ("99", None)]], ITEMS)
    assert [tuple(r) for r in products.product_pairs(items).collect()] == [("A", "B", 3, 4, 5, 0.75, 0.6, 1.5)]
    assert products.product_pairs(items.limit(0)).collect() == []


def test_lines_belong_to_the_version_in_force(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    history = spark.createDataFrame(
        [
            ("p", "P", "old", Decimal(10), 1, day(2), day(3), False),
            ("p", "P", "same day, later", Decimal(12), 1, day(2), day(9), False),
            ("p", "P", "undated", Decimal(99), 1, None, day(10), False),
            ("p", "P", "new", Decimal(20), 1, day(8), None, True),
        ],
        HISTORY,
    )
    lines = [("1", "p", day(1), 1, Decimal(9)), ("2", "p", day(2), 2, Decimal(20)), ("2", "p", day(7), 1, None), ("3", "p", day(8), 1, Decimal(25)), ("4", "p", None, None, None), ("5", None, day(9), 1, Decimal(1))]
    got = {(r.product_id, r.category_name): tuple(r)[4:] for r in products.sales_by_product_version(spark.createDataFrame(lines, ITEMS), history).collect()}
    assert got == {
        ("p", None): (2, 1, Decimal(9), None),
        ("p", "same day, later"): (1, 3, Decimal(20), Decimal(4)),
        ("p", "new"): (1, 1, Decimal(25), Decimal(-5)),
        (None, None): (1, 1, Decimal(1), None),
    }


def test_stock_without_sales_or_unknown(spark):
    stocks = {"sold": 7, "idle": 5, "empty": 0, "unknown": None, "returned": 3}
    history = spark.createDataFrame([(p, p, None, None, n, None, None, True) for p, n in stocks.items()], HISTORY)
    end = dt.datetime(2026, 2, 1)
    lines = [("1", "sold", end - dt.timedelta(30), 8, None), ("1", "sold", end, 50, None), ("2", "sold", end - dt.timedelta(1), 50, None)]
    lines += [("1", "unknown", end - dt.timedelta(2), 1, None), ("1", "returned", end - dt.timedelta(2), -1, None)]
    orders = spark.createDataFrame([("1", "completed"), ("2", "cancelled")], "order_id string, status string")
    got = {r.product_id: (r.units_sold, r.days_left) for r in products.stock_cover(history, spark.createDataFrame(lines, ITEMS), orders).collect()}
    assert got == {"sold": (8, Decimal("26.3")), "idle": (0, None), "empty": (0, Decimal(0)), "unknown": (1, None), "returned": (-1, None)}
