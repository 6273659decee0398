"""Single-pass silver merges against run-by-run brute force, plus merge invariants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratum.plans import commerce
from tests import brute


@pytest.fixture(params=["sf0.01", "odd"])
def shop_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_silver_customers_equal_run_by_run(spark, shop_dir):
    expected = brute.silver_customers(shop_dir)
    got = {r["customer_id"]: r for r in commerce.silver_customers_table(spark, shop_dir).collect()}
    assert set(got) == set(expected)
    for cid, e in expected.items():
        g = got[cid]
        assert g["date_modified"] == e["date_modified"], cid
        assert g["date_created"] == e["date_created"], cid
        assert g["_updated_at"] == e["updated"], cid
        assert g["email"] == e["r"]["email"], cid
        assert g["billing_city"] == (e["r"]["billing"] or {}).get("city"), cid
        assert g["_is_current"] is True


def test_silver_orders_and_items_equal_run_by_run(spark, shop_dir):
    exp_orders, exp_items = brute.silver_orders_and_items(shop_dir)
    got = {r["order_id"]: r for r in commerce.silver_orders_table(spark, shop_dir).collect()}
    assert set(got) == set(exp_orders)
    for oid, e in exp_orders.items():
        assert got[oid]["status"] == e["r"]["status"], oid
        assert got[oid]["_updated_at"] == e["updated"], oid
        assert got[oid]["item_count"] == len(e["r"]["line_items"]), oid
        assert got[oid]["total"] == brute.money(e["r"]["total"]), oid
    items = commerce.silver_order_items_table(spark, shop_dir).collect()
    got_items = sorted(
        (r["order_item_id"], r["quantity"], r["unit_price"], r["line_total"], r["_updated_at"]) for r in items
    )
    want = sorted(
        (k, v[6], v[7], v[8], v[9]) for k, lst in exp_items.items() for v in lst
    )
    assert got_items == want


def test_product_history_equals_run_by_run(spark, shop_dir):
    expected = brute.silver_products(shop_dir)
    hist = commerce.product_history_table(spark, shop_dir).collect()
    got = sorted(
        ((r["product_id"], r["price"], r["stock_quantity"], r["effective_date"], r["end_date"], r["is_current"],
          r["_updated_at"], r["category_name"]) for r in hist),
        key=lambda t: (t[0], str(t[3]), str(t[6])),
    )
    want = sorted(
        ((v["product_id"], v["price"], v["stock_quantity"], v["effective_date"], v["end_date"], v["is_current"],
          v["updated"], v["category_name"]) for v in expected),
        key=lambda t: (t[0], str(t[3]), str(t[6])),
    )
    assert got == want


def test_product_keys_unique_and_increasing_with_runs(spark, shop_dir):
    hist = commerce.product_history_table(spark, shop_dir)
    rows = hist.collect()
    keys = [r["product_key"] for r in rows]
    assert len(keys) == len(set(keys))
    # the open version of a product is the last one opened
    newest = {}
    for r in rows:
        newest[r["product_id"]] = max(newest.get(r["product_id"], 0), r["product_key"])
    assert all(newest[r["product_id"]] == r["product_key"] for r in rows if r["is_current"])
    current = hist.where("is_current").groupBy("product_id").count().where("count > 1").count()
    assert current == 0
    assert hist.where(F.col("is_current") & F.col("end_date").isNotNull()).count() == 0


def test_merges_are_idempotent(spark, sf_dir):
    bronze = commerce.backfill_bronze(spark, sf_dir, "shop_customers")
    once = commerce.merge_customers(None, bronze)
    twice = commerce.merge_customers(once.drop("_is_current"), bronze)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    orders = commerce.backfill_bronze(spark, sf_dir, "shop_orders")
    o1 = commerce.merge_orders(None, orders)
    o2 = commerce.merge_orders(o1, orders)
    assert sorted(map(tuple, o1.collect())) == sorted(map(tuple, o2.collect()))


def test_merge_runs_one_at_a_time_equals_one_pass(spark, sf_dir):
    """Applying the daily runs in two halves gives the one-pass result."""
    bronze = commerce.backfill_bronze(spark, sf_dir, "shop_products").cache()
    cut = dt.datetime(2025, 6, 1)
    first = commerce.merge_products(None, bronze.where(F.col("_ingest_timestamp") <= F.lit(cut)))
    both = commerce.merge_products(first, bronze.where(F.col("_ingest_timestamp") > F.lit(cut)))
    one = commerce.merge_products(None, bronze)
    cols = [c for c in one.columns if c != "product_key"]
    assert sorted(map(tuple, both.select(cols).collect()), key=str) == sorted(map(tuple, one.select(cols).collect()), key=str)
    keys = [r[0] for r in both.select("product_key").collect()]
    assert len(keys) == len(set(keys))

    cust = commerce.backfill_bronze(spark, sf_dir, "shop_customers").cache()
    c_first = commerce.merge_customers(None, cust.where(F.col("_ingest_timestamp") <= F.lit(cut)))
    c_both = commerce.merge_customers(c_first.drop("_is_current"), cust.where(F.col("_ingest_timestamp") > F.lit(cut)))
    c_one = commerce.merge_customers(None, cust)
    assert sorted(map(tuple, c_both.collect()), key=str) == sorted(map(tuple, c_one.collect()), key=str)

    items = commerce.backfill_bronze(spark, sf_dir, "shop_orders").cache()
    i_first = commerce.merge_items(None, items.where(F.col("_ingest_timestamp") <= F.lit(cut)))
    i_both = commerce.merge_items(i_first, items.where(F.col("_ingest_timestamp") > F.lit(cut)))
    i_one = commerce.merge_items(None, items)
    assert sorted(map(tuple, i_both.collect()), key=str) == sorted(map(tuple, i_one.collect()), key=str)


def test_money_text_is_typed_exactly(spark):
    # Made-up landed values for the test.
    df = spark.createDataFrame([("12.345",), ("",), ("abc",), (" 7.1 ",)], "v string")
    got = [r[0] for r in df.select(commerce.to_money("v")).collect()]
    assert got == [Decimal("12.35"), None, None, Decimal("7.10")]
