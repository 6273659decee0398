"""Form intake against the reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from stratum.plans import intake, intake_sql
from tests.oracle import assert_same_rows

CASES = [
    (intake.contact_validate_report, intake_sql.CONTACT_VALIDATE),
    (intake.contact_intake_job, intake_sql.CONTACT_INTAKE_JOB),
    (intake.sale_validate_report, intake_sql.SALE_VALIDATE),
    (intake.sale_pricing_report, intake_sql.SALE_PRICING),
    (intake.sale_tax_report, intake_sql.SALE_TAX_REPORT),
    (intake.sale_match_customers_report, intake_sql.SALE_MATCH_CUSTOMERS),
    (intake.sale_intake_job, intake_sql.SALE_INTAKE_JOB),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, which, query, sql):
    d = f"{data_root}/{which}"
    assert_same_rows(query(spark, d), sql, d)


def _contacts(spark, rows):
    return spark.createDataFrame(
        rows, "submission_id long, full_name string, email string, mobile string, message string, submitted_at timestamp_ntz"
    )


def test_contact_rules_in_order(spark):
    t = dt.datetime(2025, 1, 1)
    # Made-up form posts for the test.
    df = _contacts(
        spark,
        [
            (1, "\t", "a@b.co", None, "hi", t),
            (2, "Ann", "　", None, "hi", t),
            (3, "Ann", "a@b", None, "hi", t),
            (4, "Ann", "a@b.co\n", None, "hi", t),
            (5, "Ann", "a@@b.co", None, "hi", t),
            (6, "Ann", "A@B.CO", None, " ", t),
            (7, "Ann", "a@b.co", None, "hi", t),
            (8, None, None, "", "hi", t),
        ],
    )
    got = {r["submission_id"]: r["reason"] for r in intake.contact_validate(df).collect()}
    assert got == {
        1: "Full Name is required",
        2: "Email is required",
        3: "Please enter a valid email",
        4: "Please enter a valid email",
        5: "Please enter a valid email",
        6: "Message is required",
        7: None,
        8: "Full Name is required",
    }


def test_contact_ids_do_not_depend_on_partitioning(spark, sf_dir):
    subs = spark.read.parquet(f"{sf_dir}/contact_submissions.parquet")
    a = {r["submission_id"]: r["id"] for r in intake.contact_rows(subs).collect()}
    b = {r["submission_id"]: r["id"] for r in intake.contact_rows(subs.repartition(7)).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def test_sale_pricing_rounds_tax_half_up(spark):
    # Made-up sale post for the test.
    row = (1, "Ann", "Lee", "1990-01-31", "Carlton", "VIC", "Model 3", "Red", None, "S1", "Card", None, "x",
           100.05, None, dt.datetime(2025, 1, 1))
    schema = (
        "submission_id long, CustomerName string, CustomerLastName string, DOB string, Suburb string, State string, "
        "ProductModel string, Color string, DatePurchase string, SalesPersonID string, PaymentMethod string, "
        "DeliveryStatus string, ProductDescription string, BasePrice double, OptionsPrice double, submitted_at timestamp_ntz"
    )
    got = intake.sale_pricing(spark.createDataFrame([row], schema)).first()
    assert (got["PurchaseAmount"], got["GSTAmount"], got["TotalPurchase"]) == (100.05, 10.01, 110.06)


def test_same_buyer_twice_then_other_case(spark):
    schema = (
        "submission_id long, CustomerName string, CustomerLastName string, DOB string, Suburb string, State string, "
        "ProductModel string, Color string, DatePurchase string, SalesPersonID string, PaymentMethod string, "
        "DeliveryStatus string, ProductDescription string, BasePrice double, OptionsPrice double, submitted_at timestamp_ntz"
    )
    t = dt.datetime(2025, 1, 1)
    # Made-up buyers for the test.
    base = ("1990-01-31", "Carlton", "VIC", "Model 3", "Red", None, "S1", "Card", None, "x", 50000.0, None, t)
    subs = spark.createDataFrame(
        [(1, "Ann", "Lee") + base, (2, "Ann", "Lee") + base, (3, "ann", "lee") + base], schema
    )
    registry = spark.createDataFrame(
        [(10, "Bob", "Ng", dt.date(1980, 1, 1), "Kew", "VIC")],
        "CustomerID long, CustomerName string, CustomerLastName string, DOB date, Suburb string, State string",
    )
    got = {r["submission_id"]: (r["customer_id"], r["customer_status"]) for r in intake.sale_match_customers(subs, registry).collect()}
    assert got == {1: (11, "new"), 2: (11, "existing"), 3: (12, "new")}


def test_second_intake_run_knows_the_buyers_of_the_first(spark, sf_dir, tmp_dir):
    subs = spark.read.parquet(f"{sf_dir}/sale_submissions.parquet")
    registry = spark.read.parquet(f"{sf_dir}/buyer_registry.parquet")
    first = {r["submission_id"]: r for r in intake.run_sale_intake(spark, subs, registry, tmp_dir).collect()}
    again = {r["submission_id"]: r for r in intake.run_sale_intake(spark, subs, registry, tmp_dir).collect()}
    assert first.keys() == again.keys()
    assert all(again[k]["customer_id"] == first[k]["customer_id"] for k in first)
    assert all(r["customer_status"] == "existing" for r in again.values())
    assert min(r["sales_id"] for r in again.values()) == max(r["sales_id"] for r in first.values()) + 1
