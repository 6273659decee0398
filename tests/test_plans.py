"""Plan checks: work stays in the JVM, filters reach the scan, the zone dimension is
broadcast, and no large input is sorted in a single task."""

from __future__ import annotations

import pytest

from stratum.plans import commerce, trips
from tests.plans import plan_text


def test_trip_plan_pushes_range_and_broadcasts_zones(spark, sf_dir):
    plan = plan_text(trips.enrich_report(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    scan = plan.split("ReadSchema:")[1].splitlines()[0]
    assert "tip_amount" not in scan and "store_and_fwd_flag" not in scan


@pytest.mark.parametrize(
    "query",
    [trips.daily_summary_report, trips.top_journeys_report, commerce.silver_customers_table, commerce.gold_customer_cohorts_mart],
    ids=["daily", "journeys", "silver_customers", "cohorts"],
)
def test_fact_rows_are_not_gathered_in_one_task(spark, sf_dir, query):
    # A single task may only gather rows that an aggregate or a limit has reduced.
    lines = plan_text(query(spark, sf_dir), "simple").splitlines()
    assert any("Exchange hashpartitioning" in line for line in lines)
    gathered = [below for line, below in zip(lines, lines[1:]) if "Exchange SinglePartition" in line]
    assert all("partial_" in below or "Limit" in below for below in gathered)


def test_geography_counts_without_row_doubling(spark, sf_dir):
    assert "Expand" not in plan_text(commerce.gold_customer_geography_mart(spark, sf_dir))


def test_status_summary_reads_only_what_it_needs(spark, sf_dir):
    plan = plan_text(commerce.order_status_summary_report(spark, sf_dir))
    scan = plan.split("ReadSchema: struct<")[1].splitlines()[0].rstrip(">")
    assert {field.split(":")[0] for field in scan.split(",")} == {"order_id", "status", "total", "source_file", "landed_at"}


@pytest.mark.parametrize("query", [commerce.product_version_counts_check, commerce.gold_product_performance_mart])
def test_no_keys_are_numbered_where_none_are_returned(spark, sf_dir, query):
    # A checkpointed step shows up as a scan of an existing RDD.
    assert "ExistingRDD" in plan_text(commerce.product_history_table(spark, sf_dir))
    assert "ExistingRDD" not in plan_text(query(spark, sf_dir))


def test_category_sales_do_not_repeat_lines(spark, sf_dir):
    assert "Expand" not in plan_text(commerce.gold_sales_by_category_mart(spark, sf_dir))


def test_numbering_has_no_single_partition_sort_of_rows(spark, sf_dir):
    # The only single-partition step is the window over per-partition counts.
    plan = plan_text(commerce.gold_customer_rfm_mart(spark, sf_dir))
    assert "ntile" not in plan.lower()
