"""Trip reports against the reference SQL, on the landed sf0.01 tables."""

from __future__ import annotations

import pytest

from stratum.plans import trips, trips_sql
from tests.oracle import assert_same_rows

CASES = [
    (trips.bronze_report, trips_sql.TRIPS_BRONZE),
    (trips.zones_report, trips_sql.TRIPS_ZONES),
    (trips.cleanse_report, trips_sql.TRIPS_CLEANSE),
    (trips.enrich_report, trips_sql.TRIPS_ENRICH),
    (trips.daily_summary_report, trips_sql.TRIPS_DAILY_SUMMARY),
    (trips.vendor_revenue_report, trips_sql.TRIPS_VENDOR_REVENUE),
    (trips.pickup_boroughs_report, trips_sql.TRIPS_PICKUP_BOROUGHS),
    (trips.dropoff_boroughs_report, trips_sql.TRIPS_DROPOFF_BOROUGHS),
    (trips.top_journeys_report, trips_sql.TRIPS_TOP_JOURNEYS),
    (trips.top_pickup_zones_report, trips_sql.TRIPS_TOP_PICKUP_ZONES),
    (trips.payment_share_report, trips_sql.TRIPS_PAYMENT_SHARE),
    (trips.rate_type_fares_report, trips_sql.TRIPS_RATE_TYPE_FARES),
    (trips.airport_routes_report, trips_sql.TRIPS_AIRPORT_ROUTES),
    (trips.null_profile_report, trips_sql.TRIPS_NULL_PROFILE),
    (trips.duration_buckets_report, trips_sql.TRIPS_DURATION_BUCKETS),
    (trips.enrichment_check_report, trips_sql.TRIPS_ENRICHMENT_CHECK),
    (trips.daily_series_report, trips_sql.TRIPS_DAILY_SERIES),
    (trips.weekly_summary_report, trips_sql.TRIPS_WEEKLY_SUMMARY),
    (trips.weekday_profile_report, trips_sql.TRIPS_WEEKDAY_PROFILE),
    (trips.top_revenue_days_report, trips_sql.TRIPS_TOP_REVENUE_DAYS),
    (trips.busiest_days_report, trips_sql.TRIPS_BUSIEST_DAYS),
    (trips.overall_stats_report, trips_sql.TRIPS_OVERALL_STATS),
    (trips.hourly_demand_report, trips_sql.TRIPS_HOURLY_DEMAND),
    (trips.route_fares_report, trips_sql.TRIPS_ROUTE_FARES),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, sf_dir, report, sql):
    assert_same_rows(report(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("report,sql", CASES[4:], ids=[c[0].__name__ for c in CASES[4:]])
def test_report_on_odd_rows(spark, data_root, report, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(report(spark, odd), sql, odd)
