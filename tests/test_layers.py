"""Silver, mart and report jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.conftest import check_against_sql
from tripmart.plans import marts, reports, silver

CASES = [
    (silver.refine_trips, silver.REFINED_TRIPS_SQL),
    (silver.silver_rejects, silver.REJECTED_CORE_TRIPS_SQL),
    (silver.reconcile_layers, silver.CORE_SILVER_RECONCILIATION_SQL),
    (silver.rejects_by_month_rule, silver.REJECTS_BY_FLEET_MONTH_RULE_SQL),
    (silver.core_repeated_trips, silver.REPEATED_CORE_DAYS_SQL),
    (silver.daily_trips_by_fleet, silver.DAILY_REFINED_TRIPS_BY_FLEET_SQL),
    (silver.serving_view_trips, silver.REFINED_YELLOW_SERVING_SQL),
    (silver.ordered_trip_page, silver.REFINED_YELLOW_PAGE_SQL),
    (marts.vendor_day_activity, marts.YELLOW_VENDOR_DAYS_SQL),
    (marts.vendor_day_activity_green, marts.GREEN_VENDOR_DAYS_SQL),
    (marts.vendor_day_activity_all_fleets, marts.ALL_FLEET_VENDOR_DAYS_SQL),
    (marts.vendor_month_activity, marts.YELLOW_VENDOR_MONTHS_SQL),
    (marts.vendor_day_mean, marts.YELLOW_VENDOR_DAY_MEAN_SQL),
    (reports.monthly_revenue_sums, reports.YELLOW_REVENUE_BY_DROPOFF_MONTH_SQL),
    (reports.monthly_revenue_by_pickup, reports.YELLOW_REVENUE_BY_PICKUP_MONTH_SQL),
    (reports.monthly_revenue_report, reports.YELLOW_MONTHLY_REVENUE_STATS_SQL),
    (reports.monthly_revenue_formatted, reports.YELLOW_MONTHLY_REVENUE_FORMATTED_SQL),
    (reports.monthly_revenue_green, reports.GREEN_MONTHLY_REVENUE_STATS_SQL),
    (reports.monthly_revenue_refined, reports.REFINED_YELLOW_MONTHLY_REVENUE_STATS_SQL),
    (reports.monthly_revenue_by_fleet, reports.REVENUE_BY_FLEET_DROPOFF_MONTH_SQL),
    (reports.hourly_occupancy, reports.MAY_HOURLY_OCCUPANCY_SQL),
    (reports.hourly_occupancy_yellow, reports.YELLOW_MAY_HOURLY_OCCUPANCY_SQL),
    (reports.hourly_occupancy_may_2023, reports.MAY_2023_HOURLY_OCCUPANCY_SQL),
    (reports.hourly_occupancy_by_month, reports.MONTH_HOUR_OCCUPANCY_SQL),
    (reports.hourly_occupancy_refined, reports.REFINED_MAY_HOURLY_OCCUPANCY_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf_dir, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql, job.__name__)
