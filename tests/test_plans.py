"""Plan checks: every read-only query runs JVM-side, with no unpartitioned window over detail rows."""

from __future__ import annotations

import pytest

from tidewater.plans import monitoring, staging, star_reports, trips

READ_ONLY = [
    star_reports.rpt_category_state_3nf, star_reports.rpt_category_state_star, star_reports.rpt_monthly_profit,
    star_reports.rpt_top_products, star_reports.rpt_store_productivity, star_reports.rpt_loyalty,
    star_reports.rpt_promotions, star_reports.rpt_quarterly_star, star_reports.approx_net_quantiles,
    star_reports.approx_daily_customers, star_reports.dim_date, star_reports.dim_product,
    staging.dq_label_rows, staging.dq_keep_valid, staging.dq_violation_counts, staging.dq_duplicate_keys,
    staging.sales_measures, staging.profile_nulls, staging.profile_batches,
    trips.audit_layer_counts, trips.rpt_top_cities, trips.trip_top_fares, trips.trip_hourly_revenue_rank,
    trips.trip_weekday_hour_sets, trips.trip_daily_running_total, trips.trip_calendar_detail,
    monitoring.stage_rule_trend, monitoring.trip_zone_hourly_profile,
]
# Global windows that only ever see aggregated rows: a top-k of n rows, 24 pickup hours, one row per day.
SMALL_GLOBAL_WINDOWS = {"rpt_top_products", "rpt_top_cities", "trip_hourly_revenue_rank", "trip_daily_running_total"}


def _single_partition_parents(plan: str) -> list[str]:
    """The operator above each single-partition exchange."""
    lines = plan.splitlines()
    parents = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            for above in reversed(lines[:i]):
                if len(above) - len(above.lstrip(" :+-")) < depth:
                    parents.append(above.strip(" :+-"))
                    break
    return parents


@pytest.mark.parametrize("query", READ_ONLY, ids=[q.__name__ for q in READ_ONLY])
def test_plan_stays_in_the_jvm(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # A global aggregate's final step gathers one partial row per task; anything else gathering
    # detail rows into one partition is only allowed for windows over already-aggregated rows.
    others = [p for p in _single_partition_parents(plan) if "Aggregate" not in p.split("(")[0]]
    if query.__name__ not in SMALL_GLOBAL_WINDOWS:
        assert not others, (query.__name__, others)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = staging.dq_duplicate_keys(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<OrderID:bigint,OrderLineID:int>" in scan
