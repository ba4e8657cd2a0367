"""Feed, trip and customer-base monitoring views against DuckDB statements."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for
from tidewater.plans import monitoring as mo

CASES = [
    (mo.stage_rule_trend, mo.RULE_TREND_SQL),
    (mo.trip_zone_hourly_profile, mo.ZONE_HOURLY_SQL),
    (mo.scd_month_end_counts, mo.MONTH_END_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(query(spark, tables_dir)), rows_of_duck(duck_for(tables_dir), sql))


def test_month_ends_follow_version_validity(spark):
    from datetime import date

    from tidewater.plans.monitoring import month_end_counts

    # Made-up versions: one customer moves at the start of March; another's only version is open.
    rows = [
        (1, "York", "Gold", date(2024, 1, 1), date(2024, 2, 29)),
        (1, "Leeds", "Gold", date(2024, 3, 1), None),
        (2, "York", "Gold", date(2024, 2, 10), None),
    ]
    versions = spark.createDataFrame(
        rows, "BusinessCustomerID long, City string, LoyaltyTier string, EffectiveStartDate date, EffectiveEndDate date"
    )
    got = sorted((str(r.MonthEnd), r.City, r.Customers) for r in month_end_counts(versions).collect())
    assert got == [("2024-01-31", "York", 1), ("2024-02-29", "York", 2), ("2024-03-31", "Leeds", 1),
                   ("2024-03-31", "York", 1)]
