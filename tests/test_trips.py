"""Trip staging, summary, audits and reports against DuckDB statements."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for
from tidewater.plans import trips as tr

CASES = [
    (tr.job_trip_olap, tr.SUMMARY_SQL),
    (tr.audit_layer_counts, tr.LAYER_COUNTS_SQL),
    (tr.audit_control_totals, tr.CONTROL_TOTALS_SQL),
    (tr.rpt_top_cities, tr.TOP_CITIES_SQL),
    (tr.trip_validation_labels, tr.VALIDATION_LABELS_SQL),
    (tr.trip_top_fares, tr.TOP_FARES_SQL),
    (tr.trip_hourly_revenue_rank, tr.HOURLY_RANK_SQL),
    (tr.trip_weekday_hour_sets, tr.WEEKDAY_HOUR_SETS_SQL),
    (tr.trip_daily_running_total, tr.DAILY_RUNNING_SQL),
    (tr.trip_passenger_distribution, tr.PASSENGER_DISTRIBUTION_SQL),
    (tr.trip_null_profile, tr.NULL_PROFILE_SQL),
    (tr.trip_calendar_detail, tr.CALENDAR_DETAIL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(query(spark, tables_dir)), rows_of_duck(duck_for(tables_dir), sql))


def test_preview_rows_come_from_the_feed(spark, odd_dir):
    got = Counter(map(tuple, tr.trip_preview(spark, odd_dir).collect()))
    feed = Counter(map(tuple, tr._trips(spark, odd_dir).collect()))
    assert sum(got.values()) == min(100, sum(feed.values()))
    assert all(feed[row] >= n for row, n in got.items())


def test_summary_merge_is_idempotent(spark, small_dir):
    from tidewater.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "t_trips")
    trips = tr._trips(spark, small_dir)
    first = tr.trip_olap(spark, trips, wh)["summary"].collect()
    second = tr.trip_olap(spark, trips, wh)["summary"].collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_control_totals_reconcile_with_clean(spark, odd_dir):
    clean = tr.trip_clean(tr.trip_stage(tr._trips(spark, odd_dir)))
    totals = tr.audit_control_totals(spark, odd_dir).first()
    assert totals.TripsRepresented == clean.count()
    assert totals.TotalRevenue == clean.agg(F.sum("TotalAmount")).first()[0]


def test_lenient_amounts(spark):
    # Made-up amount texts, including junk and layouts that must not convert.
    rows = [(" 12.5 ",), ("1,200.00",), ("1e3",), ("N/A",), ("",), (None,), ("-4.25",), ("3.141",)]
    got = [r[0] for r in spark.createDataFrame(rows, "TotalAmount string").select(
        tr.lenient_decimal("TotalAmount")).collect()]
    assert [str(x) if x is not None else None for x in got] == [
        "12.50", None, None, None, None, None, "-4.25", None]
