"""Sales analyses, customer upkeep and curated-table jobs against DuckDB statements and hand-worked rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for
from tidewater.plans import curated_jobs, customer_master, customers, references, retail, sales_analysis, star
from tidewater.sources.warehouse import Warehouse

CASES = [
    (sales_analysis.store_week_over_week, sales_analysis.WEEK_OVER_WEEK_SQL),
    (sales_analysis.rpt_bought_together, sales_analysis.BOUGHT_TOGETHER_SQL),
    (sales_analysis.rpt_city_at_sale, sales_analysis.CITY_AT_SALE_SQL),
    (sales_analysis.rpt_cohort_retention, sales_analysis.COHORT_RETENTION_SQL),
    (customer_master.mirrored_customers, customer_master.MIRROR_SQL),
    (customer_master.refreshed_customers, customer_master.REFRESHED_SQL),
    (customers.scd_history, customers.HISTORY_SQL),
    (references.orphan_keys, references.ORPHAN_KEYS_SQL),
    (curated_jobs.curated_without_cancelled, curated_jobs.WITHOUT_CANCELLED_SQL),
    (curated_jobs.month_close, curated_jobs.MONTH_CLOSE_SQL),
    (curated_jobs.daily_store_totals, curated_jobs.STORE_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(query(spark, tables_dir)), rows_of_duck(duck_for(tables_dir), sql))


def test_a_week_without_sales_breaks_the_comparison(spark):
    # Made-up sales of one store: two weeks in a row across a year's end, then a gap.
    sales = [(1, 20241227, "80.00"), (1, 20241230, "100.00"), (1, 20250114, "50.00")]
    fact = spark.createDataFrame([(s, d, Decimal(n)) for s, d, n in sales], "StoreKey int, DateKey int, NetSalesAmount decimal(18,2)")
    stores = spark.createDataFrame([(1, "Quay")], "StoreKey int, StoreName string")
    rows = sales_analysis.week_over_week(fact, stores).orderBy("IsoYear", "IsoWeek").collect()
    assert [(r.IsoYear, r.IsoWeek, r.NetChange, r.NetChangePct) for r in rows] == [
        (2024, 52, None, None), (2025, 1, Decimal("20.00"), Decimal("25.0")), (2025, 3, None, None)
    ]


def test_a_line_sent_again_survives_an_older_cancellation(spark):
    # Made-up lines and cancellations.
    lines = spark.createDataFrame([(1, 1, 5), (1, 2, 3), (2, 1, 3), (3, 1, 3)], "OrderID long, OrderLineID int, BatchID int")
    cancelled = spark.createDataFrame([(1, None, 4), (2, 1, 3), (3, 9, 8)], "OrderID long, OrderLineID int, BatchID int")
    kept = retail.without_cancelled(lines, cancelled).collect()
    assert sorted(map(tuple, kept)) == [(1, 1, 5), (3, 1, 3)]


def stage_row(batch: int, line: int, day: str, price: str, loaded: date) -> tuple:
    """A made-up valid staged row of one unit."""
    return (batch, "POS", 1, line, day, 7, "A", 1, "P", "C", 1, "S", 1, Decimal(price), Decimal(0), loaded)


def test_closed_months_stay_as_they_were_stored(spark):
    from tidewater.plans.retail import STAGE_SCHEMA

    wh = Warehouse.fresh(spark, "close_test")
    rows = [
        stage_row(1, 1, "2024-01-10", "10.00", date(2024, 1, 11)),
        stage_row(2, 1, "2024-01-10", "12.00", date(2024, 2, 2)),
        stage_row(2, 2, "2024-02-01", "5.00", date(2024, 2, 2)),
    ]
    figures = lambda: {
        r.SalesMonth.month: (r.ClosedNetRevenue, r.FinalNetRevenue)
        for r in curated_jobs.close_months(spark.createDataFrame(rows, STAGE_SCHEMA), wh).collect()
    }
    assert figures() == {1: (10, 12), 2: (5, 5)}
    # A late batch with an old load date must not reopen January; February is still open.
    rows += [stage_row(3, 3, "2024-01-20", "1.00", date(2024, 1, 31)), stage_row(3, 4, "2024-02-20", "2.00", date(2024, 2, 20))]
    assert figures() == {1: (10, 13), 2: (7, 7)}


def test_tasks_that_join_lines_to_orders_follow_the_number_of_lines(spark):
    lines = spark.range(4000).selectExpr("id DIV 4 AS OrderID", "id AS OrderLineID")
    orders = spark.range(1000).selectExpr("id AS OrderID", "id % 7 AS StoreID")
    joined = star.with_orders(lines, orders, per_task=100).withColumn("task", F.spark_partition_id())
    assert joined.count() == 4000
    assert max(row["count"] for row in joined.groupBy("task").count().collect()) < 300
    assert joined.groupBy("OrderID").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()
