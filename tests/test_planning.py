"""Planning questions, versioned customers and rejected lines against DuckDB and hand-worked rows."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for
from tidewater.plans import reject_followup, sales_planning, versioned_star
from tidewater.plans.retail import STAGE_SCHEMA
from tidewater.sources.tables import read_source
from tidewater.sources.warehouse import Warehouse

CASES = [
    (sales_planning.rpt_customer_value, sales_planning.CUSTOMER_VALUE_SQL),
    (sales_planning.rpt_promotion_uplift, sales_planning.PROMOTION_UPLIFT_SQL),
    (sales_planning.store_sales_gaps, sales_planning.SALES_GAPS_SQL),
    (versioned_star.versioned_sales, versioned_star.VERSIONED_SALES_SQL),
    (reject_followup.rejected_lines, reject_followup.REJECTED_LINES_SQL),
]
FACT = "CustomerKey long, StoreKey int, ProductKey int, OrderID long, DateKey int, QuantitySold int, NetSalesAmount decimal(18,2)"


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(query(spark, tables_dir)), rows_of_duck(duck_for(tables_dir), sql))


def fact_of(spark, sales):
    """Made-up sales: (customer, store, product, order, day, units, net)."""
    return spark.createDataFrame([(*s[:4], int(s[4].strftime("%Y%m%d")), s[5], Decimal(s[6])) for s in sales], FACT)


def test_equal_customers_score_alike_and_empty_facts_give_no_rows(spark):
    day = date(2024, 3, 1)
    fact = fact_of(spark, [(c, 1, 1, c, day, 1, 10 if c < 9 else 99) for c in range(10)])
    scores = {r.CustomerKey: (r.RecencyScore, r.FrequencyScore, r.RevenueScore) for r in sales_planning.customer_value(fact).collect()}
    assert set(scores[c] for c in range(9)) == {(1, 1, 1)} and scores[9] == (1, 1, 5)
    empty = fact.where("false")
    stores = spark.createDataFrame([(1, "Quay", day)], "StoreID int, StoreName string, OpenDate date")
    promotions = spark.createDataFrame([(1, "Spring", day, day)], "PromotionID int, PromotionName string, StartDate date, EndDate date")
    assert sales_planning.customer_value(empty).count() == 0
    assert sales_planning.sales_gaps(empty, stores).count() == 0
    assert sales_planning.forecast_units(empty, Warehouse.fresh(spark, "empty_demand")).count() == 0
    assert sales_planning.promotion_uplift(empty, promotions).collect() == [(1, "Spring", None, None, None)]


def test_gaps_start_at_the_opening_and_end_with_the_last_sale(spark):
    start = date(2024, 5, 1)
    sold = [(1, 0), (1, 3), (1, 4), (2, 1), (9, 6)]
    fact = fact_of(spark, [(1, s, 1, i, start + timedelta(d), 1, 5) for i, (s, d) in enumerate(sold)])
    opened = [(1, "A", date(2020, 1, 1)), (2, "B", start + timedelta(2)), (3, "C", start + timedelta(6)), (4, "D", start + timedelta(7))]
    stores = spark.createDataFrame(opened, "StoreID int, StoreName string, OpenDate date")
    gaps = sorted((r.StoreID, (r.GapStart - start).days, (r.GapEnd - start).days, r.GapDays) for r in sales_planning.sales_gaps(fact, stores).collect())
    assert gaps == [(1, 1, 2, 2), (1, 5, 6, 2), (2, 2, 6, 5), (3, 6, 6, 1)]


def test_forecasts_use_earlier_sales_only_and_beat_last_week(spark, small_dir):
    fact = sales_planning.sold_lines(spark, small_dir)
    rows = sales_planning.forecast_units(fact, Warehouse.fresh(spark, "demand_test")).collect()
    forecast = {(r.ProductKey, r.WeekStart): r.ForecastUnits for r in rows}
    tested = [r for r in rows if r.ActualUnits is not None]
    weeks = sorted({r.WeekStart for r in rows})
    assert len(weeks) == 27 and {r.WeekStart for r in rows if r.ActualUnits is None} == {weeks[-1]}
    units = {}
    for r in fact.select("ProductKey", sales_planning.order_date().alias("d"), "QuantitySold").collect():
        key = r.ProductKey, r.d - timedelta(r.d.weekday())
        units[key] = units.get(key, 0) + r.QuantitySold
    assert all(r.ActualUnits == units.get((r.ProductKey, r.WeekStart), 0) for r in tested)
    last_week = lambda r: units.get((r.ProductKey, r.WeekStart - timedelta(7)), 0)
    assert sum((r.ForecastUnits - r.ActualUnits) ** 2 for r in tested) < sum((last_week(r) - r.ActualUnits) ** 2 for r in tested)
    assert 0.5 < sum(r.ForecastUnits for r in tested) / sum(r.ActualUnits for r in tested) < 2
    # Without the sales from some week on, forecasts up to that week stay the same.
    cut = weeks[10]
    earlier = sales_planning.forecast_units(fact.where(sales_planning.order_date() < cut), Warehouse.fresh(spark, "demand_cut"))
    again = {(r.ProductKey, r.WeekStart): r.ForecastUnits for r in earlier.where(earlier.WeekStart >= weeks[0]).collect()}
    assert again and again == pytest.approx({key: forecast[key] for key in again})


def test_batches_followed_one_by_one_equal_a_single_run(spark, odd_dir):
    stage = read_source(spark, odd_dir, "retail_stage")
    at_once = reject_followup.follow_rejects(stage, Warehouse.fresh(spark, "at_once"))
    first, last = stage.selectExpr("min(BatchID)", "max(BatchID)").first()
    wh = Warehouse.fresh(spark, "in_steps")
    for until in (first + (last - first) // 3, first + 2 * (last - first) // 3, last, last):
        in_steps = reject_followup.follow_rejects(stage.where(stage.BatchID <= until), wh, orders_per_range=1_000)
    assert_same_rows(rows_of_spark(in_steps), rows_of_spark(at_once))


def test_a_line_valid_before_its_last_rejection_is_outdated(spark):
    def row(batch: int, line: int, units: int) -> tuple:
        """A made-up staged row; no units make it invalid."""
        return (batch, "POS", 1, line, "2024-01-10", 7, "A", 1, "P", "C", 1, "S", units, Decimal(1), Decimal(0), date(2024, 1, 11))

    wh = Warehouse.fresh(spark, "outcomes")
    rows = [row(1, 1, 1), row(1, 2, 0), row(1, 3, 0), row(1, 4, 1)]
    follow = lambda: {r.OrderLineID: r.Outcome for r in reject_followup.follow_rejects(spark.createDataFrame(rows, STAGE_SCHEMA), wh).collect()}
    assert follow() == {2: "Missing", 3: "Missing"}
    rows += [row(2, 1, 0), row(2, 2, 5)]
    assert follow() == {1: "Outdated", 2: "Repaired", 3: "Missing"}
    rows += [row(3, 2, 0)]
    assert follow() == {1: "Outdated", 2: "Outdated", 3: "Missing"}
