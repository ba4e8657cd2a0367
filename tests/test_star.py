"""Star schema and its reports against independent DuckDB statements."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for
from tidewater.plans import star_reports as sr

CASES = [
    (sr.rpt_category_state_3nf, sr.CATEGORY_STATE_3NF_SQL),
    (sr.rpt_category_state_star, sr.CATEGORY_STATE_STAR_SQL),
    (sr.reconcile_3nf_star, sr.RECONCILE_3NF_STAR_SQL),
    (sr.fact_sales, sr.FACT_SALES_SQL),
    (sr.dim_date, sr.DIM_DATE_SQL),
    (sr.dim_product, sr.DIM_PRODUCT_SQL),
    (sr.dim_customer, sr.DIM_CUSTOMER_SQL),
    (sr.dim_store, sr.DIM_STORE_SQL),
    (sr.dim_promotion, sr.DIM_PROMOTION_SQL),
    (sr.rpt_monthly_profit, sr.MONTHLY_PROFIT_SQL),
    (sr.rpt_top_products, sr.TOP_PRODUCTS_SQL),
    (sr.rpt_store_productivity, sr.STORE_PRODUCTIVITY_SQL),
    (sr.rpt_loyalty, sr.LOYALTY_SQL),
    (sr.rpt_promotions, sr.PROMOTIONS_SQL),
    (sr.rpt_quarterly_star, sr.QUARTERLY_STAR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    got = rows_of_spark(query(spark, tables_dir))
    want = rows_of_duck(duck_for(tables_dir), sql)
    assert_same_rows(got, want)


def test_reconcile_is_empty(spark, small_dir):
    assert sr.reconcile_3nf_star(spark, small_dir).count() == 0


def test_dim_date_week_and_names(spark, small_dir):
    from datetime import date

    from pyspark.sql import functions as F

    from tidewater.plans.star import dim_date

    df = spark.createDataFrame([(date(2024, 12, 15),), (date(2024, 1, 1),)], "OrderDate date")
    row = dim_date(df).where(F.col("DateKey") == 20241215).first()
    assert row.WeekNumber == 51 and row.DayOfWeek == "Sunday" and row.MonthName == "December"
    assert row.IsWeekend and row.QuarterName == "Q4"


def test_fact_keys_dense_and_layout_free(spark, small_dir):
    from pyspark.sql import functions as F

    base = sr.fact_sales(spark, small_dir)
    stats = base.agg(F.min("SalesKey"), F.max("SalesKey"), F.count("*"), F.count_distinct("SalesKey")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sr.fact_sales(spark, small_dir)
        assert again.select("SalesKey", "OrderLineID").exceptAll(base.select("SalesKey", "OrderLineID")).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_no_python_udf_or_single_partition_window_in_fact(spark, small_dir):
    plan = sr.fact_sales(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only global window is the running offset over one count per range.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_n" in w for w in windows)


def test_star_build_replaces_tables(spark, small_dir):
    from tidewater.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "t_star")
    first = sr.job_star_build(spark, small_dir, warehouse=wh).count()
    again = sr.job_star_build(spark, small_dir, warehouse=wh)
    assert again.count() == first
    assert_same_rows(rows_of_spark(again), rows_of_duck(duck_for(small_dir), sr.FACT_SALES_SQL))
    for name in sr.STAR_TABLES:
        assert wh.exists(name)
