"""Retail loads against DuckDB statements, plus restart and repeat behaviour."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for
from tidewater.operators.quality import keep_valid
from tidewater.plans import retail_jobs as rj
from tidewater.plans.retail import (
    KEY,
    STAGE_COLUMNS,
    STAGE_SCHEMA,
    curated_rows,
    empty_curated,
    fold_full_upserts,
    label_arranged,
    label_stage,
)
from tidewater.sources.ranges import FILE, RANGE, RangedFiles

CASES = [
    (rj.job_batch_elt, rj.CURATED_SQL),
    (rj.batch_elt_resume, rj.CURATED_SQL),
    (rj.batch_merge_metrics, rj.MERGE_METRICS_SQL),
    (rj.gold_daily_sales, rj.DAILY_SUMMARY_SQL),
    (rj.rpt_category_revenue, rj.CATEGORY_REVENUE_SQL),
    (rj.job_jsonl_medallion, rj.DAILY_SUMMARY_SQL),
    (rj.job_json_warehouse, rj.JSON_WAREHOUSE_SQL),
    (rj.job_csv_medallion, rj.CSV_CATEGORY_SALES_SQL),
    (rj.job_text_stage_load, rj.TEXT_STAGE_FACTS_SQL),
    (rj.rpt_category_units, rj.TEXT_CATEGORY_UNITS_SQL),
    (rj.rpt_sales_detail, rj.TEXT_SALES_DETAIL_SQL),
    (rj.load_typed_stage, rj.TYPED_STAGE_REJECTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(query(spark, tables_dir)), rows_of_duck(duck_for(tables_dir), sql))


def test_inserted_keys_equal_curated_rows(spark, odd_dir):
    load = rj.batch_load(spark, odd_dir)
    inserted = load.metrics().agg(F.sum("KeysInserted")).first()[0]
    assert inserted == load.curated().count()


def test_rerun_of_recorded_batches_changes_nothing(spark, small_dir):
    load = rj.batch_load(spark, small_dir)
    before = load.curated()
    errors_before = load.errors().count()
    load.run(rj._stage(spark, small_dir))
    assert load.curated().exceptAll(before).count() == 0
    assert load.errors().count() == errors_before


def test_interrupted_pass_is_redone_without_repeated_errors(spark, small_dir):
    from tidewater.plans.batch_load import BatchLoad
    from tidewater.sources.warehouse import Warehouse

    stage = rj._stage(spark, small_dir)
    whole = rj.batch_load(spark, small_dir)
    load = BatchLoad(Warehouse.fresh(spark, "t_resume"), rj.DEFAULT_RUN_DATE)
    load.run(stage, batches_per_pass=30, max_passes=2)
    with pytest.raises(InterruptedError):
        load.apply_pass(load.pending(stage).where(F.col("BatchID") < 6100), interrupt_before_commit=True)
    load.run(stage, batches_per_pass=50)
    for a, b in [(load.curated(), whole.curated()), (load.errors(), whole.errors())]:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    summary = load.wh.table(load.view)
    assert summary.exceptAll(whole.wh.table(whole.view)).count() == 0


def test_partial_merge_keeps_first_loaded_names(spark):
    from tidewater.plans.retail import fold_partial_upserts, PARTIAL_UPDATE_COLUMNS

    cols = ["OrderID", "OrderLineID", "CustomerName", "Quantity", "BatchID"]
    # Made-up order lines: the second batch renames the customer and changes the quantity.
    rows = spark.createDataFrame([(1, 1, "Ann", 1, 1), (1, 1, "ANN", 2, 2), (2, 1, "Bo", 5, 2)], cols)
    out = {r.OrderID: r for r in fold_partial_upserts(None, rows, [c for c in PARTIAL_UPDATE_COLUMNS if c in cols]).collect()}
    assert out[1].CustomerName == "Ann" and out[1].Quantity == 2 and out[1].BatchID == 2
    assert out[2].CustomerName == "Bo"


def test_view_and_sql_over_saved_tables(spark, small_dir):
    load = rj.batch_load(spark, small_dir)
    assert load.wh.table(load.view).count() == load.wh.table("daily_sales_summary").count()
    assert load.wh.sql("SELECT count(*) FROM curated_sales").first()[0] == load.curated().count()


def test_empty_stage_gives_empty_tables(spark):
    from tidewater.plans.batch_load import BatchLoad
    from tidewater.plans.retail import STAGE_SCHEMA, empty_curated
    from tidewater.sources.warehouse import Warehouse

    load = BatchLoad(Warehouse.fresh(spark, "t_empty"), rj.DEFAULT_RUN_DATE)
    assert load.run(spark.createDataFrame([], STAGE_SCHEMA)) is None
    assert empty_curated(spark).columns[:2] == ["OrderID", "OrderLineID"]


def test_rows_breaking_two_rules_get_the_first(spark):
    from tidewater.plans.retail import STAGE_SCHEMA, label_stage

    # Made-up stage rows: bad quantity and bad price together, then two different rows for one key.
    base = [6001, "POS", 1, 1, "2024-01-02", 5, "A", 7, "P", "Toys", 3, "S", -1, 0, 0, None]
    other = [6001, "POS", 2, 1, "2024-01-02", 5, "A", 7, "P", "Toys", 3, "S", 1, 2, 0, None]
    other2 = list(other)
    other2[12] = 2
    from datetime import date
    from decimal import Decimal

    rows = []
    for r in (base, other, other2):
        r = list(r)
        r[13] = Decimal(r[13]).quantize(Decimal("0.01"))
        r[14] = Decimal(r[14]).quantize(Decimal("0.01"))
        r[15] = date(2024, 1, 3)
        rows.append(tuple(r))
    labels = {(r.OrderID, r.Quantity): r.ValidationStatus for r in label_stage(spark.createDataFrame(rows, STAGE_SCHEMA)).collect()}
    assert labels == {(1, -1): "Invalid Quantity", (2, 1): "Duplicate Key", (2, 2): "Duplicate Key"}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_change_log_matches_duckdb(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(rj.curated_change_log(spark, tables_dir)),
                     rows_of_duck(duck_for(tables_dir), rj.CHANGE_LOG_SQL))


def test_staged_rows_move_once_and_keep_their_labels(spark, tmp_path):
    # Made-up order lines.
    row = (1, "POS", 7, 1, "2024-03-01", 5, "Ann", 3, "Cup", "Home", 2, "North", 4, Decimal("2.50"), Decimal(0), date(2024, 3, 2))
    line = lambda order, quantity, batch=1: (batch, row[1], order, *row[3:12], quantity, *row[13:])
    # Order 8 floods its batch with different rows, order 9 with copies.
    rows = [line(7, 4), line(7, 5, batch=2), line(10, -1), line(None, 1), line(None, 2)]
    rows += [line(8, n) for n in range(1, 30)] + [line(9, 1)] * 30
    stage = spark.createDataFrame(rows, STAGE_SCHEMA)
    files = RangedFiles(spark, str(tmp_path), empty_curated(spark).schema, "OrderID")
    labels = lambda found: sorted(found.select(*STAGE_COLUMNS, "ValidationStatus").collect(), key=str)
    expected = labels(label_stage(stage))
    assert len(expected) == 35
    dealt = label_arranged(stage, files)
    assert labels(dealt) == expected
    assert labels(label_arranged(stage, files, crowd=10)) == expected
    latest = fold_full_upserts(None, curated_rows(keep_valid(dealt)), [RANGE, FILE, *KEY])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
