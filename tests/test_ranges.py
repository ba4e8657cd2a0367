"""Changes rewrite only the ranges they touch, runs add up, and numbering needs no stored rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for
from tidewater.operators.keys import numbered_by
from tidewater.plans import curated_jobs, retail_jobs, star_reports
from tidewater.plans.batch_load import BatchLoad
from tidewater.plans.retail import fold_full_upserts, without_cancelled
from tidewater.sources.ranges import FILE, RANGE, RangedFiles
from tidewater.sources.tables import read_sources
from tidewater.sources.warehouse import Warehouse

LAST = 6150


def test_a_batch_leaves_the_files_of_other_ranges(spark, small_dir):
    stage = retail_jobs._stage(spark, small_dir)
    span = stage.agg(F.min("OrderID"), F.max("OrderID")).first()
    load = BatchLoad(Warehouse.fresh(spark, "t_ranges"), "2026-01-31", orders_per_range=(span[1] - span[0]) // 20 + 1)
    load.run(stage.where(F.col("BatchID") < LAST))
    before = load.curated_files.folders(load._curated_state())
    touched = load.curated_files.touched(stage.where(F.col("BatchID") == LAST))
    load.run(stage.where(F.col("BatchID") <= LAST))
    after = load.curated_files.folders(load._curated_state())
    kept = {number for number in before if after[number] == before[number]}
    assert kept and kept >= set(before) - touched
    assert load.wh.table("curated_sales").count() == load.curated().count()
    load.run(stage)
    assert_same_rows(rows_of_spark(load.curated()), rows_of_duck(duck_for(small_dir), retail_jobs.CURATED_SQL))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_later_batches_fold_into_stored_tables(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    s = read_sources(spark, tables_dir, "retail_stage", "line_cancellation")
    stage, cancelled = s["retail_stage"], s["line_cancellation"]
    early = F.col("BatchID") < LAST
    duck = duck_for(tables_dir)
    lines = Warehouse.fresh(spark, "t_lines")
    retail_jobs.jsonl_medallion(spark, retail_jobs._stage(spark, tables_dir).where(early), lines)
    both = retail_jobs.jsonl_medallion(spark, retail_jobs._stage(spark, tables_dir), lines)
    assert_same_rows(rows_of_spark(both["gold"]), rows_of_duck(duck, retail_jobs.DAILY_SUMMARY_SQL))
    assert both["bronze"].count() == stage.count()
    removed = Warehouse.fresh(spark, "t_removed")
    curated_jobs.load_with_cancellations(stage.where(early), cancelled.where(early), removed)
    for _ in range(2):  # applying the last batches again changes nothing
        curated = curated_jobs.load_with_cancellations(stage, cancelled, removed)
        assert_same_rows(rows_of_spark(curated), rows_of_duck(duck, curated_jobs.WITHOUT_CANCELLED_SQL))


def test_numbers_do_not_depend_on_partitions(spark):
    ids = [None, -(2**63), 2**63 - 1, 0, 5, 5, 7, 8, 9]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(ids)], "k long, i int")
    in_order = sorted(enumerate(ids), key=lambda row: (row[1] is not None, row[1] or 0, row[0]))  # NULL first
    want = {(k, i): n for n, (i, k) in enumerate(in_order, 1)}
    for parts in (1, 7):
        for ranges in (1, 3, 1000):
            found = numbered_by(rows.repartition(parts), ["k", "i"], "n", ranges).collect()
            assert {(r.k, r.i): r.n for r in found} == want
    assert numbered_by(rows.where("false"), ["k", "i"], "n").collect() == []


def test_detail_listing_is_stored(spark, small_dir):
    out = retail_jobs.text_stage_load(spark, small_dir, wh := Warehouse.fresh(spark, "t_detail"))
    assert_same_rows(rows_of_spark(wh.table("sales_detail")), rows_of_duck(duck_for(small_dir), retail_jobs.TEXT_SALES_DETAIL_SQL))
    assert out["detail"].columns[:3] == ["SalesKey", "OrderID", "OrderDate"]


def test_quarterly_report_builds_no_fact_table(spark, small_dir, monkeypatch):
    monkeypatch.setattr(star_reports.star, "fact_sales", None)
    assert star_reports.rpt_quarterly_star(spark, small_dir).columns


def test_large_changes_get_more_tasks(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id AS OrderID", "id % 3 AS n")
    files = RangedFiles(spark, str(tmp_path), rows.schema, "OrderID", width=50)
    assert files.sized(800, per_task=100).tasks is None  # the session's 8 tasks will do
    large = files.sized(4000, per_task=100)
    dealt = large.arranged(rows).groupBy(F.spark_partition_id()).count().agg(F.count("*"), F.max("count")).first()
    assert large.tasks == 40 and dealt[0] > 30 and dealt[1] < 300
    # Stored and new rows meet in the same tasks without moving again.
    state = large.replace(None, large.arranged(rows), large.touched(rows))
    pool = large.arranged(large.read(state)).unionByName(large.arranged(rows))
    latest = fold_full_upserts(None, pool, [RANGE, FILE, "OrderID"], order="n")
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert latest.count() == 4000


def test_cancellations_leave_lines_in_their_tasks(spark, tmp_path):
    # Made-up lines and cancellations.
    lines = spark.createDataFrame([(1, 1, 5), (1, 2, 3), (2, 1, 3), (None, 1, 3)], "OrderID long, OrderLineID int, BatchID int")
    cancelled = spark.createDataFrame([(1, None, 4), (2, 1, 3), (None, 1, 9)], lines.schema)
    files = RangedFiles(spark, str(tmp_path), lines.schema, "OrderID")
    kept = without_cancelled(files.arranged(lines), files.arranged(cancelled))
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert {(r.OrderID, r.OrderLineID, r.BatchID) for r in kept.collect()} == {(1, 1, 5), (None, 1, 3)}
