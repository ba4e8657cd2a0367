"""Streaming loads end with the batch loads' tables, across restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for
from tidewater.plans import retail_jobs, trips
from tidewater.streaming import retail as sretail
from tidewater.streaming import trips as strips

CASES = [
    (sretail.stream_retail_upsert, retail_jobs.CURATED_SQL),
    (sretail.stream_gold_daily_sales, retail_jobs.DAILY_SUMMARY_SQL),
    (strips.stream_trip_summary, trips.SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(query(spark, tables_dir)), rows_of_duck(duck_for(tables_dir), sql))


def test_restart_neither_skips_nor_repeats(spark, odd_dir):
    from tidewater.plans.retail import conform_stage
    from tidewater.sources.tables import read_source
    from tidewater.sources.warehouse import Warehouse

    stage = conform_stage(read_source(spark, odd_dir, "retail_stage"))
    wh = Warehouse.fresh(spark, "t_stream")
    landing = f"{wh.root}/landing"
    job = sretail.StreamingUpsert(wh, keep_summary=True)
    sretail.land_batches(stage.where("BatchID < 6080"), landing)
    job.run(landing, files_per_batch=25)
    # The same micro-batch delivered again after a failure changes nothing.
    last_epoch = job._ledger().agg(F.max("EpochID")).first()[0]
    job.apply(stage.where("BatchID < 6005"), last_epoch)
    sretail.land_batches(stage.where("BatchID >= 6080"), landing)
    again = sretail.StreamingUpsert(wh, keep_summary=True)
    again.run(landing, files_per_batch=25)
    whole = retail_jobs.batch_load(spark, odd_dir)
    for a, b in [(again.curated(), whole.curated()), (again.errors(), whole.errors()),
                 (again.summary(), whole.wh.table("daily_sales_summary"))]:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stored_lines_stay_where_they_are(spark, odd_dir):
    from tidewater.plans.retail import conform_stage
    from tidewater.sources.tables import read_source
    from tidewater.sources.warehouse import Warehouse

    stage = conform_stage(read_source(spark, odd_dir, "retail_stage"))
    job = sretail.StreamingUpsert(Warehouse.fresh(spark, "t_stream_files"), keep_summary=True)
    job.apply(stage.where("BatchID < 6080"), 0)
    before = set(job.curated().inputFiles())
    job.apply(stage.where("BatchID >= 6080"), 1)
    assert before and before < set(job.curated().inputFiles())
    # Each key's newest row is found without a shuffle.
    assert "Exchange" not in job.curated()._jdf.queryExecution().executedPlan().toString()


def test_trip_stream_restart_keeps_running_totals(spark, small_dir):
    from tidewater.sources.tables import read_source
    from tidewater.sources.warehouse import Warehouse

    trip = read_source(spark, small_dir, "trip")
    wh = Warehouse.fresh(spark, "t_trip_stream")
    landing = f"{wh.root}/landing"
    strips.land_trips(trip.where("PassengerCount IS NULL OR PassengerCount < 2"), landing, files=3)
    strips.StreamingTripSummary(wh).run(landing)
    strips.land_trips(trip.where("PassengerCount >= 2"), landing, files=3)
    job = strips.StreamingTripSummary(wh)
    job.run(landing)
    assert_same_rows(rows_of_spark(job.summary()), rows_of_duck(duck_for(small_dir), trips.SUMMARY_SQL))
