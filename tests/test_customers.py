"""Slowly changing customer dimensions against set-based DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for
from tidewater.plans import customers as cu

CASES = [
    (cu.scd_type0, cu.TYPE0_SQL),
    (cu.scd_type1, cu.TYPE1_SQL),
    (cu.scd_type2, cu.TYPE2_SQL),
    (cu.scd_type3, cu.TYPE3_SQL),
    (cu.scd_type4_current, cu.TYPE1_SQL),
    (cu.scd_type4_history, cu.TYPE4_HISTORY_SQL),
    (cu.scd_type6, cu.TYPE6_SQL),
    (cu.scd_current, cu.CURRENT_SQL),
    (cu.job_scd_customer, cu.JOB_COUNTS_SQL),
    (cu.snapshot_change_classes, cu.CHANGE_CLASSES_SQL),
    (cu.scd_as_of_lookup, cu.AS_OF_LOOKUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(query(spark, tables_dir)), rows_of_duck(duck_for(tables_dir), sql))


def _dims(spark, snaps, tables=cu.ALL_TABLES):
    from tidewater.sources.warehouse import Warehouse

    d = cu.CustomerDimensions(Warehouse.fresh(spark, "t_scd"), tables)
    d.run(snaps)
    return d


def _snapshots(spark):
    from datetime import date

    # Made-up customers: 1 moves and moves back, 2 changes e-mail case only, 3 is unchanged,
    # 4 arrives late, 5 leaves the second extract and returns with a new tier.
    rows = [
        (1, 1, "Ann Lee", "ann@x.test", "York", "Gold", date(2024, 1, 1)),
        (1, 2, "Bo Ma", "bo@x.test", "Leeds", "Silver", date(2024, 1, 1)),
        (1, 3, "Cy Oh", None, "Bath", None, date(2024, 1, 1)),
        (1, 5, "Di Su", "di@x.test", "Hull", "Bronze", date(2024, 1, 1)),
        (2, 1, "Ann Lee", "ann@x.test", "Leeds", "Gold", date(2024, 4, 1)),
        (2, 2, "Bo Ma", "BO@x.test", "Leeds", "Silver", date(2024, 4, 1)),
        (2, 3, "Cy Oh", None, "Bath", None, date(2024, 4, 1)),
        (2, 3, "Cy Oh", None, "Bath", None, date(2024, 4, 1)),
        (3, 1, "Ann Lee", "ann@x.test", "York", "Gold", date(2024, 7, 1)),
        (3, 4, "Ed Wu", "ed@x.test", "York", "Gold", date(2024, 7, 1)),
        (3, 5, "Di Su", "di@x.test", "Hull", "Gold", date(2024, 7, 1)),
    ]
    schema = ("BatchID int, BusinessCustomerID long, FullName string, Email string, City string, "
              "LoyaltyTier string, SourceEffectiveDate date")
    return spark.createDataFrame(rows, schema)


def test_versions_are_contiguous_with_one_current(spark):
    d = _dims(spark, _snapshots(spark), ["scd_type2", "scd_type6"])
    t2 = d.table("scd_type2")
    assert t2.count() == 9
    assert t2.groupBy("BusinessCustomerID").agg(F.sum("IsCurrent").alias("c")).where("c <> 1").count() == 0
    one = {r.CustomerKey: r for r in t2.where("BusinessCustomerID = 1").collect()}
    assert sorted(one) == [1, 5, 7]
    assert str(one[1].EffectiveEndDate) == "2024-03-31" and str(one[5].EffectiveEndDate) == "2024-06-30"
    t6 = {r.CustomerKey: r.PreviousCity for r in d.table("scd_type6").collect()}
    assert t6[5] == "York" and t6[7] == "Leeds" and t6[1] is None
    assert t6[6] == "Leeds"  # an e-mail-only change still carries the replaced city


def test_type3_remembers_city_only_when_city_changes(spark):
    d = _dims(spark, _snapshots(spark), ["scd_type3"])
    rows = {r.BusinessCustomerID: r for r in d.table("scd_type3").collect()}
    assert rows[1].City == "York" and rows[1].PreviousCity == "Leeds"
    assert rows[2].Email == "BO@x.test" and rows[2].PreviousCity is None
    assert rows[5].LoyaltyTier == "Gold" and rows[5].PreviousCity is None


def test_reapplying_last_snapshot_changes_nothing(spark):
    snaps = _snapshots(spark)
    d = _dims(spark, snaps)
    before = {n: d.table(n).collect() for n in cu.ALL_TABLES}
    d.apply(snaps.where("BatchID = 3"), 3, "2024-07-01")
    for n in cu.ALL_TABLES:
        assert sorted(map(tuple, d.table(n).collect())) == sorted(map(tuple, before[n])), n


def test_change_dated_before_current_start_is_rejected(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    snaps = _snapshots(spark)
    d = _dims(spark, snaps.where("BatchID <= 2"), ["scd_type2"])
    with pytest.raises((PySparkException, Py4JJavaError)):
        d.apply(snaps.where("BatchID = 3"), 3, "2024-02-01")


def test_restart_after_a_half_written_snapshot(spark):
    from tidewater.sources.warehouse import Warehouse

    snaps = _snapshots(spark)
    whole = _dims(spark, snaps)
    wh = Warehouse.fresh(spark, "t_scd_restart")
    d = cu.CustomerDimensions(wh)
    d.run(snaps.where("BatchID <= 2"))
    # A stop inside snapshot 3: one table already rewritten, nothing recorded for the snapshot.
    wh.overwrite(d.table("scd_type2").where("IsCurrent = 0"), "scd_type2")
    again = cu.CustomerDimensions(wh)
    again.run(snaps)
    for n in cu.ALL_TABLES:
        assert sorted(map(tuple, again.table(n).collect())) == sorted(map(tuple, whole.table(n).collect())), n


def test_a_guest_account_with_many_orders_is_split(spark):
    from datetime import date

    # Made-up orders: account 1 and orders without a customer are frequent, 5 is not; 9 is unknown.
    orders = spark.range(300).selectExpr(
        "id AS OrderID", "date_add(DATE'2023-12-30', CAST(id AS INT)) AS OrderDate",
        "CASE WHEN id % 3 = 0 THEN 1L WHEN id % 3 = 1 THEN NULL WHEN id % 30 = 2 THEN 9L ELSE 5L END AS CustomerID",
    )
    versions = _dims(spark, _snapshots(spark), ["scd_type2"]).table("scd_type2")
    whole, split = cu.as_of_lookup(orders, versions), cu.as_of_lookup(orders, versions, orders_per_part=7)
    rows = {r.OrderID: r for r in split.collect()}
    assert len(rows) == split.count() == 300 and set(whole.collect()) == set(rows.values())
    assert rows[0].City is None and rows[3].OrderDate == date(2024, 1, 2) and rows[3].City == "York"
    assert rows[150].City == "Leeds" and rows[1].CustomerKey is None
