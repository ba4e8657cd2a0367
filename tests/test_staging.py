"""Stage checks, profiles and row changes against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for
from tidewater.plans import staging as st

CASES = [
    (st.dq_label_rows, st.LABEL_ROWS_SQL),
    (st.dq_quarantine, st.QUARANTINE_SQL),
    (st.dq_keep_valid, st.KEEP_VALID_SQL),
    (st.dq_violation_counts, st.VIOLATION_COUNTS_SQL),
    (st.dq_duplicate_keys, st.DUPLICATE_KEYS_SQL),
    (st.sales_measures, st.SALES_MEASURES_SQL),
    (st.assign_line_keys, st.ASSIGN_LINE_KEYS_SQL),
    (st.profile_table_counts, st.TABLE_COUNTS_SQL),
    (st.profile_value_distribution, st.VALUE_DISTRIBUTION_SQL),
    (st.profile_nulls, st.NULL_COUNTS_SQL),
    (st.profile_batches, st.BATCH_COUNTS_SQL),
    (st.update_where, st.UPDATE_TIER_SQL),
    (st.delete_where, st.DELETE_REASON_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(query(spark, tables_dir)), rows_of_duck(duck_for(tables_dir), sql))


def test_valid_plus_rejected_equals_input_per_batch(spark, odd_dir):
    stage = st._stage(spark, odd_dir)
    valid = st.dq_keep_valid(spark, odd_dir).groupBy("BatchID").count()
    bad = st.stage_errors(stage).groupBy("BatchID").count()
    total = stage.groupBy("BatchID").count()
    both = valid.unionByName(bad).groupBy("BatchID").agg(F.sum("count").alias("count"))
    assert both.exceptAll(total).count() == 0 and total.exceptAll(both).count() == 0


def test_rules_handle_nulls_and_bad_dates(spark):
    from tidewater.operators.quality import first_failure, retail_line_rules

    # Made-up stage rows: one per rule, plus a row breaking two rules and an all-NULL row.
    rows = [
        ("2024-02-30", 1, 1.0, 0.0, 1, 1, 1),
        ("2024-01-05", 0, 1.0, 0.0, 1, 1, 1),
        ("2024-01-05", 1, None, 0.0, 1, 1, 1),
        ("2024-01-05", 1, 1.0, 120.0, 1, 1, 1),
        ("2024-01-05", 1, 1.0, 5.0, -1, 1, 1),
        ("2024-01-05", 1, 1.0, 5.0, 1, 0, 1),
        ("2024-01-05", 1, 1.0, 5.0, 1, 1, 0),
        ("2024-01-05", -2, 0.0, 5.0, 1, 1, 1),
        (None, None, None, None, None, None, None),
        ("2024-01-05", 1, 1.0, 100.0, 1, 1, 1),
    ]
    schema = "OrderDate string, Quantity int, UnitPrice double, DiscountPct double, CustomerID int, ProductID int, StoreID int"
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(first_failure(retail_line_rules())).collect()]
    assert got == [
        "Invalid OrderDate", "Invalid Quantity", "Invalid Unit Price", "Invalid Discount Percent",
        "Invalid CustomerID", "Invalid ProductID", "Invalid StoreID", "Invalid Quantity",
        "Invalid OrderDate", "Valid",
    ]


def test_line_keys_continue_after_highest(spark):
    from tidewater.operators.keys import continue_keys, dense_keys

    first = dense_keys(spark.createDataFrame([(5, 1), (2, 1), (2, 2)], "OrderID long, OrderLineID int"),
                       ["OrderID", "OrderLineID"], "LineKey")
    later = spark.createDataFrame([(1, 1), (2, 2), (9, 1)], "OrderID long, OrderLineID int")
    added = continue_keys(later, first, ["OrderID", "OrderLineID"], "LineKey")
    assert sorted(tuple(r) for r in added.collect()) == [(1, 1, 4), (9, 1, 5)]


def test_update_from_sees_old_row_and_condition(spark):
    from tidewater.operators.mutate import update_from

    # Made-up rows: customer 1 matches and passes the condition, 2 matches but fails it, 3 has no match.
    target = spark.createDataFrame([(1, "York", 10), (2, "Leeds", 20), (3, "Bath", 30)], "id int, city string, n int")
    source = spark.createDataFrame([(1, "Hull"), (2, "Kent")], "id int, city string")
    out = update_from(
        target, source, ["id"],
        {"city": F.col("s.city"), "n": F.col("t.n") + 1},
        condition=F.col("t.n") < 15,
    )
    assert sorted(map(tuple, out.collect())) == [(1, "Hull", 11), (2, "Leeds", 20), (3, "Bath", 30)]


def test_insert_select_and_schema_guard(spark):
    from tidewater.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "t_insert")
    wh.overwrite(spark.createDataFrame([(1, "a", 1.5)], "id int, name string, v double"), "t")
    wh.insert_select(spark.createDataFrame([(2, "b")], "x long, y string"), "t", ["id", "name"])
    wh.insert_select(spark.createDataFrame([(3, "c", 2.0)], "p int, q string, r double"), "t")
    assert sorted(map(tuple, wh.table("t").collect())) == [(1, "a", 1.5), (2, "b", None), (3, "c", 2.0)]
    with pytest.raises(ValueError):
        wh.overwrite(spark.createDataFrame([(1,)], "id long"), "t", replace_schema=False)
