"""Row-change operators: merges, deletes and their edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.operators import mutate

SCHEMA = "id long, name string, qty int"


def test_merge_upsert_replaces_inserts_and_keeps(spark):
    # Made-up rows: 1 is replaced (with a NULL name), 3 is new, 2 is untouched; NULL keys never match.
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (None, "n", 9)], SCHEMA)
    source = spark.createDataFrame([(1, None, 5), (3, "c", 3), (None, "m", 7)], SCHEMA)
    got = sorted(mutate.merge_upsert(target, source, ["id"]).collect(), key=lambda r: (r.id is None, r.id or 0, r.name or ""))
    assert [tuple(r) for r in got] == [(1, None, 5), (2, "b", 2), (3, "c", 3), (None, "m", 7), (None, "n", 9)]


def test_merge_rejects_duplicate_source_keys(spark):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    target = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    source = spark.createDataFrame([(1, "x", 2), (1, "y", 3)], SCHEMA)
    with pytest.raises((PySparkException, Py4JJavaError)):
        mutate.merge_upsert(target, source, ["id"]).collect()


def test_merge_partial_updates_listed_columns_only(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA)
    source = spark.createDataFrame([(1, "renamed", 10), (4, "d", 4)], SCHEMA)
    got = sorted(tuple(r) for r in mutate.merge_partial(target, source, ["id"], ["qty"]).collect())
    assert got == [(1, "a", 10), (2, "b", 2), (4, "d", 4)]


def test_merging_the_same_source_twice_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA)
    source = spark.createDataFrame([(2, "B", 20), (5, "e", 5)], SCHEMA)
    once = mutate.merge_upsert(target, source, ["id"])
    twice = mutate.merge_upsert(once, source, ["id"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_delete_where_keeps_null_conditions_and_delete_all_keeps_schema(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, None, 2), (3, "x", 3)], SCHEMA)
    kept = mutate.delete_where(target, F.col("name") == "x")
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    empty = mutate.delete_all(target)
    assert empty.count() == 0 and empty.schema == target.schema
