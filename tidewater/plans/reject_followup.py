"""Rejected order lines followed until a later batch delivers them validly.

The stored table has a row for every line that was ever staged, since a line may be
valid first and rejected later.  New batches fold into it: only the ranges of
OrderID that they hold are read and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.quality import VALID
from tidewater.plans import retail
from tidewater.plans.retail_jobs import LABELED_BATCHES_SQL
from tidewater.sources.ranges import RangedFiles
from tidewater.sources.tables import read_source
from tidewater.sources.warehouse import Warehouse

#: RepairedBatchID is the first valid batch after the last rejection, or the first of all
#: without one.  ValidBefore tells whether an earlier batch held the line validly.
STATE_SCHEMA = T.StructType([
    T.StructField("OrderID", T.LongType()),
    T.StructField("OrderLineID", T.IntegerType()),
    T.StructField("FirstRejectedBatchID", T.IntegerType()),
    T.StructField("LastRejectedBatchID", T.IntegerType()),
    T.StructField("RejectedBatches", T.IntegerType()),
    T.StructField("ErrorReason", T.StringType()),
    T.StructField("RepairedBatchID", T.IntegerType()),
    T.StructField("ValidBefore", T.BooleanType()),
])


def line_states(stage: DataFrame) -> DataFrame:
    """What whole batches tell about each of their lines."""
    seen = retail.label_stage(stage).select(*retail.KEY, "BatchID", "ValidationStatus").distinct()
    rejected = F.col("ValidationStatus") != VALID
    batch = F.when(rejected, F.col("BatchID"))
    lines = seen.groupBy(*retail.KEY).agg(
        F.min(batch).alias("FirstRejectedBatchID"),
        F.max(batch).alias("LastRejectedBatchID"),
        F.count(batch).cast("int").alias("RejectedBatches"),
        F.max_by("ValidationStatus", batch).alias("ErrorReason"),
        # At most one number per batch.
        F.collect_set(F.when(~rejected, F.col("BatchID"))).alias("valid"),
    )
    last = F.col("LastRejectedBatchID")
    return lines.select(
        *[c for c in lines.columns if c != "valid"],
        F.array_min(F.filter("valid", lambda b: last.isNull() | (b > last))).alias("RepairedBatchID"),
        F.coalesce(F.exists("valid", lambda b: b < last), F.lit(False)).alias("ValidBefore"),
    )


def folded(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """Stored line states after later batches."""
    old, new = (lambda c: F.col(f"old.{c}")), (lambda c: F.col(f"new.{c}"))
    again = F.coalesce(new("RejectedBatches") > 0, F.lit(False))
    latest = lambda c: F.when(again, new(c)).otherwise(old(c)).alias(c)
    was_valid = F.coalesce(old("ValidBefore"), F.lit(False))
    since = was_valid | old("RepairedBatchID").isNotNull() | new("ValidBefore")
    pairs = stored.alias("old").join(newer.alias("new"), retail.KEY, "full")
    count = lambda side: F.coalesce(side("RejectedBatches"), F.lit(0))
    return pairs.select(
        *retail.KEY,
        F.coalesce(old("FirstRejectedBatchID"), new("FirstRejectedBatchID")).alias("FirstRejectedBatchID"),
        latest("LastRejectedBatchID"),
        (count(old) + count(new)).alias("RejectedBatches"),
        latest("ErrorReason"),
        F.when(again, new("RepairedBatchID")).otherwise(F.coalesce(old("RepairedBatchID"), new("RepairedBatchID"))).alias("RepairedBatchID"),
        F.when(again, since).otherwise(was_valid).alias("ValidBefore"),
    )


def follow_rejects(stage: DataFrame, warehouse: Warehouse, orders_per_range: int = 2_000_000) -> DataFrame:
    """Bring the stored follow-up up to date with batches it has not seen; returns the rejected lines.

    Batches must arrive in rising BatchID order, several at once if need be.  The list
    of followed batches is written last, so a run that stopped is simply repeated.
    """
    files = RangedFiles(warehouse.spark, f"{warehouse.root}/reject_followup", STATE_SCHEMA, "OrderID", orders_per_range)
    todo, state, runs = retail.conform_stage(stage), None, 0
    if warehouse.exists("followed_batches"):
        followed = warehouse.table("followed_batches")
        runs, state = followed.agg(F.max("Run"), F.max_by("State", "Run")).first()
        todo = todo.join(followed, "BatchID", "left_anti")
    if not todo.isEmpty():
        newer = line_states(todo)
        ranges = files.touched(todo)
        state = files.replace(state, files.arranged(folded(files.read(state, ranges), newer)), ranges)
        batches = todo.select("BatchID").distinct()
        warehouse.append(batches.select("BatchID", F.lit(runs + 1).alias("Run"), F.lit(state).alias("State")), "followed_batches")
    outcome = F.when(F.col("RepairedBatchID").isNotNull(), "Repaired").when(F.col("ValidBefore"), "Outdated").otherwise("Missing")
    rejected = files.read(state).where("FirstRejectedBatchID IS NOT NULL")
    return rejected.withColumn("Outcome", outcome).drop("ValidBefore")


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line that was ever rejected, and whether a later batch repaired it."""
    return follow_rejects(read_source(spark, tables_dir, "retail_stage"), Warehouse.fresh(spark, "followup"))


# --- DuckDB statement of the same answer ----------------------------------------------

REJECTED_LINES_SQL = f"""
WITH e AS (SELECT DISTINCT OrderID, OrderLineID, BatchID, st FROM ({LABELED_BATCHES_SQL})),
r AS (
  SELECT OrderID, OrderLineID, min(BatchID) AS f, max(BatchID) AS l, count(*) AS n, arg_max(st, BatchID) AS reason
  FROM e WHERE st <> 'Valid' GROUP BY ALL
),
v AS (
  SELECT r.*, min(e.BatchID) FILTER (e.BatchID > l) AS repaired, count(e.BatchID) AS valid
  FROM r LEFT JOIN e ON e.OrderID = r.OrderID AND e.OrderLineID = r.OrderLineID AND e.st = 'Valid' GROUP BY ALL
)
SELECT OrderID, OrderLineID, f, l, n, reason, repaired,
       CASE WHEN repaired IS NOT NULL THEN 'Repaired' WHEN valid > 0 THEN 'Outdated' ELSE 'Missing' END AS Outcome
FROM v
"""
