"""Retail order-line loading: validate, quarantine, upsert, summarise.

The staged rows arrive in numbered batches (``BatchID``) that must apply in
rising order.  Applying upserts one batch after another has a closed form:
with full replacement, a key's final row is its valid row from the highest
batch; with a partial merge, the untouched columns come from the key's first
valid row and the updated ones from its last.  The loaders below therefore
apply any number of pending batches in one distributed pass (one shuffle on
the business key) and get exactly the tables a batch-by-batch loop would
give, without one Spark job per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.money import AMOUNT, sales_amount_columns
from tidewater.functions.parse import strict_date
from tidewater.operators import quality
from tidewater.sources.buckets import BucketedLog
from tidewater.sources.ranges import FILE, RANGE, RangedFiles

KEY = ["OrderID", "OrderLineID"]

STAGE_SCHEMA = T.StructType(
    [
        T.StructField("BatchID", T.IntegerType()),
        T.StructField("SourceSystem", T.StringType()),
        T.StructField("OrderID", T.LongType()),
        T.StructField("OrderLineID", T.IntegerType()),
        T.StructField("OrderDate", T.StringType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("CustomerName", T.StringType()),
        T.StructField("ProductID", T.IntegerType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("CategoryName", T.StringType()),
        T.StructField("StoreID", T.IntegerType()),
        T.StructField("StoreName", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("UnitPrice", T.DecimalType(10, 2)),
        T.StructField("DiscountPct", T.DecimalType(5, 2)),
        T.StructField("LoadDate", T.DateType()),
    ]
)
STAGE_COLUMNS = [f.name for f in STAGE_SCHEMA.fields]

CURATED_COLUMNS = [
    "OrderID", "OrderLineID", "OrderDate", "CustomerID", "CustomerName", "ProductID",
    "ProductName", "CategoryName", "StoreID", "StoreName", "Quantity", "UnitPrice",
    "DiscountPct", "GrossSalesAmount", "DiscountAmount", "NetSalesAmount", "SourceSystem",
    "BatchID", "LoadDate",
]
# Columns a partial merge replaces on a key match; the rest keep first loaded values.
PARTIAL_UPDATE_COLUMNS = [
    "Quantity", "UnitPrice", "DiscountPct", "GrossSalesAmount", "DiscountAmount",
    "NetSalesAmount", "SourceSystem", "BatchID", "LoadDate",
]
ERROR_COLUMNS = ["BatchID", "SourceSystem", "OrderID", "OrderLineID", "ErrorReason", "ErrorCapturedDate"]
SUMMARY_KEY = ["OrderDate", "CategoryName", "StoreName"]


def conform_stage(df: DataFrame) -> DataFrame:
    """Select the 16 stage columns in order, cast to the stage types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGE_SCHEMA.fields])


def with_sales_measures(df: DataFrame) -> DataFrame:
    """Add gross, discount and net amounts, each rounded half up from exact inputs."""
    return df.withColumns(sales_amount_columns())


def curated_rows(valid: DataFrame) -> DataFrame:
    """Turn valid stage rows into curated rows: a real date and the three amounts."""
    typed = valid.withColumn("OrderDate", strict_date("OrderDate") if _is_text(valid, "OrderDate") else F.col("OrderDate"))
    return with_sales_measures(typed).select(*CURATED_COLUMNS, *_place(valid))


def empty_curated(spark) -> DataFrame:
    """A curated table with no rows (before any batch has been applied)."""
    return curated_rows(spark.createDataFrame([], STAGE_SCHEMA))


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.StringType)


def _place(rows: DataFrame) -> list[str]:
    """The columns that tell where ``rows`` will be stored, if they were dealt out already."""
    return [c for c in (RANGE, FILE) if c in rows.columns]


def label_stage(stage: DataFrame, rules: Sequence[quality.Rule] | None = None) -> DataFrame:
    """Distinct rows per batch, labelled 'Duplicate Key', the first failing rule or Valid."""
    return quality.label_batch_rows(
        stage, KEY, rules if rules is not None else quality.retail_line_rules()
    )


def label_arranged(
    stage: DataFrame, files: RangedFiles | BucketedLog, rules: Sequence[quality.Rule] | None = None, crowd: int = 100_000
) -> DataFrame:
    """:func:`label_stage`'s rows, already dealt to the tasks that will write them to ``files``.

    Whole rows move once: copies and conflicts of a key are found where its orders
    are stored.  Keys are counted in 65,536 shares first.  Shares of more than
    ``crowd`` rows may hold a key that floods its batch, so their rows take the
    way of :func:`label_stage`, which never gathers a key's rows in one task.
    """
    rules = rules if rules is not None else quality.retail_line_rules()
    part = ["BatchID", *KEY]
    share = F.pmod(F.hash(*part), F.lit(65_536))
    crowded = [row[0] for row in stage.groupBy(share.alias("share")).count().where(F.col("count") > crowd).collect()]
    rows = files.arranged(stage.where(~share.isin(crowded)) if crowded else stage)
    # Copies share a rank: one sort by key finds them and the conflicts, without a hash table of whole rows.
    place = Window.partitionBy(*_place(rows), *part)
    ranked = place.orderBy(*[c for c in stage.columns if c not in part])
    rows = rows.withColumns({"_row": F.row_number().over(ranked), "_rank": F.rank().over(ranked)})
    rows = rows.where("_row = _rank").drop("_row", "_rank")
    known = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in part))
    conflict = known & (F.count(F.lit(1)).over(place) > 1)
    labeled = rows.withColumn(
        "ValidationStatus", F.when(conflict, F.lit(quality.DUPLICATE)).otherwise(quality.first_failure(rules))
    )
    if crowded:
        labeled = files.arranged(labeled.drop(RANGE, FILE).unionByName(label_stage(stage.where(share.isin(crowded)), rules)))
    return labeled


def errors_from_labels(labeled: DataFrame, run_date: str | Column) -> DataFrame:
    """The error table's rows for rejected stage rows (identity, reason, capture date)."""
    return quality.quarantine(labeled, ["BatchID", "SourceSystem", "OrderID", "OrderLineID"], run_date)


def fold_full_upserts(current: DataFrame | None, rows: DataFrame, keys: Sequence[str] = KEY,
                      order: str = "BatchID") -> DataFrame:
    """Apply batches of valid rows (one row per key per batch) as successive full upserts.

    Equivalent to merging the batches one at a time in ``order``: every key
    ends with its row from the latest batch, and keys no batch touches keep
    their current row.  One shuffle on the key; no per-batch loop.
    """
    pool = rows if current is None else current.select(*rows.columns).unionByName(rows)
    latest = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return pool.withColumn("_pick", F.row_number().over(latest)).where("_pick = 1").drop("_pick")


def without_cancelled(curated: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Curated lines that no cancellation of their own or a later batch removed.

    A cancellation without an OrderLineID removes all lines of its order.  One
    from an earlier batch came before the line was sent again and leaves it.
    If both inputs were dealt out by :meth:`RangedFiles.arranged`, no line moves.
    """
    place, cancelled = _place(curated), F.col("_cancelled")
    marks = cancellations.where("OrderID IS NOT NULL AND BatchID IS NOT NULL")
    marks = marks.select(*KEY, F.col("BatchID").alias("_cancelled"), *place)
    pool = curated.unionByName(marks, allowMissingColumns=True)
    pool = pool.withColumn("_line", F.max(cancelled).over(Window.partitionBy(*place, *KEY)))
    whole = F.when(F.col("OrderLineID").isNull(), cancelled)
    pool = pool.withColumn("_order", F.max(whole).over(Window.partitionBy(*place, "OrderID")))
    kept = F.coalesce(F.greatest("_line", "_order") < F.col("BatchID"), F.lit(True))
    return pool.where(cancelled.isNull() & kept).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in curated.schema])


def upserted(files: RangedFiles, state: str | None, rows: DataFrame, cancellations: DataFrame | None = None) -> tuple[DataFrame | None, str]:
    """Upsert whole batches into a state of the curated files; only ranges they touch are read and written.

    Cancellations of the same batches then remove lines.  Returns the touched
    ranges' rows as they were (None if there were none), and the new state.  Rows
    from :func:`label_arranged` stay in their tasks.
    """
    ranges = files.touched(rows) if cancellations is None else files.touched(rows, cancellations)
    rows = rows if _place(rows) else files.arranged(rows)
    current = files.read(state, ranges) if ranges & files.folders(state).keys() else None
    pool = rows if current is None else files.arranged(current).unionByName(rows)
    latest = fold_full_upserts(None, pool, [RANGE, FILE, *KEY])
    if cancellations is not None:
        # A key's file depends on its type.
        removed = cancellations.withColumn("OrderID", F.col("OrderID").cast(latest.schema["OrderID"].dataType))
        latest = without_cancelled(latest, files.arranged(removed))
    return current, files.replace(state, latest, ranges)


def fold_partial_upserts(current: DataFrame | None, rows: DataFrame, update_columns: Sequence[str],
                         keys: Sequence[str] = KEY, order: str = "BatchID") -> DataFrame:
    """Apply batches as successive partial merges.

    A new key inserts its whole row; on a match only ``update_columns`` are
    replaced.  So a key ends with its first loaded values for the other
    columns and the latest batch's values for ``update_columns``.
    """
    pool = rows if current is None else current.select(*rows.columns).unionByName(rows)
    span = Window.partitionBy(*keys).orderBy(F.col(order)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    kept = [c for c in rows.columns if c not in update_columns and c not in keys]
    firsts = {c: F.first(c).over(span) for c in kept}
    out = pool.withColumns(firsts).withColumn("_pick", F.row_number().over(latest))
    return out.where("_pick = 1").drop("_pick").select(*rows.columns)


def merge_metrics(stage: DataFrame, labeled: DataFrame, current_keys: DataFrame | None,
                  keys: Sequence[str] = KEY) -> DataFrame:
    """Per batch: rows received and rejected, keys inserted and updated by the upsert.

    A valid key counts as inserted in the first batch (of those applied)
    that holds it, unless the curated table already held it; later batches
    count it as updated, whether or not a value changed.
    """
    received = stage.groupBy("BatchID").agg(F.count(F.lit(1)).alias("RowsReceived"))
    place = _place(labeled)
    valid = labeled.where(F.col("ValidationStatus") == quality.VALID).select("BatchID", *keys, *place)
    if current_keys is not None:
        known = current_keys.select(*keys).withColumn("_known", F.lit(True))
        valid = valid.join(known, list(keys), "left")
    else:
        valid = valid.withColumn("_known", F.lit(None).cast("boolean"))
    first_batch = F.min("BatchID").over(Window.partitionBy(*place, *keys))
    valid = valid.withColumn(
        "_inserted", F.col("_known").isNull() & (F.col("BatchID") == first_batch)
    )
    per_batch = labeled.groupBy("BatchID").agg(
        F.count_if(F.col("ValidationStatus") != quality.VALID).alias("RowsRejected")
    )
    applied = valid.groupBy("BatchID").agg(
        F.count_if("_inserted").alias("KeysInserted"),
        F.count_if(~F.col("_inserted")).alias("KeysUpdated"),
    )
    return (
        received.join(per_batch, "BatchID", "left")
        .join(applied, "BatchID", "left")
        .select(
            F.col("BatchID").cast("int"),
            F.col("RowsReceived").cast("bigint"),
            F.coalesce("RowsRejected", F.lit(0)).cast("bigint").alias("RowsRejected"),
            F.coalesce("KeysInserted", F.lit(0)).cast("bigint").alias("KeysInserted"),
            F.coalesce("KeysUpdated", F.lit(0)).cast("bigint").alias("KeysUpdated"),
        )
    )


def daily_summary(curated: DataFrame) -> DataFrame:
    """Per order date, category and store: distinct orders, units and the summed amounts.

    NULL group values form their own groups and text compares exactly.
    """
    return curated.groupBy(*SUMMARY_KEY).agg(
        F.count_distinct("OrderID").cast("bigint").alias("TotalOrders"),
        F.sum("Quantity").cast("bigint").alias("TotalUnits"),
        F.sum("GrossSalesAmount").cast(AMOUNT).alias("GrossRevenue"),
        F.sum("DiscountAmount").cast(AMOUNT).alias("TotalDiscount"),
        F.sum("NetSalesAmount").cast(AMOUNT).alias("NetRevenue"),
    )


def category_revenue(curated: DataFrame) -> DataFrame:
    """Net revenue per category (NULL its own group)."""
    return curated.groupBy("CategoryName").agg(F.sum("NetSalesAmount").cast(AMOUNT).alias("NetRevenue"))


def apply_batches(stage: DataFrame, current: DataFrame | None, run_date: str | Column,
                  rules: Sequence[quality.Rule] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate and upsert a set of whole batches in order.

    Returns ``(curated, errors, metrics)``: the next curated state, the
    error rows of these batches and their per-batch merge metrics.
    """
    labeled = label_stage(stage, rules)
    valid = curated_rows(quality.keep_valid(labeled))
    curated = fold_full_upserts(current, valid)
    errors = errors_from_labels(labeled, run_date)
    metrics = merge_metrics(stage, labeled, current)
    return curated, errors, metrics
