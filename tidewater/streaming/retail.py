"""Structured Streaming loads of staged order-line batches.

Batches land as files, one file per batch, and a file stream reads them
with a bound on files per micro-batch, so every micro-batch holds whole
batches.  ``foreachBatch`` applies each micro-batch with the rules and
upsert of the batch load:

* the upsert keeps, per key, the row of the highest BatchID seen so far, so
  it gives the batch load's result whatever the arrival grouping; a micro-batch
  only appends its rows to the buckets of their orders, and readers take each
  key's newest row there, so stored rows are neither moved nor written again;
* error rows are written per micro-batch and read back only for recorded
  micro-batches (a redone micro-batch replaces its own folder);
* a ledger of applied micro-batch ids makes a replayed micro-batch (after a
  failure between the sink write and the stream's commit) a no-op, and the
  stream's checkpoint makes a restarted query resume where it stopped.

The daily summary variant then recomputes only the summary groups touched by
the micro-batch, those of the lines' previous and new values, and stores them as
the groups' newest figures.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.money import AMOUNT
from tidewater.operators import quality
from tidewater.plans import retail
from tidewater.plans.staging import DEFAULT_RUN_DATE
from tidewater.sources.buckets import LOAD, BucketedLog
from tidewater.sources.tables import read_source
from tidewater.sources.warehouse import Warehouse, path_exists

EPOCH_LEDGER = T.StructType(
    [
        T.StructField("EpochID", T.LongType()),
        T.StructField("LoadID", T.StringType()),
        T.StructField("AppliedAt", T.TimestampType()),
    ]
)


def land_batches(stage: DataFrame, path: str, batch: str = "BatchID") -> None:
    """Write the stage as landing files, one parquet file per batch folder."""
    (
        stage.withColumn("LandingBatch", F.col(batch))
        .repartition("LandingBatch")
        .write.mode("append")
        .partitionBy("LandingBatch")
        .parquet(path)
    )


class StreamingUpsert:
    """Curated table (and optionally its daily summary) kept current from a batch stream."""

    def __init__(self, warehouse: Warehouse, run_date: str = DEFAULT_RUN_DATE, keep_summary: bool = False):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.run_date = run_date
        self.keep_summary = keep_summary
        self.ledger_path = f"{warehouse.root}/stream_ledger"
        self.errors_path = f"{warehouse.root}/stream_errors"
        self.summary_path = f"{warehouse.root}/stream_summary"
        self.checkpoint = f"{warehouse.root}/stream_checkpoint"
        self.lines = BucketedLog(warehouse, "curated_lines", retail.empty_curated(self.spark).schema, "OrderID")

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def _ledger(self) -> DataFrame:
        if self._exists(self.ledger_path):
            return self.spark.read.schema(EPOCH_LEDGER).parquet(self.ledger_path)
        return self.spark.createDataFrame([], EPOCH_LEDGER)

    def _loads(self) -> list[str]:
        """The loads of all recorded micro-batches: one value each."""
        return [r[0] for r in self._ledger().select("LoadID").collect()]

    def curated(self) -> DataFrame | None:
        loads = self._loads()
        return retail.fold_full_upserts(None, self.lines.read(loads)).drop(LOAD) if loads else None

    def summary(self) -> DataFrame | None:
        """Every group's figures from the last recorded micro-batch that touched it."""
        epochs = [r[0] for r in self._ledger().select("EpochID").collect()]
        if not epochs:
            return None
        group = retail.SUMMARY_KEY
        newest = Window.partitionBy(*group).orderBy(F.desc("epoch"))
        rows = self.spark.read.parquet(self.summary_path).where(F.col("epoch").isin(epochs))
        rows = rows.withColumn("_pick", F.row_number().over(newest)).where("_pick = 1 AND Lines > 0")
        return rows.drop("_pick", "epoch", "Lines")

    def errors(self) -> DataFrame:
        """Error rows of the micro-batches the ledger records."""
        epochs = [r[0] for r in self._ledger().select("EpochID").collect()]
        return (
            self.spark.read.parquet(self.errors_path)
            .where(F.col("epoch").isin(epochs))
            .select(*retail.ERROR_COLUMNS)
        )

    def apply(self, batch: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch (whole staged batches) exactly once."""
        if self._ledger().where(F.col("EpochID") == epoch_id).limit(1).count():
            return
        stage = retail.conform_stage(batch)
        # The curated rows and the errors both read the labels.
        labeled = retail.label_arranged(stage, self.lines).persist(StorageLevel.MEMORY_AND_DISK)
        # A micro-batch replayed before its ledger row was written adds its rows as a new load.
        load = uuid.uuid4().hex
        self.lines.append(retail.fold_full_upserts(None, retail.curated_rows(quality.keep_valid(labeled))), load)
        # Its error and summary folders are written again.
        errors = retail.errors_from_labels(labeled, self.run_date)
        errors.write.mode("overwrite").parquet(f"{self.errors_path}/epoch={int(epoch_id)}")
        labeled.unpersist()
        if self.keep_summary:
            self._touched_groups(load).write.mode("overwrite").parquet(f"{self.summary_path}/epoch={int(epoch_id)}")
        record = self.spark.createDataFrame([(int(epoch_id), load)], "EpochID long, LoadID string").withColumn(
            "AppliedAt", F.current_timestamp()
        )
        record.coalesce(1).write.mode("append").parquet(self.ledger_path)

    def _touched_groups(self, load: str) -> DataFrame:
        """The summary groups that ``load`` touched, recomputed, with their number of lines (0: now empty)."""
        key = Window.partitionBy(*retail.KEY)
        rows = self.lines.read([*self._loads(), load])
        rows = rows.withColumn("_place", F.row_number().over(key.orderBy(F.desc("BatchID"))))
        # A line that arrived replaces the one before it, which may stand in another group.
        rows = rows.withColumn("_arrived", F.max(F.col(LOAD) == load).over(key)).where("_place = 1 OR _arrived AND _place = 2")
        held = lambda column: F.when(F.col("_place") == 1, F.col(column))
        # An order's lines are in one task, so orders are counted without moving them.
        orders = rows.groupBy(*retail.SUMMARY_KEY, "OrderID").agg(
            F.count(held("_place")).alias("Lines"),
            F.sum(held("Quantity")).alias("Units"),
            *[F.sum(held(c)).alias(c) for c in ("GrossSalesAmount", "DiscountAmount", "NetSalesAmount")],
            F.max("_arrived").alias("_arrived"),
        )
        groups = orders.groupBy(*retail.SUMMARY_KEY).agg(
            F.count_if(F.expr("Lines > 0 AND OrderID IS NOT NULL")).alias("TotalOrders"),
            F.sum("Units").alias("TotalUnits"),
            F.sum("GrossSalesAmount").cast(AMOUNT).alias("GrossRevenue"),
            F.sum("DiscountAmount").cast(AMOUNT).alias("TotalDiscount"),
            F.sum("NetSalesAmount").cast(AMOUNT).alias("NetRevenue"),
            F.sum("Lines").alias("Lines"),
            F.max("_arrived").alias("_arrived"),
        )
        return groups.where("_arrived").drop("_arrived")

    def run(self, source_path: str, files_per_batch: int = 40) -> None:
        """Process every landed file not yet processed, then stop (restartable)."""
        stream = (
            self.spark.readStream.schema(retail.STAGE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_path)
            .select(*retail.STAGE_COLUMNS)
        )
        query = (
            stream.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def _run(spark: SparkSession, tables_dir: str, keep_summary: bool) -> StreamingUpsert:
    wh = Warehouse.fresh(spark, "stream_retail")
    landing = f"{wh.root}/landing_{uuid.uuid4().hex[:8]}"
    land_batches(retail.conform_stage(read_source(spark, tables_dir, "retail_stage")), landing)
    job = StreamingUpsert(wh, keep_summary=keep_summary)
    job.run(landing)
    return job


def stream_retail_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table kept by streaming every staged batch through the upsert."""
    curated = _run(spark, tables_dir, keep_summary=False).curated()
    return (curated if curated is not None else retail.empty_curated(spark)).select(*retail.CURATED_COLUMNS)


def stream_gold_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary kept current by the stream, touched groups only."""
    summary = _run(spark, tables_dir, keep_summary=True).summary()
    return summary if summary is not None else retail.daily_summary(retail.empty_curated(spark))
