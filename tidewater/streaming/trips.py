"""Trip summary kept by a streaming aggregation.

The trip feed is read as a file stream in any order.  Clean trips are
grouped per date and pickup zone by Spark's stateful streaming aggregation
(no watermark, so no trip is ever dropped as late, and every delivered row
counts).  Each micro-batch emits the groups it changed with their running
totals, and ``foreachBatch`` replaces those groups in the stored summary.
The state store and the stream checkpoint live in the shared folder, so a
restarted query continues from its recorded progress.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import mutate
from tidewater.plans import trips
from tidewater.sources.tables import read_source
from tidewater.sources.warehouse import Warehouse

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("MedallionID", T.StringType()),
        T.StructField("DateID", T.IntegerType()),
        T.StructField("PickupTimeID", T.IntegerType()),
        T.StructField("PickupGeographyID", T.IntegerType()),
        T.StructField("PassengerCount", T.IntegerType()),
        T.StructField("TripDistanceMiles", T.StringType()),
        T.StructField("FareAmount", T.StringType()),
        T.StructField("TipAmount", T.StringType()),
        T.StructField("TotalAmount", T.StringType()),
        T.StructField("PaymentType", T.StringType()),
    ]
)


class StreamingTripSummary:
    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.checkpoint = f"{warehouse.root}/trip_stream_checkpoint"

    def _merge(self, updated: DataFrame, epoch_id: int) -> None:
        """Replace the updated groups' running totals in the stored totals table."""
        fresh = updated.select("DateID", "GeographyID", "TotalTrips", "TotalRevenue", "DistanceSum")
        if self.wh.exists("trip_group_totals"):
            merged = mutate.merge_aggregate(self.wh.table("trip_group_totals"), fresh, trips.SUMMARY_KEY)
        else:
            merged = fresh
        self.wh.overwrite(merged, "trip_group_totals")

    def run(self, source_path: str, files_per_batch: int = 2, state_partitions: int = 16) -> None:
        """Process every landed file not yet processed, then stop (restartable).

        ``state_partitions`` is the number of state-store partitions of the
        running totals.  Spark fixes it in the checkpoint when the query first
        starts, so it is chosen here for the group count (dates times pickup
        zones), not inherited from whatever the session's shuffle setting is.
        """
        feed = (
            self.spark.readStream.schema(TRIP_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_path)
        )
        clean = trips.trip_clean(trips.trip_stage(feed))
        totals = trips.group_totals(clean).withColumn("TotalRevenue", F.col("TotalRevenue").cast("decimal(28,2)"))
        previous = self.spark.conf.get("spark.sql.shuffle.partitions")
        # The stream runs on its own copy of the session taken at start, so the
        # setting only needs to hold while the query starts.
        self.spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            query = (
                totals.writeStream.outputMode("update")
                .foreachBatch(self._merge)
                .option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True)
                .start()
            )
        finally:
            self.spark.conf.set("spark.sql.shuffle.partitions", previous)
        query.awaitTermination()

    def summary(self) -> DataFrame:
        return trips.summary_from_totals(self.wh.table("trip_group_totals"))


def land_trips(trip: DataFrame, path: str, files: int = 8) -> None:
    """Write the feed as several landing files in no particular order."""
    trip.repartition(files).write.mode("append").parquet(path)


def stream_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip summary kept by a stateful streaming aggregation."""
    wh = Warehouse.fresh(spark, "stream_trips")
    landing = f"{wh.root}/landing_{uuid.uuid4().hex[:8]}"
    land_trips(read_source(spark, tables_dir, "trip"), landing)
    job = StreamingTripSummary(wh)
    job.run(landing)
    return job.summary()
