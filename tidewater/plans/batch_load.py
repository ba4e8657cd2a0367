"""The staged batch load: stage, validate, quarantine, upsert, summarise, publish.

State lives in a :class:`~tidewater.sources.warehouse.Warehouse`.  A ledger
table records every batch the load has fully applied, together with the
state of the curated table it produced; the ledger row is written last, so it is
the commit point.  The curated table's files are kept apart by ranges of OrderID,
and a pass rewrites only the ranges that its lines or cancellations fall into.  A load that stops anywhere (between
batches or halfway through writing one) restarts from the last recorded
state and redoes unrecorded batches in full.  Staged rows, error rows and
metrics are written to one ``pass=<id>`` folder per pass and read back only
for passes the ledger records, so a pass that stopped halfway is invisible and
a rejection is never recorded twice.

Pending batches are applied in one distributed pass by default: successive
full upserts reduce to "each key keeps its row from the latest batch", which
:func:`tidewater.plans.retail.fold_full_upserts` computes with one shuffle on
the business key.  ``batches_per_pass`` bounds how many batches one pass
takes, for loads that must publish progress more often.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import quality
from tidewater.plans import retail
from tidewater.sources.ranges import RangedFiles
from tidewater.sources.warehouse import Warehouse, path_exists

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("BatchID", T.IntegerType()),
        T.StructField("PassID", T.StringType()),
        T.StructField("PassOrder", T.LongType()),
        T.StructField("CuratedPath", T.StringType()),
        T.StructField("AppliedAt", T.TimestampType()),
    ]
)

RESET_SCHEMA = "ResetOrder long, Folder string"


class BatchLoad:
    """One warehouse's staged order-line load and its outputs."""

    def __init__(
        self,
        warehouse: Warehouse,
        run_date: str | Column,
        rules: Sequence[quality.Rule] | None = None,
        view: str = "v_daily_sales_summary",
        orders_per_range: int = 2_000_000,
    ):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.run_date = run_date
        self.rules = list(rules) if rules is not None else quality.retail_line_rules()
        self.view = view
        self.curated_files = RangedFiles(
            self.spark, f"{warehouse.root}/curated_sales", retail.empty_curated(self.spark).schema, "OrderID", orders_per_range
        )
        self._use_folders(self._current_folder())

    # -- state ---------------------------------------------------------------------------

    def reset(self) -> None:
        """Drop earlier outputs so a rerun from scratch gives the same tables.

        Tables and the view are dropped from the catalog and the ledger is
        abandoned by moving the load to fresh folders; nothing is deleted.
        The move is recorded in the warehouse, so later sessions follow it.
        """
        self.wh.drop(self.view, "daily_sales_summary", "curated_sales", "stage_errors", "batch_metrics",
                     "stage_batches")
        name = f"load_{uuid.uuid4().hex[:8]}"
        order = self._resets().count() + 1
        self.spark.createDataFrame([(order, name)], RESET_SCHEMA).coalesce(1).write.mode("append").parquet(self._resets_path)
        self._use_folders(name)

    @property
    def _resets_path(self) -> str:
        return f"{self.wh.root}/_load_resets"

    def _resets(self) -> DataFrame:
        """One row per reset, with the folder that the load moved to."""
        if self._exists(self._resets_path):
            return self.spark.read.schema(RESET_SCHEMA).parquet(self._resets_path)
        return self.spark.createDataFrame([], RESET_SCHEMA)

    def _current_folder(self) -> str:
        last = self._resets().orderBy(F.col("ResetOrder").desc()).first()
        return last.Folder if last else "load"

    def _use_folders(self, name: str) -> None:
        """Pass folders and the ledger live apart from the published tables' versions."""
        base = f"{self.wh.root}/_{name}"
        self.stage_path = f"{base}/stage_batches"
        self.errors_path = f"{base}/stage_errors"
        self.metrics_path = f"{base}/batch_metrics"
        self.ledger_path = f"{base}/batch_ledger"

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def ledger(self) -> DataFrame:
        if self._exists(self.ledger_path):
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def curated(self) -> DataFrame | None:
        """The curated table as of the last recorded pass (None before the first)."""
        state = self._curated_state()
        return self.curated_files.read(state) if state else None

    def _curated_state(self) -> str | None:
        last = self.ledger().orderBy(F.col("PassOrder").desc()).select("CuratedPath").first()
        return last.CuratedPath if last else None

    def _committed(self, root: str, columns: list[str]) -> DataFrame | None:
        """Rows of ``root`` written by passes the ledger records (None before the first)."""
        passes = [r[0] for r in self.ledger().select("PassID").distinct().collect()]
        if not passes or not self._exists(root):
            return None
        # The pass list is metadata (one value per pass); it prunes folders at listing time.
        return self.spark.read.parquet(root).where(F.col("pass").isin(passes)).select(*columns)

    def errors(self) -> DataFrame:
        return self._committed(self.errors_path, retail.ERROR_COLUMNS)

    def metrics(self) -> DataFrame:
        return self._committed(
            self.metrics_path, ["BatchID", "RowsReceived", "RowsRejected", "KeysInserted", "KeysUpdated"]
        )

    def staged(self) -> DataFrame:
        return self._committed(self.stage_path, retail.STAGE_COLUMNS)

    # -- one pass ------------------------------------------------------------------------

    def apply_pass(
        self, stage: DataFrame, interrupt_before_commit: bool = False, cancellations: DataFrame | None = None
    ) -> None:
        """Validate and upsert the whole batches in ``stage``, apply their cancellations, then record them."""
        pass_id = uuid.uuid4().hex
        folder = f"pass={pass_id}"
        stage = retail.conform_stage(stage)
        stage.write.mode("errorifexists").parquet(f"{self.stage_path}/{folder}")
        stage = self.spark.read.parquet(f"{self.stage_path}/{folder}")
        files = self.curated_files.sized(stage.count())
        # Curated rows, errors and metrics all read the labels: keep them for the pass.
        labeled = retail.label_arranged(stage, files, self.rules).persist(StorageLevel.MEMORY_AND_DISK)
        valid = retail.curated_rows(quality.keep_valid(labeled))
        current, curated_path = retail.upserted(files, self._curated_state(), valid, cancellations)
        errors = retail.errors_from_labels(labeled, self.run_date)
        errors.write.mode("errorifexists").parquet(f"{self.errors_path}/{folder}")
        metrics = retail.merge_metrics(stage, labeled, current)
        metrics.write.mode("errorifexists").parquet(f"{self.metrics_path}/{folder}")
        labeled.unpersist()
        if interrupt_before_commit:
            raise InterruptedError("load stopped before recording the pass")
        order = self.ledger().agg(F.coalesce(F.max("PassOrder"), F.lit(0))).first()[0] + 1
        batches = stage.select("BatchID")
        if cancellations is not None:
            batches = batches.unionByName(cancellations.select("BatchID"))
        ledger_rows = batches.distinct().select(
            F.col("BatchID").cast("int"),
            F.lit(pass_id).alias("PassID"),
            F.lit(order).cast("bigint").alias("PassOrder"),
            F.lit(curated_path).alias("CuratedPath"),
            F.current_timestamp().alias("AppliedAt"),
        )
        ledger_rows.coalesce(1).write.mode("append").parquet(self.ledger_path)
        self.wh.register_ranges("curated_sales", self.curated_files, curated_path)

    # -- the whole load ------------------------------------------------------------------

    def pending(self, rows: DataFrame) -> DataFrame:
        """Rows of batches the ledger has not recorded."""
        # The ledger has one row per batch, so the rows stay where they are.
        return rows.join(F.broadcast(self.ledger().select("BatchID")), "BatchID", "left_anti")

    def run(
        self, stage: DataFrame, batches_per_pass: int | None = None, max_passes: int | None = None,
        cancellations: DataFrame | None = None,
    ) -> DataFrame:
        """Apply every pending batch in rising BatchID order; refresh the summary and view.

        ``cancellations`` (BatchID, OrderID, OrderLineID) apply after the lines of their
        batch; a batch may hold only lines or only cancellations.
        """
        recorded = self._curated_state()
        if recorded:
            # A stop between the ledger row and the switch leaves the published table behind.
            self.wh.register_ranges("curated_sales", self.curated_files, recorded)
        todo = self.pending(stage)
        removals = None if cancellations is None else self.pending(cancellations)
        batches = todo.select("BatchID")
        if removals is not None:
            batches = batches.unionByName(removals.select("BatchID"))
        if batches_per_pass is None:
            passes = [(todo, removals)] if not batches.isEmpty() else []
        else:
            # The batch list is metadata: one value per load batch, never per row.
            ids = [r[0] for r in batches.distinct().orderBy("BatchID").collect()]
            chunks = [F.col("BatchID").isin(ids[i:i + batches_per_pass]) for i in range(0, len(ids), batches_per_pass)]
            passes = [(todo.where(c), None if removals is None else removals.where(c)) for c in chunks]
        for i, (lines, removed) in enumerate(passes):
            if max_passes is not None and i >= max_passes:
                return self.curated()
            self.apply_pass(lines, cancellations=removed)
        self.refresh_summary()
        return self.curated()

    def refresh_summary(self) -> DataFrame:
        """Empty and rewrite the daily summary from curated; publish it under the view name.

        The error table is republished too, as a table of the committed passes' rows.
        """
        curated = self.curated()
        if curated is None:
            return None
        self.wh.overwrite(retail.daily_summary(curated), "daily_sales_summary")
        errors = self.errors()
        if errors is not None:
            self.wh.overwrite(errors, "stage_errors")
        return self.wh.publish_view(self.view, "daily_sales_summary")
