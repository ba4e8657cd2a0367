"""Tables that only grow, stored in buckets of a key.

Loads append their rows and never rewrite stored ones; readers pick each key's
newest row.  Spark reads all rows of a bucket in one task, so windows and
aggregates by the key need no shuffle, however often the table is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.warehouse import Warehouse

LOAD = "LoadID"


class BucketedLog:
    """Appended rows of a warehouse table, each marked with the load that wrote it.

    ``buckets`` is fixed when the table is created.  Choose it so that a bucket
    holds some hundred megabytes, since one task reads it.
    """

    def __init__(self, warehouse: Warehouse, table: str, schema: T.StructType, column: str, buckets: int = 64):
        self.wh, self.table, self.schema = warehouse, table, schema
        self.column, self.buckets = column, buckets
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        # Rows of earlier sessions are found by the folder, also where the catalog forgot the table.
        warehouse.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {warehouse.name(table)} ({columns}, {LOAD} STRING) USING parquet "
            f"CLUSTERED BY ({column}) INTO {buckets} BUCKETS LOCATION '{warehouse.root}/{table}_{buckets}'"
        )

    def arranged(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt to the tasks that will write their buckets."""
        return rows.repartition(self.buckets, self.column)

    def append(self, rows: DataFrame, load: str) -> None:
        """Add a load's rows; they count once ``read`` is asked for ``load``."""
        rows.select(*self.schema.names, F.lit(load).alias(LOAD)).write.insertInto(self.wh.name(self.table))
        self.wh.spark.catalog.refreshTable(self.wh.name(self.table))

    def read(self, loads: Sequence[str]) -> DataFrame:
        """All rows that ``loads`` wrote, with their load."""
        return self.wh.table(self.table).where(F.col(LOAD).isin(list(loads)))
