"""Tables whose files are kept apart by ranges of a key, so that a change rewrites few of them.

A state of the table is a small list of folders, one for each range that holds
rows.  A change writes new folders for the ranges it touches and a new list; all
other ranges keep their files.  Earlier states stay readable, so the list that a
load records last is its commit point.
"""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANGE, FILE = "KeyRange", "_file"
_LIST = f"{RANGE} long, Folder string"
# Rows that a task gets on average; several files of a table may meet in one task.
ROWS_PER_TASK = 100_000


class RangedFiles:
    """States of one table under ``root``, split by ``column``, a whole number.

    ``width`` key values share a range, and a range has up to ``files`` files.  Choose
    them so that a range holds some hundred megabytes: the list has a row per range.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, column: str, width: int = 2_000_000, files: int = 8):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.column, self.width, self.files = column, width, files
        self.tasks: int | None = None

    def sized(self, rows: int, per_task: int = ROWS_PER_TASK) -> RangedFiles:
        """The same files, for a change of about ``rows`` rows.

        Large changes get more tasks than the session's shuffles have, so that a
        task's memory does not grow with the change and nothing is spilled.
        """
        sized, tasks = copy.copy(self), -(-rows // per_task)
        sized.tasks = tasks if tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")) else None
        return sized

    def range_of(self, column: str | None = None) -> Column:
        """The range a row belongs to; rows without a key share one."""
        return F.coalesce(F.floor(F.col(column or self.column) / self.width), F.lit(-1)).cast("long")

    def folders(self, state: str | None) -> dict[int, str]:
        """The folder of every range in a state (none before the first one)."""
        if state is None:
            return {}
        return {row[RANGE]: row.Folder for row in self.spark.read.schema(_LIST).parquet(state).collect()}

    def read(self, state: str | None, ranges: set[int] | None = None) -> DataFrame:
        """The rows of a state, or of some of its ranges."""
        held = self.folders(state)
        wanted = [folder for number, folder in held.items() if ranges is None or number in ranges]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*wanted)

    def touched(self, *rows: DataFrame) -> set[int]:
        """The ranges that the keys of ``rows`` fall into: numbers, as many as the list has rows at most."""
        ranges = None
        for part in rows:
            found = part.select(self.range_of().alias(RANGE))
            ranges = found if ranges is None else ranges.unionByName(found)
        return {row[0] for row in ranges.distinct().collect()}

    def arranged(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their range and file, dealt to the tasks that will write them.

        Windows that start with ``KeyRange`` and ``_file`` need no further shuffle.
        """
        file = F.pmod(F.hash(self.column), F.lit(self.files))
        tasks = [] if self.tasks is None else [self.tasks]
        return rows.withColumns({RANGE: self.range_of(), FILE: file}).repartition(*tasks, RANGE, FILE)

    def replace(self, state: str | None, rows: DataFrame, ranges: set[int]) -> str:
        """A new state in which ``rows``, as arranged, replace all rows of ``ranges``."""
        folder = f"{self.root}/rows_{uuid.uuid4().hex}"
        rows.drop(FILE).write.partitionBy(RANGE).parquet(folder)
        kept = [(number, held) for number, held in self.folders(state).items() if number not in ranges]
        written = self.spark.read.schema(T.StructType([*self.schema, T.StructField(RANGE, T.LongType())])).parquet(folder)
        kept += [(row[0], f"{folder}/{RANGE}={row[0]}") for row in written.select(RANGE).distinct().collect()]
        new = f"{self.root}/state_{uuid.uuid4().hex}"
        self.spark.createDataFrame(kept, _LIST).coalesce(1).write.parquet(new)
        return new
