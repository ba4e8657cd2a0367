"""Parquet tables in a shared folder, registered in the session catalog.

A :class:`Warehouse` is one catalog database whose tables live under one
folder on shared storage.  Every overwrite writes a new version folder and
then points the catalog table at it with ``ALTER TABLE ... SET LOCATION``.
That is how a table can be replaced by a state computed from itself (Spark
refuses to overwrite a path it is reading), and a job killed halfway through
a write leaves the previous version in place.  Writers are assumed to be
single: the swap is one catalog call, but two concurrent writers of the same
table are not coordinated.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.ranges import RANGE, RangedFiles

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    Only when neither is set does it fall back to a folder inside the
    catalog's warehouse location, and it records that choice as the
    checkpoint folder so ``DataFrame.checkpoint`` uses the same place.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect sessions expose no SparkContext; the setting is all there is.
        folder = folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shared"
        return folder.rstrip("/")
    if not folder:
        folder = sc.getCheckpointDir()
        if folder:
            # The context appends a per-application subfolder; use its parent.
            folder = folder.rsplit("/", 1)[0]
    if not folder:
        base = spark.conf.get("spark.sql.warehouse.dir")
        folder = base.rstrip("/") + "/_shared"
        sc.setCheckpointDir(folder)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the session's Hadoop file system.

    Any other answer of the storage, such as a refused or lost connection, is
    raised: taking it for "does not exist" would make a load start afresh.
    """
    try:
        context = spark.sparkContext
    except PySparkException:
        # Spark Connect has no JVM gateway: probe the path with a listing read.
        try:
            spark.read.format("binaryFile").load(path).limit(1).collect()
            return True
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
    p = context._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(context._jsc.hadoopConfiguration()).exists(p)


class Warehouse:
    """A catalog database of versioned parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = _check_name(database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_db'")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "wh") -> Warehouse:
        """A new, empty warehouse in the session's shared folder."""
        tag = f"{_check_name(prefix)}_{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{shared_folder(spark)}/warehouses/{tag}", tag)

    def name(self, table: str) -> str:
        return f"{self.database}.{_check_name(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def location(self, table: str) -> str | None:
        if not self.exists(table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        return None

    def new_version_path(self, table: str) -> str:
        return f"{self.root}/{_check_name(table)}/v_{uuid.uuid4().hex}"

    def register(self, table: str, path: str) -> DataFrame:
        """Point ``table`` at the parquet folder ``path`` (created if needed)."""
        name = self.name(table)
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        return self.table(table)

    def register_ranges(self, table: str, files: RangedFiles, state: str) -> DataFrame:
        """Point ``table`` at a state of ranged files; only ranges with new files are changed."""
        name, held = self.name(table), files.folders(state)
        if not self.exists(table):
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in files.schema)
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}, {RANGE} BIGINT) USING parquet PARTITIONED BY ({RANGE}) LOCATION '{files.root}'"
            )
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        before = files.folders(properties.get("state"))
        part = lambda number: f"PARTITION ({RANGE}={number})"
        old = [part(number) for number, folder in sorted(before.items()) if held.get(number) != folder]
        new = [f"{part(number)} LOCATION '{folder}'" for number, folder in sorted(held.items()) if before.get(number) != folder]
        # Naming a range twice does no harm, so a switch that stopped halfway is simply repeated.
        if old:
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(old)}")
        if new:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(new)}")
        self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('state' = '{state}')")
        self.spark.catalog.refreshTable(name)
        return self.table(table)

    def overwrite(self, df: DataFrame, table: str, replace_schema: bool = True) -> DataFrame:
        """Replace the table's rows with ``df``; returns the stored table.

        With ``replace_schema=False`` a change of column names or types is refused.
        """
        if not replace_schema and self.exists(table) and self.table(table).dtypes != df.dtypes:
            raise ValueError(f"{table} has columns {self.table(table).dtypes}, the new rows {df.dtypes}")
        path = self.new_version_path(table)
        df.write.mode("errorifexists").parquet(path)
        return self.register(table, path)

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Add ``df``'s rows, creating the table on first use; columns align by name."""
        if not self.exists(table):
            return self.overwrite(df, table)
        target = self.table(table)
        aligned = df.select(*[df[c].cast(t) for c, t in target.dtypes]) if set(df.columns) == set(
            target.columns
        ) else None
        if aligned is None:
            raise ValueError(f"columns of {table} are {target.columns}, got {df.columns}")
        aligned = aligned.toDF(*target.columns)
        path = self.location(table)
        aligned.write.mode("append").parquet(path)
        self.spark.catalog.refreshTable(self.name(table))
        return self.table(table)

    def insert_select(self, df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
        """Append a query result by position, or into the listed ``columns`` (others get NULL).

        Values are cast to the table's column types before the append.
        """
        target = self.table(table)
        types = dict(target.dtypes)
        names = columns or target.columns
        if len(names) != len(df.columns):
            raise ValueError(f"{len(df.columns)} values for {len(names)} columns of {table}")
        by_name = {n: df[c] for n, c in zip(names, df.columns)}
        aligned = df.select(
            *[(by_name[c] if c in by_name else F.lit(None)).cast(types[c]).alias(c) for c in target.columns]
        )
        return self.append(aligned, table)

    def drop(self, *tables: str) -> None:
        """Forget tables and views if present (their version folders stay)."""
        for t in tables:
            if not self.exists(t):
                continue
            kind = self.spark.catalog.getTable(self.name(t)).tableType
            self.spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {self.name(t)}")

    def publish_view(self, view: str, table: str, columns: list[str] | None = None) -> DataFrame:
        """Expose ``table`` under the stable name ``view`` (``CREATE OR REPLACE VIEW``)."""
        cols = ", ".join(f"`{c}`" for c in columns) if columns else "*"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(view)} AS SELECT {cols} FROM {self.name(table)}"
        )
        return self.table(view)

    def sql(self, query: str) -> DataFrame:
        """Run SQL with this warehouse's database as the default for unqualified names."""
        current = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(current)
