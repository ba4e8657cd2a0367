"""Customer dimensions maintained from full snapshots of the customer master.

:class:`CustomerDimensions` applies snapshots in BatchID order to any of the
seven SCD tables (types 0, 1, 2, 3, 4 current, 4 history and 6), storing
each table in the warehouse after every snapshot so the next snapshot's plan
starts from stored state instead of a growing lineage.  Snapshots are few
(one per extract), so the loop is over extracts, never over rows; each
iteration is one change-classification join plus key numbering.

A snapshot ledger records, after all tables of a snapshot are written, the
version folder of every table.  A run that stops halfway through a snapshot
restarts by pointing every table back at the last recorded versions and
applying the unrecorded snapshots, so no table is ever one snapshot ahead of
the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import scd
from tidewater.sources.tables import read_source
from tidewater.sources.warehouse import Warehouse, path_exists

SPEC = scd.ScdSpec()

_KEYS = [T.StructField("CustomerKey", T.LongType()), T.StructField("BusinessCustomerID", T.LongType())]
_TRACKED = [T.StructField(c, T.StringType()) for c in ("FullName", "Email", "City", "LoyaltyTier")]
_VERSION = [
    T.StructField("EffectiveStartDate", T.DateType()),
    T.StructField("EffectiveEndDate", T.DateType()),
    T.StructField("IsCurrent", T.IntegerType()),
]
SCHEMAS = {
    "scd_type0": T.StructType(_KEYS + [
        T.StructField("FullName", T.StringType()), T.StructField("OriginalCity", T.StringType()),
        T.StructField("OriginalLoyaltyTier", T.StringType()), T.StructField("CreatedDate", T.DateType()),
    ]),
    "scd_type1": T.StructType(_KEYS + _TRACKED + [T.StructField("LastUpdatedDate", T.DateType())]),
    "scd_type2": T.StructType(_KEYS + _TRACKED + _VERSION),
    "scd_type3": T.StructType(_KEYS + _TRACKED + [
        T.StructField("PreviousCity", T.StringType()), T.StructField("LastUpdatedDate", T.DateType()),
    ]),
    "scd_type4_current": T.StructType(_KEYS + _TRACKED + [T.StructField("LastUpdatedDate", T.DateType())]),
    "scd_type4_history": T.StructType(
        [T.StructField("HistoryKey", T.LongType()), T.StructField("BusinessCustomerID", T.LongType())]
        + _TRACKED
        + [T.StructField("HistoryReason", T.StringType()), T.StructField("HistoryCapturedDate", T.DateType())]
    ),
    "scd_type6": T.StructType(_KEYS + _TRACKED + _VERSION + [T.StructField("PreviousCity", T.StringType())]),
}
ALL_TABLES = list(SCHEMAS)
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("BatchID", T.IntegerType()),
        T.StructField("TableName", T.StringType()),
        T.StructField("Path", T.StringType()),
    ]
)


class CustomerDimensions:
    """The chosen SCD tables of one warehouse, advanced one snapshot at a time."""

    def __init__(self, warehouse: Warehouse, tables: Sequence[str] = ALL_TABLES, spec: scd.ScdSpec = SPEC):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.tables = list(tables)
        kept = set(self.tables)
        if "scd_type4_history" in kept:
            kept.add("scd_type4_current")
        # Changes are detected against current values: the type 1, 3 or 4 rows, or the current
        # versions of type 2 or 6, which all hold the same values.  Type 0 alone keeps no
        # current values, so it is paired with type 1.
        if kept <= {"scd_type0"}:
            kept.add("scd_type1")
        self._kept = sorted(kept, key=ALL_TABLES.index)
        self.ledger_path = f"{warehouse.root}/_snapshot_ledger"

    def _current_values(self) -> DataFrame:
        for name in ("scd_type1", "scd_type4_current", "scd_type3"):
            if name in self._kept:
                return self.table(name)
        versioned = next(n for n in ("scd_type2", "scd_type6") if n in self._kept)
        return scd.current_rows(self.table(versioned))

    def table(self, name: str) -> DataFrame:
        if self.wh.exists(name):
            return self.wh.table(name)
        return self.spark.createDataFrame([], SCHEMAS[name])

    def ledger(self) -> DataFrame:
        if path_exists(self.spark, self.ledger_path):
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def restore(self) -> list[int]:
        """Point every kept table at its last recorded version; returns the recorded snapshots."""
        # One row per table per snapshot: metadata, not data.
        by_batch: dict[int, dict[str, str]] = {}
        for r in self.ledger().collect():
            by_batch.setdefault(r["BatchID"], {})[r["TableName"]] = r["Path"]
        # A snapshot counts as applied once every kept table recorded it.
        done = sorted(b for b, tables in by_batch.items() if set(self._kept) <= set(tables))
        if done:
            for name in self._kept:
                self.wh.register(name, by_batch[done[-1]][name])
        return done

    def apply(self, snapshot: DataFrame, batch_id: int, snapshot_date) -> None:
        """Apply one snapshot (rows of one batch, copies allowed) to every kept table."""
        spec = self.spec
        snap = snapshot.dropDuplicates([spec.business_key])
        current = self._current_values()
        # Every table of this snapshot reads the one classification: keep it for the snapshot.
        classified = scd.classify(current, snap, spec).persist(StorageLevel.MEMORY_AND_DISK)
        day = F.lit(snapshot_date).cast("date")
        batch = F.lit(batch_id)
        one_row_per_key = [n for n in ("scd_type0", "scd_type1", "scd_type3", "scd_type4_current") if n in self._kept]
        new_keys = (
            scd.number_new_keys(classified, self.table(one_row_per_key[0]), spec) if one_row_per_key else None
        )
        versioned = [n for n in ("scd_type2", "scd_type6") if n in self._kept]
        opened_keys = (
            scd.number_opened_versions(classified, self.table(versioned[0]), spec) if versioned else None
        )
        nxt: dict[str, DataFrame] = {}
        for name in self._kept:
            dim = self.table(name)
            if name == "scd_type0":
                nxt[name] = scd.type0(dim, classified, day, spec, new_keys)
            elif name in ("scd_type1", "scd_type4_current"):
                nxt[name] = scd.type1(dim, classified, day, spec, new_keys)
            elif name == "scd_type2":
                nxt[name] = scd.type2(dim, classified, day, spec, opened_keys)
            elif name == "scd_type3":
                nxt[name] = scd.type3(dim, classified, day, spec, new_keys=new_keys)
            elif name == "scd_type4_history":
                nxt[name] = scd.type4_history(dim, self.table("scd_type4_current"), classified, day, batch, spec)
            elif name == "scd_type6":
                nxt[name] = scd.type6(dim, classified, day, spec, opened_keys=opened_keys)
        written: dict[str, str] = {}
        for name, df in nxt.items():
            if name == "scd_type4_current" and "scd_type1" in written:
                # Same rows as type 1; version folders never change, so both tables share one.
                self.wh.register(name, written["scd_type1"])
                continue
            path = self.wh.new_version_path(name)
            df.select(*SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(path)
            self.wh.register(name, path)
            written[name] = path
        classified.unpersist()
        if "scd_type4_current" in nxt:
            written["scd_type4_current"] = written.get("scd_type1", written.get("scd_type4_current"))
        record = self.spark.createDataFrame(
            [(int(batch_id), name, path) for name, path in written.items()], LEDGER_SCHEMA
        )
        record.coalesce(1).write.mode("append").parquet(self.ledger_path)

    def run(self, snapshots: DataFrame) -> dict[str, DataFrame]:
        """Apply every snapshot in BatchID order; returns the stored tables."""
        # One row per snapshot: the extract list is metadata, not data.
        batches = snapshots.groupBy("BatchID").agg(F.min("SourceEffectiveDate").alias("d")).orderBy("BatchID").collect()
        done = set(self.restore())
        for b in batches:
            if b["BatchID"] in done:
                continue
            self.apply(snapshots.where(F.col("BatchID") == b["BatchID"]), b["BatchID"], b["d"])
        return {name: self.table(name) for name in self.tables}

    def row_counts(self) -> DataFrame:
        from tidewater.operators.profile import table_counts

        return table_counts({name: self.table(name) for name in self.tables})


def build(spark: SparkSession, tables_dir: str, tables: Sequence[str]) -> CustomerDimensions:
    """Apply every customer snapshot to the chosen SCD tables in a fresh warehouse."""
    dims = CustomerDimensions(Warehouse.fresh(spark, "customers_scd"), tables)
    dims.run(read_source(spark, tables_dir, "customer_snapshot"))
    return dims


def scd_type0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 0 customer dimension after all snapshots: original name, city and tier, never changed."""
    return build(spark, tables_dir, ["scd_type0"]).table("scd_type0")


def scd_type1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 1 customer dimension after all snapshots: latest values overwritten in place."""
    return build(spark, tables_dir, ["scd_type1"]).table("scd_type1")


def scd_type2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 customer dimension after all snapshots: every dated version, one current per customer."""
    return build(spark, tables_dir, ["scd_type2"]).table("scd_type2")


def scd_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's type 2 versions in time order, without the version key."""
    return scd_type2(spark, tables_dir).drop("CustomerKey").orderBy("BusinessCustomerID", "EffectiveStartDate")


def scd_type3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 3 customer dimension after all snapshots: latest values plus the previous city."""
    return build(spark, tables_dir, ["scd_type3"]).table("scd_type3")


def scd_type4_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 4 current-state table after all snapshots (overwritten in place, as type 1)."""
    return build(spark, tables_dir, ["scd_type4_current", "scd_type4_history"]).table("scd_type4_current")


def scd_type4_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 4 history table after all snapshots: before-images of every change."""
    return build(spark, tables_dir, ["scd_type4_current", "scd_type4_history"]).table("scd_type4_history")


def scd_type6(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 6 customer dimension after all snapshots: type 2 versions carrying the replaced city."""
    return build(spark, tables_dir, ["scd_type6"]).table("scd_type6")


def scd_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every customer from the type 2 dimension."""
    return scd.current_rows(scd_type2(spark, tables_dir))


def job_scd_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain all seven SCD tables over every snapshot and report their final row counts."""
    return build(spark, tables_dir, ALL_TABLES).row_counts()


def snapshot_change_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, customers new, changed, unchanged or absent against the state before it."""
    return scd.change_classes_by_snapshot(read_source(spark, tables_dir, "customer_snapshot"), SPEC)


#: Orders of one customer that a single task joins; a customer with more is split.
ORDERS_PER_PART = 1_000_000


def as_of_lookup(
    orders: DataFrame, versions: DataFrame, spec: scd.ScdSpec = SPEC, orders_per_part: int = ORDERS_PER_PART
) -> DataFrame:
    """Each order with the customer version valid on its order date (NULLs when none).

    An equi-join on the customer key with the validity range as a residual
    condition: each order meets only its own customer's few versions.  The
    orders of a guest account, or those without a customer, may be a large part of
    all: they are dealt to parts of about ``orders_per_part`` rows, and the
    customer's versions are repeated for each part.
    """
    orders = orders.select("OrderID", "OrderDate", "CustomerID")
    # At most one row for every ``orders_per_part`` orders, so it can be sent to every task.
    split = F.broadcast(
        orders.groupBy(F.col("CustomerID").alias("_split")).count().where(F.col("count") > orders_per_part)
        .select("_split", F.ceil(F.col("count") / orders_per_part).cast("int").alias("_parts"))
    )
    dealt = orders.join(split, F.col("CustomerID").eqNullSafe(F.col("_split")), "left").select(
        *orders.columns, F.coalesce(F.pmod(F.xxhash64("OrderID"), "_parts"), F.lit(0)).cast("int").alias("_part")
    )
    v = versions.select(
        F.col(spec.business_key).alias("_bk"), spec.surrogate_key, "City", "LoyaltyTier",
        "EffectiveStartDate", "EffectiveEndDate",
    ).join(split, F.col("_bk") == F.col("_split"), "left")
    v = v.withColumn("_for_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_split", "_parts")
    cond = (
        (F.col("CustomerID") == F.col("_bk"))
        & (F.col("_part") == F.col("_for_part"))
        & (F.col("EffectiveStartDate") <= F.col("OrderDate"))
        & (F.col("EffectiveEndDate").isNull() | (F.col("EffectiveEndDate") >= F.col("OrderDate")))
    )
    return dealt.join(v, cond, "left").select(
        "OrderID", "OrderDate", "CustomerID", spec.surrogate_key, "City", "LoyaltyTier"
    )


def scd_as_of_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the type 2 customer version valid on its order date."""
    versions = scd_type2(spark, tables_dir)
    return as_of_lookup(read_source(spark, tables_dir, "order_header"), versions)


# --- DuckDB statements of the same tables, written set-based over all snapshots ---------

_VERSIONS_CTE = """
WITH s AS (
  SELECT DISTINCT ON (BatchID, BusinessCustomerID) BatchID, BusinessCustomerID, FullName, Email, City,
         LoyaltyTier, SourceEffectiveDate
  FROM customer_snapshot
),
x AS (
  SELECT *, lag(FullName) OVER w AS pFullName, lag(Email) OVER w AS pEmail, lag(City) OVER w AS pCity,
         lag(LoyaltyTier) OVER w AS pLoyaltyTier, lag(BatchID) OVER w AS pBatch,
         min(BatchID) OVER (PARTITION BY BusinessCustomerID) AS firstBatch
  FROM s WINDOW w AS (PARTITION BY BusinessCustomerID ORDER BY BatchID)
),
v AS (
  SELECT * FROM x
  WHERE pBatch IS NULL OR FullName IS DISTINCT FROM pFullName OR Email IS DISTINCT FROM pEmail
     OR City IS DISTINCT FROM pCity OR LoyaltyTier IS DISTINCT FROM pLoyaltyTier
),
vv AS (
  SELECT *, row_number() OVER (PARTITION BY BusinessCustomerID ORDER BY BatchID DESC) AS fromLast,
         lead(SourceEffectiveDate) OVER (PARTITION BY BusinessCustomerID ORDER BY BatchID) AS nextStart
  FROM v
),
firsts AS (
  SELECT *, row_number() OVER (ORDER BY BatchID, BusinessCustomerID) AS CustomerKey FROM x WHERE pBatch IS NULL
),
lastrow AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY BusinessCustomerID ORDER BY BatchID DESC) AS r FROM s)
  WHERE r = 1
)
"""

TYPE0_SQL = _VERSIONS_CTE + """
SELECT CustomerKey, BusinessCustomerID, FullName, City AS OriginalCity, LoyaltyTier AS OriginalLoyaltyTier,
       SourceEffectiveDate AS CreatedDate
FROM firsts
"""

TYPE1_SQL = _VERSIONS_CTE + """
SELECT f.CustomerKey, l.BusinessCustomerID, l.FullName, l.Email, l.City, l.LoyaltyTier,
       vv.SourceEffectiveDate AS LastUpdatedDate
FROM lastrow l JOIN firsts f USING (BusinessCustomerID)
JOIN vv ON vv.BusinessCustomerID = l.BusinessCustomerID AND vv.fromLast = 1
"""

TYPE3_SQL = _VERSIONS_CTE + """,
citymoves AS (
  SELECT BusinessCustomerID, pCity AS PreviousCity,
         row_number() OVER (PARTITION BY BusinessCustomerID ORDER BY BatchID DESC) AS r
  FROM v WHERE pBatch IS NOT NULL AND City IS DISTINCT FROM pCity
)
SELECT f.CustomerKey, l.BusinessCustomerID, l.FullName, l.Email, l.City, l.LoyaltyTier, m.PreviousCity,
       vv.SourceEffectiveDate AS LastUpdatedDate
FROM lastrow l JOIN firsts f USING (BusinessCustomerID)
JOIN vv ON vv.BusinessCustomerID = l.BusinessCustomerID AND vv.fromLast = 1
LEFT JOIN citymoves m ON m.BusinessCustomerID = l.BusinessCustomerID AND m.r = 1
"""

TYPE2_SQL = _VERSIONS_CTE + """
SELECT row_number() OVER (ORDER BY BatchID, BusinessCustomerID) AS CustomerKey, BusinessCustomerID, FullName,
       Email, City, LoyaltyTier, SourceEffectiveDate AS EffectiveStartDate,
       CAST(nextStart - INTERVAL 1 DAY AS DATE) AS EffectiveEndDate,
       CASE WHEN nextStart IS NULL THEN 1 ELSE 0 END AS IsCurrent
FROM vv
"""

TYPE6_SQL = _VERSIONS_CTE + """
SELECT row_number() OVER (ORDER BY BatchID, BusinessCustomerID) AS CustomerKey, BusinessCustomerID, FullName,
       Email, City, LoyaltyTier, SourceEffectiveDate AS EffectiveStartDate,
       CAST(nextStart - INTERVAL 1 DAY AS DATE) AS EffectiveEndDate,
       CASE WHEN nextStart IS NULL THEN 1 ELSE 0 END AS IsCurrent,
       CASE WHEN pBatch IS NULL THEN NULL ELSE pCity END AS PreviousCity
FROM vv
"""

TYPE4_HISTORY_SQL = _VERSIONS_CTE + """
SELECT row_number() OVER (ORDER BY BatchID, BusinessCustomerID) AS HistoryKey, BusinessCustomerID,
       pFullName AS FullName, pEmail AS Email, pCity AS City, pLoyaltyTier AS LoyaltyTier,
       'Changed in source batch ' || BatchID AS HistoryReason, SourceEffectiveDate AS HistoryCapturedDate
FROM v WHERE pBatch IS NOT NULL
"""

HISTORY_SQL = f"SELECT * EXCLUDE (CustomerKey) FROM ({TYPE2_SQL}) ORDER BY BusinessCustomerID, EffectiveStartDate"

CURRENT_SQL = f"SELECT * FROM ({TYPE2_SQL}) WHERE IsCurrent = 1"

JOB_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS TableName, count(*) AS RowCount FROM ({sql})"
    for name, sql in [
        ("scd_type0", TYPE0_SQL), ("scd_type1", TYPE1_SQL), ("scd_type2", TYPE2_SQL), ("scd_type3", TYPE3_SQL),
        ("scd_type4_current", TYPE1_SQL), ("scd_type4_history", TYPE4_HISTORY_SQL), ("scd_type6", TYPE6_SQL),
    ]
)

CHANGE_CLASSES_SQL = _VERSIONS_CTE + """,
per AS (
  SELECT BatchID, count(*) FILTER (WHERE pBatch IS NULL) AS NewKeys,
         count(*) FILTER (WHERE pBatch IS NOT NULL AND (FullName IS DISTINCT FROM pFullName
             OR Email IS DISTINCT FROM pEmail OR City IS DISTINCT FROM pCity
             OR LoyaltyTier IS DISTINCT FROM pLoyaltyTier)) AS ChangedKeys,
         count(*) FILTER (WHERE pBatch IS NOT NULL AND NOT (FullName IS DISTINCT FROM pFullName
             OR Email IS DISTINCT FROM pEmail OR City IS DISTINCT FROM pCity
             OR LoyaltyTier IS DISTINCT FROM pLoyaltyTier)) AS UnchangedKeys
  FROM x GROUP BY BatchID
)
SELECT BatchID, NewKeys, ChangedKeys, UnchangedKeys,
       coalesce(sum(NewKeys) OVER (ORDER BY BatchID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         - ChangedKeys - UnchangedKeys AS AbsentKeys
FROM per
"""

AS_OF_LOOKUP_SQL = f"""
SELECT o.OrderID, o.OrderDate, o.CustomerID, d.CustomerKey, d.City, d.LoyaltyTier
FROM order_header o LEFT JOIN ({TYPE2_SQL}) d
  ON d.BusinessCustomerID = o.CustomerID AND d.EffectiveStartDate <= o.OrderDate
 AND (d.EffectiveEndDate IS NULL OR d.EffectiveEndDate >= o.OrderDate)
"""
