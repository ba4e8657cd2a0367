"""Checks and transforms over the accumulated retail stage.

Every query here reads the whole stage (all batches, repeats kept unless a
query says otherwise) and is a single projection or grouped aggregate, so it
scales with the stage and shuffles at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.sql_text import amounts_sql, strict_date_sql
from tidewater.operators import keys as key_ops
from tidewater.operators import mutate, profile, quality
from tidewater.plans.retail import KEY, STAGE_COLUMNS, with_sales_measures
from tidewater.sources.tables import SOURCE_TABLES, read_source, read_sources
from tidewater.sources.warehouse import Warehouse

# The date error rows are stamped with unless a run passes its own.
DEFAULT_RUN_DATE = "2026-01-31"


def _stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "retail_stage")


def label_stage_rows(stage: DataFrame) -> DataFrame:
    """Every stage row with the first failing retail rule (date rule first), or Valid."""
    return quality.label_rows(stage, quality.retail_line_rules())


def dq_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row's identity with its first failing rule, or Valid."""
    labeled = label_stage_rows(_stage(spark, tables_dir))
    return labeled.select("BatchID", "OrderID", "OrderLineID", "ValidationStatus")


def stage_errors(stage: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Identity, reason and capture date of every failing stage row, repeats kept."""
    return quality.quarantine(
        label_stage_rows(stage), ["BatchID", "SourceSystem", "OrderID", "OrderLineID"], run_date
    )


def dq_quarantine(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Append the stage's error rows to the error table and return that table."""
    wh = warehouse or Warehouse.fresh(spark, "quarantine")
    return wh.append(stage_errors(_stage(spark, tables_dir), run_date), "stage_errors")


def dq_keep_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows that break no rule, all 16 columns unchanged."""
    return quality.keep_valid(label_stage_rows(_stage(spark, tables_dir))).select(*STAGE_COLUMNS)


def dq_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, total rows and rows failing each rule on its own."""
    return quality.violation_counts(_stage(spark, tables_dir), quality.retail_line_rules(), by=["BatchID"])


def dq_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys held by two or more staged rows, with their row count."""
    return quality.duplicate_keys(_stage(spark, tables_dir), KEY)


def sales_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross, discount and net amounts of every staged line, each rounded on its own."""
    measured = with_sales_measures(_stage(spark, tables_dir))
    return measured.select("BatchID", "OrderID", "OrderLineID", "GrossSalesAmount", "DiscountAmount",
                           "NetSalesAmount")


def assign_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense ``LineKey`` per distinct business key, in key order."""
    pairs = _stage(spark, tables_dir).select(*KEY).distinct()
    return key_ops.dense_keys(pairs, KEY, "LineKey")


def profile_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the twelve source tables in one result."""
    return profile.table_counts(read_sources(spark, tables_dir, *SOURCE_TABLES))


def profile_value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows per source system value as sent."""
    return profile.value_distribution(_stage(spark, tables_dir), "SourceSystem")


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows and NULL count of every stage column in one pass."""
    return profile.null_counts(_stage(spark, tables_dir), STAGE_COLUMNS)


def profile_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows per batch and source system."""
    return profile.group_counts(_stage(spark, tables_dir), ["BatchID", "SourceSystem"], "StageRowCount")


def set_loyalty_tier(shopper: DataFrame, customer_id: int, tier: str) -> DataFrame:
    """The customer master with one customer's loyalty tier set."""
    return mutate.update_where(shopper, F.col("CustomerID") == customer_id, {"LoyaltyTier": F.lit(tier)})


def update_where(spark: SparkSession, tables_dir: str, customer_id: int = 100, tier: str = "Platinum",
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Store the customer master, set one tier and store the next state in its place."""
    wh = warehouse or Warehouse.fresh(spark, "customers")
    stored = wh.overwrite(read_source(spark, tables_dir, "shopper"), "shopper")
    return wh.overwrite(set_loyalty_tier(stored, customer_id, tier), "shopper")


def delete_where(spark: SparkSession, tables_dir: str, reason: str = "Invalid Unit Price",
                 run_date: str = DEFAULT_RUN_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the error table, remove one reason's rows and store the next state in its place."""
    wh = warehouse or Warehouse.fresh(spark, "errors")
    stored = wh.overwrite(stage_errors(_stage(spark, tables_dir), run_date), "stage_errors")
    return wh.overwrite(mutate.delete_where(stored, F.col("ErrorReason") == reason), "stage_errors")


# --- DuckDB statements ------------------------------------------------------------------

_DATE_OK = f"({strict_date_sql('OrderDate')} IS NOT NULL)"
RULE_CONDITIONS_SQL = [
    ("Invalid OrderDate", f"NOT {_DATE_OK}"),
    ("Invalid Quantity", "coalesce(NOT (Quantity > 0), true)"),
    ("Invalid Unit Price", "coalesce(NOT (UnitPrice > 0), true)"),
    ("Invalid Discount Percent", "coalesce(NOT (DiscountPct >= 0 AND DiscountPct <= 100), true)"),
    ("Invalid CustomerID", "coalesce(NOT (CustomerID > 0), true)"),
    ("Invalid ProductID", "coalesce(NOT (ProductID > 0), true)"),
    ("Invalid StoreID", "coalesce(NOT (StoreID > 0), true)"),
]
STATUS_SQL = "CASE " + " ".join(f"WHEN {cond} THEN '{label}'" for label, cond in RULE_CONDITIONS_SQL) + " ELSE 'Valid' END"

LABEL_ROWS_SQL = f"SELECT BatchID, OrderID, OrderLineID, {STATUS_SQL} AS ValidationStatus FROM retail_stage"

QUARANTINE_SQL = f"""
SELECT BatchID, SourceSystem, OrderID, OrderLineID, ErrorReason, DATE '{DEFAULT_RUN_DATE}' AS ErrorCapturedDate
FROM (SELECT *, {STATUS_SQL} AS ErrorReason FROM retail_stage) WHERE ErrorReason <> 'Valid'
"""

KEEP_VALID_SQL = f"SELECT {', '.join(STAGE_COLUMNS)} FROM retail_stage WHERE ({STATUS_SQL}) = 'Valid'"

RULE_COUNT_NAMES = ["InvalidOrderDate", "InvalidQuantity", "InvalidUnitPrice", "InvalidDiscountPct",
                "InvalidCustomerID", "InvalidProductID", "InvalidStoreID"]
VIOLATION_COUNTS_SQL = (
    "SELECT BatchID, count(*) AS TotalRows, "
    + ", ".join(f"count(*) FILTER (WHERE {cond}) AS {name}" for (_, cond), name in zip(RULE_CONDITIONS_SQL, RULE_COUNT_NAMES))
    + " FROM retail_stage GROUP BY BatchID"
)

DUPLICATE_KEYS_SQL = """
SELECT OrderID, OrderLineID, count(*) AS DuplicateCount FROM retail_stage
GROUP BY OrderID, OrderLineID HAVING count(*) > 1
"""

_A = amounts_sql()
SALES_MEASURES_SQL = (
    "SELECT BatchID, OrderID, OrderLineID, "
    + ", ".join(f"{expr} AS {name}" for name, expr in _A.items())
    + " FROM retail_stage"
)

ASSIGN_LINE_KEYS_SQL = """
SELECT OrderID, OrderLineID, row_number() OVER (ORDER BY OrderID, OrderLineID) AS LineKey
FROM (SELECT DISTINCT OrderID, OrderLineID FROM retail_stage)
"""

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TableName, count(*) AS RowCount FROM {t}" for t in SOURCE_TABLES
)

VALUE_DISTRIBUTION_SQL = "SELECT SourceSystem, count(*) AS RowCount FROM retail_stage GROUP BY SourceSystem"

NULL_COUNTS_SQL = (
    "SELECT count(*) AS TotalRows, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS Null{c}" for c in STAGE_COLUMNS)
    + " FROM retail_stage"
)

BATCH_COUNTS_SQL = """
SELECT BatchID, SourceSystem, count(*) AS StageRowCount FROM retail_stage GROUP BY BatchID, SourceSystem
"""

UPDATE_TIER_SQL = """
SELECT CustomerID, FirstName, LastName, Email, CityID,
       CASE WHEN CustomerID = 100 THEN 'Platinum' ELSE LoyaltyTier END AS LoyaltyTier, BirthYear, Gender
FROM shopper
"""

DELETE_REASON_SQL = f"SELECT * FROM ({QUARANTINE_SQL}) WHERE ErrorReason IS DISTINCT FROM 'Invalid Unit Price'"
