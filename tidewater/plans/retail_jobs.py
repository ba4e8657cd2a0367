"""End-to-end retail loads over the staged order lines.

* the warehouse batch load (validate, quarantine, upsert, summary, view),
  its restart behaviour and per-batch merge metrics;
* a JSON Lines bronze/silver/gold load and a JSON array load with a partial
  merge;
* a CSV bronze/silver/gold load;
* a text-dated stage split into an error table and a keyed sales fact;
* a typed load into a declared stage.

Each query function takes a SparkSession and the folder of source tables,
writes its layers into a fresh :class:`Warehouse` in the session's shared
folder, and returns its final table.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.money import AMOUNT, sales_amount_columns
from tidewater.functions.parse import strict_date
from tidewater.functions.sql_text import amounts_sql, strict_date_sql
from tidewater.operators import keys as key_ops
from tidewater.operators import profile, quality
from tidewater.plans import retail
from tidewater.plans.batch_load import BatchLoad
from tidewater.plans.staging import DEFAULT_RUN_DATE, STATUS_SQL
from tidewater.sources import files
from tidewater.sources.ranges import FILE, RANGE, RangedFiles
from tidewater.sources.tables import read_source, read_sources
from tidewater.sources.typed import DeclaredColumn, load_typed
from tidewater.sources.warehouse import Warehouse


def _stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.conform_stage(read_source(spark, tables_dir, "retail_stage"))


# --- the warehouse batch load -----------------------------------------------------------


def batch_load(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> BatchLoad:
    """Run the whole batch load from scratch in a fresh warehouse."""
    load = BatchLoad(Warehouse.fresh(spark, "batch_elt"), run_date)
    load.reset()
    load.run(_stage(spark, tables_dir))
    return load


def _final(curated: DataFrame | None, spark: SparkSession) -> DataFrame:
    return (curated if curated is not None else retail.empty_curated(spark)).select(*retail.CURATED_COLUMNS)


def job_batch_elt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table after loading every staged batch in order from scratch."""
    return _final(batch_load(spark, tables_dir).curated(), spark)


def batch_elt_resume(spark: SparkSession, tables_dir: str, batches_per_pass: int = 40) -> DataFrame:
    """Run the load in passes, stop it between passes and inside one, then restart it.

    The restarted load skips the recorded batches, redoes the interrupted
    pass in full and ends with the tables of an uninterrupted run.
    """
    stage = _stage(spark, tables_dir)
    load = BatchLoad(Warehouse.fresh(spark, "batch_resume"), DEFAULT_RUN_DATE)
    load.run(stage, batches_per_pass=batches_per_pass, max_passes=1)
    nxt = load.pending(stage)
    first = nxt.agg(F.min("BatchID")).first()[0]
    if first is not None:
        try:
            load.apply_pass(nxt.where(F.col("BatchID") < first + batches_per_pass), interrupt_before_commit=True)
        except InterruptedError:
            pass
    load.run(stage)
    return _final(load.curated(), spark)


def batch_merge_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows received and rejected, keys inserted and updated by the upsert."""
    return batch_load(spark, tables_dir).metrics()


def gold_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sales summary refreshed from curated, read through its published view."""
    load = batch_load(spark, tables_dir)
    if not load.wh.exists(load.view):
        return retail.daily_summary(retail.empty_curated(spark))
    return load.wh.table(load.view)


CATEGORY_REVENUE_QUERY = """
SELECT CategoryName, CAST(SUM(NetSalesAmount) AS DECIMAL(18,2)) AS NetRevenue
FROM curated_sales
GROUP BY CategoryName
"""


def rpt_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per category, asked in SQL of the saved curated table."""
    load = batch_load(spark, tables_dir)
    return load.wh.sql(CATEGORY_REVENUE_QUERY)


# --- change log of curated corrections ---------------------------------------------------

TRACKED_CURATED = [c for c in retail.CURATED_COLUMNS if c not in ("OrderID", "OrderLineID", "BatchID", "LoadDate")]


def change_log(valid_rows: DataFrame) -> DataFrame:
    """Per key and later valid batch, the curated columns that batch changed.

    Each valid row is compared with the key's previous valid row (a window
    per business key; a key holds at most one valid row per batch).  Rows
    that change nothing are listed with an empty change set, so re-sent
    lines stay visible.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*retail.KEY).orderBy("BatchID")
    prev = {f"_p_{c}": F.lag(c).over(w) for c in TRACKED_CURATED}
    with_prev = valid_rows.withColumns(prev).withColumn("PreviousBatchID", F.lag("BatchID").over(w))
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in TRACKED_CURATED]),
        lambda x: x.isNotNull(),
    )
    return with_prev.where(F.col("PreviousBatchID").isNotNull()).select(
        "OrderID", "OrderLineID", "BatchID", "PreviousBatchID", "LoadDate",
        F.array_join(changed, ",").alias("ChangedColumns"),
    )


def curated_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and later valid batch, the curated columns that batch changed."""
    labeled = retail.label_stage(_stage(spark, tables_dir))
    return change_log(retail.curated_rows(quality.keep_valid(labeled)))


# --- JSON Lines medallion ----------------------------------------------------------------


def jsonl_medallion(spark: SparkSession, stage: DataFrame, wh: Warehouse,
                    run_date: str = DEFAULT_RUN_DATE) -> dict[str, DataFrame]:
    """Land new batches as JSON Lines, then bronze, errors, silver (upserted by batch) and gold.

    The batch load's ledger tells which batches of ``stage`` an earlier run in the
    same warehouse has loaded; only the others are landed and folded into the
    stored silver table.
    """
    load = BatchLoad(wh, run_date)
    landing = f"{wh.root}/landing_jsonl/{uuid.uuid4().hex}"
    files.write_json_lines(load.pending(stage).withColumn("LandingBatch", F.col("BatchID")), landing, ["LandingBatch"])
    load.run(files.read_json_lines(spark, landing, retail.STAGE_SCHEMA).select(*retail.STAGE_COLUMNS))
    silver = _final(load.curated(), spark)
    if load.ledger().isEmpty():
        bronze = spark.createDataFrame([], retail.STAGE_SCHEMA)
        errors, gold = retail.errors_from_labels(retail.label_stage(bronze), run_date), retail.daily_summary(silver)
    else:
        bronze, errors, gold = load.staged(), load.errors(), wh.table("daily_sales_summary")
    counts = wh.overwrite(
        profile.table_counts({"bronze": bronze, "silver": silver, "errors": errors, "gold": gold}), "layer_counts"
    )
    return {"bronze": bronze, "errors": errors, "silver": silver, "gold": gold, "counts": counts}


def job_jsonl_medallion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily summary after the JSON Lines bronze, silver and error layers."""
    out = jsonl_medallion(spark, _stage(spark, tables_dir), Warehouse.fresh(spark, "jsonl"))
    return out["gold"]


# --- JSON array warehouse load -----------------------------------------------------------

# Property-to-column mapping of the JSON array copy: column -> (property, type).
JSON_STAGE_MAPPING = {
    "BatchID": ("BatchID", "int"),
    "SourceSystem": ("SourceSystem", "string"),
    "OrderID": ("OrderID", "bigint"),
    "OrderLineID": ("OrderLineID", "int"),
    "OrderDate": ("OrderDate", "strict_date"),
    "CustomerID": ("CustomerID", "bigint"),
    "CustomerName": ("CustomerName", "string"),
    "ProductID": ("ProductID", "int"),
    "ProductName": ("ProductName", "string"),
    "CategoryName": ("CategoryName", "string"),
    "StoreID": ("StoreID", "int"),
    "StoreName": ("StoreName", "string"),
    "Quantity": ("Quantity", "int"),
    "UnitPrice": ("UnitPrice", "decimal(10,2)"),
    "DiscountPct": ("DiscountPct", "decimal(5,2)"),
    "LoadDate": ("LoadDate", "date"),
}


def copy_into_stage(raw: DataFrame, mapping: dict[str, tuple[str, str]] = JSON_STAGE_MAPPING) -> DataFrame:
    """Map JSON properties onto typed stage columns; bad date text becomes NULL."""
    cols = []
    for dst, (src, t) in mapping.items():
        cols.append((strict_date(src) if t == "strict_date" else F.col(src).cast(t)).alias(dst))
    return raw.select(*cols)


def json_warehouse(spark: SparkSession, stage: DataFrame, wh: Warehouse,
                   run_date: str = DEFAULT_RUN_DATE) -> dict[str, DataFrame]:
    """JSON array files to typed stage, three rules, partial merge, gold and view."""
    landing = f"{wh.root}/landing_json_arrays"
    files.write_json_arrays(stage.withColumn("LandingBatch", F.col("BatchID")), landing, "LandingBatch",
                            ["OrderID", "OrderLineID"])
    raw = files.read_json_arrays(spark, landing, retail.STAGE_SCHEMA).select(*retail.STAGE_COLUMNS)
    typed = wh.append(copy_into_stage(raw), "typed_stage")
    rules = quality.amount_rules(None)
    violations = wh.overwrite(quality.violation_counts(typed, rules, by=["BatchID"]), "violation_counts")
    # Errors and curated rows both read the labels; all rows of an order are in one task by then.
    orders = RangedFiles(spark, f"{wh.root}/curated_sales", retail.empty_curated(spark).schema, "OrderID").sized(typed.count())
    labeled = retail.label_arranged(typed, orders, rules).persist(StorageLevel.MEMORY_AND_DISK)
    errors = wh.overwrite(retail.errors_from_labels(labeled, run_date), "stage_errors")
    merged = retail.fold_partial_upserts(
        None, retail.curated_rows(quality.keep_valid(labeled)), retail.PARTIAL_UPDATE_COLUMNS, [RANGE, FILE, *retail.KEY]
    )
    curated = wh.overwrite(merged.select(*retail.CURATED_COLUMNS), "curated_sales")
    labeled.unpersist()
    gold = wh.overwrite(retail.daily_summary(curated), "gold_daily_sales")
    view = wh.publish_view("v_gold_daily_sales", "gold_daily_sales")
    return {"typed": typed, "violations": violations, "errors": errors, "curated": curated, "gold": gold,
            "view": view}


def job_json_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table after the JSON array load with its nine-column partial merge."""
    out = json_warehouse(spark, _stage(spark, tables_dir), Warehouse.fresh(spark, "json_wh"))
    return out["curated"].select(*retail.CURATED_COLUMNS)


# --- CSV medallion -----------------------------------------------------------------------

CSV_COLUMNS = ["OrderID", "OrderDate", "CustomerName", "ProductName", "Category", "Quantity", "UnitPrice"]


def silver_typed(bronze: DataFrame) -> DataFrame:
    """Type the landed text and add ``SalesAmount = Quantity * UnitPrice`` rounded to cents."""
    typed = bronze.select(
        F.col("OrderID").try_cast("bigint").alias("OrderID"),
        strict_date("OrderDate").alias("OrderDate"),
        "CustomerName",
        "ProductName",
        "Category",
        F.col("Quantity").try_cast("int").alias("Quantity"),
        F.col("UnitPrice").try_cast("decimal(10,2)").alias("UnitPrice"),
    )
    return typed.withColumn("SalesAmount", sales_amount_columns()["GrossSalesAmount"])


def category_sales(silver: DataFrame) -> DataFrame:
    """Per category: distinct orders, units and sales."""
    return silver.groupBy("Category").agg(
        F.count_distinct("OrderID").alias("TotalOrders"),
        F.sum("Quantity").cast("bigint").alias("TotalUnits"),
        F.sum("SalesAmount").cast(AMOUNT).alias("TotalSales"),
    )


def csv_medallion(spark: SparkSession, stage: DataFrame, wh: Warehouse) -> dict[str, DataFrame]:
    """Land CSV, keep bronze, type silver with a sales amount, publish sales per category."""
    landing = f"{wh.root}/landing_csv"
    lines = stage.select(
        "OrderID", "OrderDate", "CustomerName", "ProductName", F.col("CategoryName").alias("Category"),
        "Quantity", "UnitPrice",
    )
    files.write_csv(lines, landing)
    bronze = wh.overwrite(files.read_csv(spark, landing), "bronze_sales")
    silver = wh.overwrite(silver_typed(bronze), "silver_sales")
    gold = wh.overwrite(category_sales(silver), "gold_category_sales")
    counts = wh.overwrite(profile.table_counts({"bronze": bronze, "silver": silver, "gold": gold}), "layer_counts")
    return {"bronze": bronze, "silver": silver, "gold": gold, "counts": counts}


def job_csv_medallion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per category from the CSV bronze and silver layers."""
    return csv_medallion(spark, _stage(spark, tables_dir), Warehouse.fresh(spark, "csv"))["gold"]


# --- text-dated stage to a keyed fact ----------------------------------------------------

TEXT_STAGE_COLUMNS = ["BatchID", "OrderID", "OrderLineID", "OrderDate", "CustomerID", "ProductID", "Quantity",
                      "UnitPrice", "DiscountPct"]
TEXT_FACT_ORDER = ["OrderID", "OrderLineID", "BatchID", "Quantity", "UnitPrice", "DiscountPct", "CustomerID",
                   "ProductID", "OrderDate"]
TEXT_FACT_COLUMNS = ["SalesKey", "BatchID", "OrderID", "OrderLineID", "OrderDate", "CustomerID", "ProductID",
                     "Quantity", "UnitPrice", "DiscountPct", "GrossSalesAmount", "DiscountAmount",
                     "NetSalesAmount"]


def text_stage_split(stage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct text-dated rows split into (errors, valid rows with a real date and amounts)."""
    rows = stage.select(*TEXT_STAGE_COLUMNS).distinct()
    labeled = quality.label_rows(rows, quality.amount_rules("OrderDate"))
    errors = labeled.where(F.col("ValidationStatus") != quality.VALID).select(
        "BatchID", "OrderID", "OrderLineID", F.col("ValidationStatus").alias("ErrorReason")
    )
    valid = quality.keep_valid(labeled).withColumn("OrderDate", strict_date("OrderDate"))
    return errors, retail.with_sales_measures(valid)


def text_stage_facts(stage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(errors, facts keyed 1..n by SalesKey in the documented order)."""
    errors, valid = text_stage_split(stage)
    facts = key_ops.numbered_by(valid, TEXT_FACT_ORDER, "SalesKey").select(*TEXT_FACT_COLUMNS)
    return errors, facts


def category_units(facts: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    """Fact rows, units and net revenue per product category (unknown products drop out)."""
    joined = facts.join(product.select("ProductID", "CategoryID"), "ProductID").join(
        category.select("CategoryID", "CategoryName"), "CategoryID"
    )
    return joined.groupBy("CategoryName").agg(
        F.count(F.lit(1)).alias("SalesRows"),
        F.sum("Quantity").cast("bigint").alias("UnitsSold"),
        F.sum("NetSalesAmount").cast(AMOUNT).alias("NetRevenue"),
    )


def sales_detail(facts: DataFrame, shopper: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    """Facts with customer name and tier and product name and category, by order date."""
    products = product.select("ProductID", "ProductName", "CategoryID").join(
        category.select("CategoryID", "CategoryName"), "CategoryID"
    )
    customers = shopper.select(
        F.col("CustomerID"), F.concat_ws(" ", "FirstName", "LastName").alias("CustomerName"), "LoyaltyTier"
    )
    joined = facts.join(customers, "CustomerID").join(products, "ProductID")
    return joined.select(
        "SalesKey", "OrderID", "OrderDate", "CustomerName", "LoyaltyTier", "ProductName", "CategoryName",
        "Quantity", "NetSalesAmount",
    ).orderBy("OrderDate", "SalesKey")


def text_stage_load(spark: SparkSession, tables_dir: str, wh: Warehouse) -> dict[str, DataFrame]:
    """Split the text-dated stage into errors and keyed facts; write both and the category report."""
    s = read_sources(spark, tables_dir, "retail_stage", "shopper", "product", "product_category")
    errors, facts = text_stage_facts(s["retail_stage"])
    errors = wh.overwrite(errors, "stage_errors")
    facts = wh.overwrite(facts, "fact_sales")
    units = wh.overwrite(category_units(facts, s["product"], s["product_category"]), "category_units")
    # Sorted as a whole, so a look-up by date reads few files.
    detail = wh.overwrite(sales_detail(facts, s["shopper"], s["product"], s["product_category"]), "sales_detail")
    return {"errors": errors, "facts": facts, "category_units": units, "detail": detail}


def job_text_stage_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed sales facts of the text-dated stage."""
    return text_stage_load(spark, tables_dir, Warehouse.fresh(spark, "text_stage"))["facts"]


def rpt_category_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and net revenue per category over the text-dated stage's facts."""
    s = read_sources(spark, tables_dir, "retail_stage", "product", "product_category")
    _, valid = text_stage_split(s["retail_stage"])
    return category_units(valid, s["product"], s["product_category"])


def rpt_sales_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text-dated stage's facts listed with customer and product attributes."""
    s = read_sources(spark, tables_dir, "retail_stage", "shopper", "product", "product_category")
    _, facts = text_stage_facts(s["retail_stage"])
    return sales_detail(facts, s["shopper"], s["product"], s["product_category"])


# --- typed load into a declared stage ----------------------------------------------------

DECLARED_STAGE = [
    DeclaredColumn("BatchID", "int"),
    DeclaredColumn("SourceSystem", "string", max_length=50),
    DeclaredColumn("OrderID", "bigint"),
    DeclaredColumn("OrderLineID", "int"),
    DeclaredColumn("OrderDate", "date"),
    DeclaredColumn("CustomerID", "bigint"),
    DeclaredColumn("CustomerName", "string", max_length=200),
    DeclaredColumn("ProductID", "int"),
    DeclaredColumn("ProductName", "string", max_length=200),
    DeclaredColumn("CategoryName", "string", max_length=100),
    DeclaredColumn("StoreID", "int"),
    DeclaredColumn("StoreName", "string", max_length=200),
    DeclaredColumn("Quantity", "int"),
    DeclaredColumn("UnitPrice", "decimal(10,2)"),
    DeclaredColumn("DiscountPct", "decimal(5,2)"),
    DeclaredColumn("LoadDate", "date"),
]


def load_typed_stage(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the stage to the declared typed stage; return the rejected rows and reasons."""
    wh = warehouse or Warehouse.fresh(spark, "typed")
    return load_typed(
        wh, "typed_stage", _stage(spark, tables_dir), DECLARED_STAGE, parsers={"OrderDate": strict_date},
        identity=["BatchID", "OrderID", "OrderLineID"],
    )


# --- DuckDB statements ------------------------------------------------------------------

_AMOUNTS = amounts_sql()
_CURATED_SELECT = (
    f"OrderID, OrderLineID, {strict_date_sql('OrderDate')} AS OrderDate, CustomerID, CustomerName, ProductID, "
    "ProductName, CategoryName, StoreID, StoreName, Quantity, UnitPrice, DiscountPct, "
    + ", ".join(f"{e} AS {n}" for n, e in _AMOUNTS.items())
    + ", SourceSystem, BatchID, LoadDate"
)

LABELED_BATCHES_SQL = f"""
SELECT *, CASE WHEN count(*) OVER (PARTITION BY BatchID, OrderID, OrderLineID) > 1 THEN 'Duplicate Key'
               ELSE {STATUS_SQL} END AS st
FROM (SELECT DISTINCT * FROM retail_stage)
"""

# Every valid row of every batch, as the curated table would hold it.
VALID_ROWS_SQL = f"SELECT {_CURATED_SELECT} FROM ({LABELED_BATCHES_SQL}) WHERE st = 'Valid'"

CURATED_SQL = f"""
SELECT {_CURATED_SELECT}
FROM (SELECT *, row_number() OVER (PARTITION BY OrderID, OrderLineID ORDER BY BatchID DESC) AS rn
      FROM ({LABELED_BATCHES_SQL}) WHERE st = 'Valid')
WHERE rn = 1
"""

DAILY_SUMMARY_SQL = f"""
SELECT OrderDate, CategoryName, StoreName, count(DISTINCT OrderID) AS TotalOrders,
       CAST(sum(Quantity) AS BIGINT) AS TotalUnits,
       CAST(sum(GrossSalesAmount) AS DECIMAL(18,2)) AS GrossRevenue,
       CAST(sum(DiscountAmount) AS DECIMAL(18,2)) AS TotalDiscount,
       CAST(sum(NetSalesAmount) AS DECIMAL(18,2)) AS NetRevenue
FROM ({CURATED_SQL}) GROUP BY OrderDate, CategoryName, StoreName
"""

CATEGORY_REVENUE_SQL = f"""
SELECT CategoryName, CAST(sum(NetSalesAmount) AS DECIMAL(18,2)) AS NetRevenue
FROM ({CURATED_SQL}) GROUP BY CategoryName
"""

MERGE_METRICS_SQL = f"""
WITH lab AS ({LABELED_BATCHES_SQL}),
v AS (SELECT BatchID, min(BatchID) OVER (PARTITION BY OrderID, OrderLineID) AS fb FROM lab WHERE st = 'Valid'),
r AS (SELECT BatchID, count(*) AS RowsReceived FROM retail_stage GROUP BY BatchID),
j AS (SELECT BatchID, count(*) FILTER (WHERE st <> 'Valid') AS RowsRejected FROM lab GROUP BY BatchID),
k AS (SELECT BatchID, count(*) FILTER (WHERE BatchID = fb) AS KeysInserted,
             count(*) FILTER (WHERE BatchID <> fb) AS KeysUpdated FROM v GROUP BY BatchID)
SELECT r.BatchID, r.RowsReceived, coalesce(j.RowsRejected, 0) AS RowsRejected,
       coalesce(k.KeysInserted, 0) AS KeysInserted, coalesce(k.KeysUpdated, 0) AS KeysUpdated
FROM r LEFT JOIN j ON r.BatchID = j.BatchID LEFT JOIN k ON r.BatchID = k.BatchID
"""

_JSON_STATUS_SQL = (
    "CASE WHEN count(*) OVER (PARTITION BY BatchID, OrderID, OrderLineID) > 1 THEN 'Duplicate Key' "
    "WHEN coalesce(NOT (Quantity > 0), true) THEN 'Invalid Quantity' "
    "WHEN coalesce(NOT (UnitPrice > 0), true) THEN 'Invalid Unit Price' "
    "WHEN coalesce(NOT (DiscountPct >= 0 AND DiscountPct <= 100), true) THEN 'Invalid Discount Percent' "
    "ELSE 'Valid' END"
)
_KEPT = ["OrderDate", "CustomerID", "CustomerName", "ProductID", "ProductName", "CategoryName", "StoreID",
         "StoreName"]
_UPDATED = ["Quantity", "UnitPrice", "DiscountPct", "GrossSalesAmount", "DiscountAmount", "NetSalesAmount",
            "SourceSystem", "BatchID", "LoadDate"]

JSON_WAREHOUSE_SQL = f"""
WITH typed AS (
  SELECT DISTINCT BatchID, SourceSystem, OrderID, OrderLineID, {strict_date_sql('OrderDate')} AS OrderDate,
         CustomerID, CustomerName, ProductID, ProductName, CategoryName, StoreID, StoreName, Quantity, UnitPrice,
         DiscountPct, LoadDate
  FROM retail_stage
),
valid AS (
  SELECT *, {', '.join(f'{e} AS {n}' for n, e in _AMOUNTS.items())}
  FROM (SELECT *, {_JSON_STATUS_SQL} AS st FROM typed) WHERE st = 'Valid'
),
firsts AS (SELECT *, row_number() OVER (PARTITION BY OrderID, OrderLineID ORDER BY BatchID) AS rn FROM valid),
lasts AS (SELECT *, row_number() OVER (PARTITION BY OrderID, OrderLineID ORDER BY BatchID DESC) AS rn FROM valid)
SELECT f.OrderID, f.OrderLineID, {', '.join(f'f.{c}' for c in _KEPT[:1])},
       {', '.join(f'f.{c}' for c in _KEPT[1:])}, l.Quantity, l.UnitPrice, l.DiscountPct, l.GrossSalesAmount,
       l.DiscountAmount, l.NetSalesAmount, l.SourceSystem, l.BatchID, l.LoadDate
FROM firsts f JOIN lasts l ON f.OrderID = l.OrderID AND f.OrderLineID = l.OrderLineID AND l.rn = 1
WHERE f.rn = 1
"""

CSV_CATEGORY_SALES_SQL = f"""
SELECT Category, count(DISTINCT OrderID) AS TotalOrders, CAST(sum(Quantity) AS BIGINT) AS TotalUnits,
       CAST(sum(round(CAST(Quantity AS DECIMAL(10,0)) * UnitPrice, 2)) AS DECIMAL(18,2)) AS TotalSales
FROM (SELECT OrderID, nullif(CategoryName, '') AS Category, Quantity, UnitPrice FROM retail_stage)
GROUP BY Category
"""

_TEXT_STATUS_SQL = (
    f"CASE WHEN {strict_date_sql('OrderDate')} IS NULL THEN 'Invalid OrderDate' "
    "WHEN coalesce(NOT (Quantity > 0), true) THEN 'Invalid Quantity' "
    "WHEN coalesce(NOT (UnitPrice > 0), true) THEN 'Invalid Unit Price' "
    "WHEN coalesce(NOT (DiscountPct >= 0 AND DiscountPct <= 100), true) THEN 'Invalid Discount Percent' "
    "ELSE 'Valid' END"
)

TEXT_STAGE_FACTS_SQL = f"""
SELECT row_number() OVER (ORDER BY {', '.join(c + ' NULLS FIRST' for c in TEXT_FACT_ORDER)}) AS SalesKey,
       BatchID, OrderID, OrderLineID, {strict_date_sql('OrderDate')} AS OrderDate, CustomerID, ProductID,
       Quantity, UnitPrice, DiscountPct, {', '.join(f'{e} AS {n}' for n, e in _AMOUNTS.items())}
FROM (SELECT DISTINCT {', '.join(TEXT_STAGE_COLUMNS)} FROM retail_stage)
WHERE ({_TEXT_STATUS_SQL}) = 'Valid'
"""

TEXT_CATEGORY_UNITS_SQL = f"""
SELECT c.CategoryName, count(*) AS SalesRows, CAST(sum(f.Quantity) AS BIGINT) AS UnitsSold,
       CAST(sum(f.NetSalesAmount) AS DECIMAL(18,2)) AS NetRevenue
FROM ({TEXT_STAGE_FACTS_SQL}) f JOIN product p ON f.ProductID = p.ProductID
JOIN product_category c ON p.CategoryID = c.CategoryID
GROUP BY c.CategoryName
"""

TEXT_SALES_DETAIL_SQL = f"""
SELECT f.SalesKey, f.OrderID, f.OrderDate, concat_ws(' ', s.FirstName, s.LastName) AS CustomerName,
       s.LoyaltyTier, p.ProductName, c.CategoryName, f.Quantity, f.NetSalesAmount
FROM ({TEXT_STAGE_FACTS_SQL}) f JOIN shopper s ON f.CustomerID = s.CustomerID
JOIN product p ON f.ProductID = p.ProductID JOIN product_category c ON p.CategoryID = c.CategoryID
"""

_NULL_CHECKS = " ".join(f"WHEN {c.name} IS NULL THEN 'NULL {c.name}'" for c in DECLARED_STAGE)
_LONG_CHECKS = " ".join(
    f"WHEN length({c.name}) > {c.max_length} THEN 'Too long {c.name}'" for c in DECLARED_STAGE if c.max_length
)
_LAG_SQL = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in TRACKED_CURATED)
_CHANGED_SQL = ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in TRACKED_CURATED
)
CHANGE_LOG_SQL = f"""
WITH v AS (
  SELECT OrderID, OrderLineID, BatchID, LoadDate, {strict_date_sql('OrderDate')} AS OrderDate,
         CustomerID, CustomerName, ProductID, ProductName, CategoryName, StoreID, StoreName, Quantity, UnitPrice,
         DiscountPct, SourceSystem, {', '.join(f'{e} AS {n}' for n, e in _AMOUNTS.items())}
  FROM ({LABELED_BATCHES_SQL}) WHERE st = 'Valid'
),
x AS (SELECT *, lag(BatchID) OVER w AS PreviousBatchID, {_LAG_SQL}
      FROM v WINDOW w AS (PARTITION BY OrderID, OrderLineID ORDER BY BatchID))
SELECT OrderID, OrderLineID, BatchID, PreviousBatchID, LoadDate,
       array_to_string(list_filter([{_CHANGED_SQL}], lambda c: c IS NOT NULL), ',') AS ChangedColumns
FROM x WHERE PreviousBatchID IS NOT NULL
"""

TYPED_STAGE_REJECTS_SQL = f"""
SELECT BatchID, OrderID, OrderLineID, Reason FROM (
  SELECT *, CASE {_NULL_CHECKS} WHEN {strict_date_sql('OrderDate')} IS NULL THEN 'Bad OrderDate'
                 {_LONG_CHECKS} END AS Reason
  FROM retail_stage)
WHERE Reason IS NOT NULL
"""
