"""Jobs on the curated order lines: cancellations, month close and daily store totals.

The staged batches are never replayed one by one.  A key's valid rows in batch
order are its successive curated rows, so a row is curated from its own batch
until the key's next one.  That tells what the table held after any batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.money import AMOUNT
from tidewater.operators import quality
from tidewater.plans import retail, star
from tidewater.plans.batch_load import BatchLoad
from tidewater.plans.retail_jobs import CURATED_SQL, VALID_ROWS_SQL, job_batch_elt
from tidewater.plans.star_reports import FACT_LINES_SQL
from tidewater.sources.tables import read_source, read_sources
from tidewater.sources.warehouse import Warehouse


def load_with_cancellations(
    stage: DataFrame, cancellations: DataFrame, warehouse: Warehouse, run_date: str | Column | None = None
) -> DataFrame:
    """Apply the batches not yet loaded, with their cancellations; returns the stored curated table.

    Also stores rejected lines, stamped with today's date unless ``run_date`` is
    given, and the daily sales summary with its view.  Batches that an earlier run
    in the same warehouse applied are left alone.
    """
    load = BatchLoad(warehouse, F.current_date() if run_date is None else run_date)
    curated = load.run(retail.conform_stage(stage), cancellations=cancellations)
    return (retail.empty_curated(warehouse.spark) if curated is None else curated).select(*retail.CURATED_COLUMNS)


def closing_batches(stage: DataFrame, months: DataFrame) -> DataFrame:
    """Per month the last batch loaded by its end, and whether a later month has loads.

    The windows run over one row per month.
    """
    loads = stage.groupBy(F.trunc("LoadDate", "month").alias("SalesMonth")).agg(F.max("BatchID").alias("batch"))
    every = loads.unionByName(months.select("SalesMonth", F.lit(None).cast("int").alias("batch")))
    every = every.groupBy("SalesMonth").agg(F.max("batch").alias("batch")).where("SalesMonth IS NOT NULL")
    later = F.max(F.when(F.col("batch").isNotNull(), F.col("SalesMonth"))).over(Window.partitionBy())
    return every.select(
        "SalesMonth",
        F.max("batch").over(Window.orderBy("SalesMonth")).alias("ClosingBatch"),
        F.coalesce(later > F.col("SalesMonth"), F.lit(False)).alias("Ended"),
    )


def month_figures(stage: DataFrame) -> DataFrame:
    """Lines and net revenue per month, when its books closed and after all batches."""
    rows = retail.curated_rows(quality.keep_valid(retail.label_stage(stage)))
    rows = rows.select(*retail.KEY, "BatchID", "NetSalesAmount", F.trunc("OrderDate", "month").alias("SalesMonth"))
    replaced = F.lead("BatchID").over(Window.partitionBy(*retail.KEY).orderBy("BatchID"))
    rows = rows.withColumn("ReplacedBy", replaced)
    closing = closing_batches(stage, rows.select("SalesMonth").distinct())
    final = F.col("ReplacedBy").isNull()
    at_close = (F.col("BatchID") <= F.col("ClosingBatch")) & (final | (F.col("ReplacedBy") > F.col("ClosingBatch")))
    net = lambda held: F.coalesce(F.sum(F.when(held, F.col("NetSalesAmount"))), F.lit(0)).cast(AMOUNT)
    return rows.join(closing, "SalesMonth").groupBy("SalesMonth", "Ended").agg(
        F.count_if(at_close).alias("ClosedLines"),
        net(at_close).alias("ClosedNetRevenue"),
        F.count_if(final).alias("FinalLines"),
        net(final).alias("FinalNetRevenue"),
    )


def close_months(stage: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the figures of months that have ended and compare them with the present ones.

    Figures stored by an earlier run are never changed.  A month without later
    loads is still open: it is reported as it stands and not stored.
    """
    figures = warehouse.overwrite(month_figures(retail.conform_stage(stage)), "month_figures")
    ended = figures.where("Ended").select("SalesMonth", "ClosedLines", "ClosedNetRevenue")
    if warehouse.exists("closed_months"):
        ended = ended.join(warehouse.table("closed_months"), "SalesMonth", "left_anti")
    closed = warehouse.append(ended, "closed_months").select(
        "SalesMonth", F.col("ClosedLines").alias("lines"), F.col("ClosedNetRevenue").alias("net")
    )
    nothing = F.lit(0).cast(AMOUNT)
    return (
        figures.join(closed, "SalesMonth", "full")
        .select(
            "SalesMonth",
            F.coalesce("lines", "ClosedLines").alias("ClosedLines"),
            F.coalesce("net", "ClosedNetRevenue").alias("ClosedNetRevenue"),
            F.coalesce("FinalLines", F.lit(0)).alias("FinalLines"),
            F.coalesce("FinalNetRevenue", nothing).alias("FinalNetRevenue"),
        )
        .where("ClosedLines > 0 OR FinalLines > 0")
        .withColumn("Restatement", (F.col("FinalNetRevenue") - F.col("ClosedNetRevenue")).cast(AMOUNT))
    )


STORE_TOTALS_SCHEMA = (
    "SourceName string, SalesDate date, StoreID int, TotalOrders bigint, TotalUnits bigint, NetRevenue decimal(18,2)"
)


def store_totals(lines: DataFrame, source: str, date: Column, store: str, units: str) -> DataFrame:
    """Orders, units and net revenue per day and store under a source's name."""
    return lines.groupBy(F.lit(source).alias("SourceName"), date.alias("SalesDate"), F.col(store).alias("StoreID")).agg(
        F.count_distinct("OrderID").alias("TotalOrders"),
        F.sum(units).alias("TotalUnits"),
        F.sum("NetSalesAmount").alias("NetRevenue"),
    )


def curated_without_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated order lines after all batches and their cancellations."""
    s = read_sources(spark, tables_dir, "retail_stage", "line_cancellation")
    return load_with_cancellations(s["retail_stage"], s["line_cancellation"], Warehouse.fresh(spark, "cancellations"))


def month_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's sales when its books closed, and how far later batches restated them."""
    return close_months(read_source(spark, tables_dir, "retail_stage"), Warehouse.fresh(spark, "month_close"))


def daily_store_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily store totals of the order system and of the staged feed in one reporting table."""
    wh = Warehouse.fresh(spark, "store_totals")
    wh.overwrite(spark.createDataFrame([], STORE_TOTALS_SCHEMA), "daily_store_totals")
    s = read_sources(spark, tables_dir, "order_line", "order_header", "product")
    fact = star.fact_lines(s["order_line"], s["order_header"], s["product"])
    day = F.to_date(F.col("DateKey").cast("string"), "yyyyMMdd")
    wh.insert_select(store_totals(fact, "Orders", day, "StoreKey", "QuantitySold"), "daily_store_totals")
    curated = job_batch_elt(spark, tables_dir)
    return wh.insert_select(store_totals(curated, "Stage", F.col("OrderDate"), "StoreID", "Quantity"), "daily_store_totals")


# --- DuckDB statements of the same answers --------------------------------------------

WITHOUT_CANCELLED_SQL = f"""
SELECT * FROM ({CURATED_SQL}) c WHERE NOT EXISTS (
  SELECT 1 FROM line_cancellation x
  WHERE x.OrderID = c.OrderID AND coalesce(x.OrderLineID, c.OrderLineID) = c.OrderLineID AND x.BatchID >= c.BatchID)
"""

MONTH_CLOSE_SQL = f"""
WITH v AS (SELECT *, CAST(date_trunc('month', OrderDate) AS DATE) AS m FROM ({VALID_ROWS_SQL})),
months AS (SELECT DISTINCT m FROM v),
closing AS (SELECT m, max(BatchID) AS b FROM months LEFT JOIN retail_stage ON LoadDate <= last_day(m) GROUP BY m),
states AS (
  SELECT c.m AS closed_month, v.*, row_number() OVER (PARTITION BY c.m, OrderID, OrderLineID ORDER BY BatchID DESC) AS r
  FROM closing c JOIN v ON v.BatchID <= c.b
),
closed AS (SELECT m, count(*) AS n, sum(NetSalesAmount) AS net FROM states WHERE r = 1 AND m = closed_month GROUP BY m),
final AS (
  SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS m, count(*) AS n, sum(NetSalesAmount) AS net
  FROM ({CURATED_SQL}) GROUP BY ALL
)
SELECT m, coalesce(c.n, 0) AS ClosedLines, coalesce(c.net, 0) AS ClosedNetRevenue, coalesce(f.n, 0) AS FinalLines,
       coalesce(f.net, 0) AS FinalNetRevenue, coalesce(f.net, 0) - coalesce(c.net, 0) AS Restatement
FROM closed c FULL JOIN final f USING (m)
"""

STORE_TOTALS_SQL = f"""
SELECT 'Orders' AS SourceName, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS SalesDate, StoreKey AS StoreID,
       count(DISTINCT OrderID) AS TotalOrders, CAST(sum(QuantitySold) AS BIGINT) AS TotalUnits, sum(NetSalesAmount) AS NetRevenue
FROM ({FACT_LINES_SQL}) GROUP BY ALL
UNION ALL
SELECT 'Stage', OrderDate, StoreID, count(DISTINCT OrderID), CAST(sum(Quantity) AS BIGINT), sum(NetSalesAmount)
FROM ({CURATED_SQL}) GROUP BY ALL
"""
