"""Planning from the sales fact: whom to write to, which promotions worked, silent stores, next week's demand.

Every question first reduces the order lines to one row per customer, day, store
and day, or product and week.  Windows and joins only see those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.money import AMOUNT, exact_ratio
from tidewater.functions.sql_text import exact_ratio_sql
from tidewater.operators.keys import dense_keys
from tidewater.plans.sales_analysis import FACT_DATE_SQL, order_date, sold_lines
from tidewater.plans.star_reports import FACT_LINES_SQL
from tidewater.sources.tables import read_source
from tidewater.sources.warehouse import Warehouse, shared_folder

#: Customers are scored from 1 to this, by fifths.
SCORES = 5


def score_limits(values: DataFrame, key: str, measures: list[str], rows: int) -> dict[str, list]:
    """For each measure the values that a row must exceed for a score of 2, 3, 4 and 5.

    They are exact order statistics.  All measures are sorted in one distributed sort
    of narrow rows; only the limits themselves come to the driver.
    """
    numbers = [F.struct(F.lit(i).alias("measure"), F.col(m).cast("decimal(20,2)").alias("value")) for i, m in enumerate(measures)]
    long = values.select(key, F.inline(F.array(*numbers)))
    # A score above s needs at least s fifths of all rows strictly below.
    places = [-(-s * rows // SCORES) for s in range(1, SCORES)]
    wanted = [i * rows + place for i in range(len(measures)) for place in places]
    placed = dense_keys(long, ["measure", "value", key], "place").where(F.col("place").isin(wanted))
    found = {row.place: row.value for row in placed.select("place", "value").collect()}
    return {m: [found[i * rows + place] for place in places] if rows else [] for i, m in enumerate(measures)}


def customer_value(fact: DataFrame) -> DataFrame:
    """Last order, orders and revenue of every customer, each scored from 1 to 5 against all others.

    The score is the share of customers with a strictly lower value, in fifths, plus
    one: equal values get equal scores.
    """
    shared_folder(fact.sparkSession)
    totals = fact.groupBy("CustomerKey").agg(
        F.max(order_date()).alias("LastOrderDate"),
        F.count_distinct("OrderID").alias("TotalOrders"),
        F.sum("NetSalesAmount").cast(AMOUNT).alias("NetRevenue"),
    ).checkpoint()
    measures = {"RecencyScore": F.unix_date("LastOrderDate"), "FrequencyScore": F.col("TotalOrders"), "RevenueScore": F.col("NetRevenue")}
    limits = score_limits(totals.withColumns(measures), "CustomerKey", list(measures), totals.count())
    score = lambda name: sum(((measures[name] > F.lit(limit)).cast("int") for limit in limits[name]), F.lit(1))
    return totals.withColumns({name: score(name) for name in measures})


def promotion_uplift(fact: DataFrame, promotion: DataFrame) -> DataFrame:
    """Net revenue on each promotion's days and on as many days just before it.

    A sum is NULL when the fact does not cover all of its days.  A promotion that
    ends before it starts has no figures.
    """
    daily = fact.groupBy(order_date().alias("Day")).agg(F.sum("NetSalesAmount").alias("Net"))
    span = daily.agg(F.min("Day").alias("low"), F.max("Day").alias("high")).where("low IS NOT NULL")
    covered = span.select(F.explode(F.sequence("low", "high")).alias("Day")).join(daily, "Day", "left").select(
        F.col("Day").alias("Covered"), F.coalesce("Net", F.lit(0).cast(AMOUNT)).alias("Net")
    )
    before = F.date_sub("StartDate", F.datediff("EndDate", "StartDate") + 1)
    days = F.explode_outer(F.when(F.col("EndDate") >= F.col("StartDate"), F.sequence(before, "EndDate")))
    compared = promotion.select("PromotionID", "PromotionName", "StartDate", days.alias("Day")).join(
        covered, F.col("Day") == F.col("Covered"), "left"
    )
    during = F.col("Day") >= F.col("StartDate")
    total = lambda held: F.when(F.count_if(held & F.col("Covered").isNull()) == 0, F.sum(F.when(held, F.col("Net")))).cast(AMOUNT)
    sums = compared.groupBy("PromotionID", "PromotionName").agg(
        total(during).alias("PromotionRevenue"), total(~during).alias("BaselineRevenue")
    )
    uplift = exact_ratio(
        F.col("PromotionRevenue") - F.col("BaselineRevenue"), "BaselineRevenue", places=1, multiplier=100, to="decimal(18,1)", input_scale=2
    )
    return sums.withColumn("UpliftPct", uplift)


def sales_gaps(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Every longest run of days on which an open store sold nothing.

    A store's days run from its opening, or from the first sale of any store if that
    is later, to the last sale of any store.
    """
    sold = fact.select("StoreKey", order_date().alias("Day")).distinct()
    first, last = sold.agg(F.min("Day")).scalar(), sold.agg(F.max("Day")).scalar()
    opened = stores.select("StoreID", "StoreName", F.greatest("OpenDate", first).alias("first"), last.alias("last")).where("first <= last")
    # The days just outside a store's own close its first and last run.
    edges = opened.select("StoreID", "StoreName", F.explode(F.array(F.date_sub("first", 1), F.date_add("last", 1))).alias("Day"))
    open_days = sold.join(opened, (F.col("StoreKey") == F.col("StoreID")) & (F.col("Day") >= F.col("first")))
    following = F.lead("Day").over(Window.partitionBy("StoreID").orderBy("Day"))
    runs = edges.unionByName(open_days.select(*edges.columns)).withColumn("next", following)
    return runs.where(F.datediff("next", "Day") > 1).select(
        "StoreID",
        "StoreName",
        F.date_add("Day", 1).alias("GapStart"),
        F.date_sub("next", 1).alias("GapEnd"),
        (F.datediff("next", "Day") - 1).alias("GapDays"),
    )


def forecast_units(fact: DataFrame, warehouse: Warehouse, weeks_tested: int = 26, weeks_averaged: int = 52) -> DataFrame:
    """Store and return each product's forecast for next week and for the last complete weeks.

    A forecast is the product's mean weekly units over up to ``weeks_averaged`` weeks
    before, as far back as any product was sold; weeks without sales count as zero.
    Only earlier sales enter it, so the tested weeks show how well it would have done.
    """
    monday = F.date_trunc("week", order_date()).cast("date").alias("WeekStart")
    weekly = warehouse.overwrite(
        fact.groupBy("ProductKey", monday).agg(F.sum("QuantitySold").alias("Units"), F.max(order_date()).alias("LastDay")), "weekly_units"
    )
    following = F.date_trunc("week", F.date_add(F.max("LastDay"), 1)).cast("date")
    upcoming, opened = (F.lit(day).cast("date") for day in weekly.agg(following, F.min("WeekStart")).first())
    products = weekly.groupBy("ProductKey").agg(F.min("WeekStart").alias("FirstWeek"))
    tested = F.explode(F.sequence(F.lit(0), F.lit(weeks_tested)))
    asked = products.select("ProductKey", "FirstWeek", tested.alias("ago")).select(
        "ProductKey", F.date_sub(upcoming, F.col("ago") * 7).alias("WeekStart"), "FirstWeek"
    )
    asked = asked.where("FirstWeek < WeekStart")
    # One row per product and week, with or without sales.
    weeks = weekly.select("ProductKey", "WeekStart", "Units").join(asked, ["ProductKey", "WeekStart"], "full")
    number = F.datediff("WeekStart", F.lit("1970-01-05").cast("date")) / 7
    earlier = Window.partitionBy("ProductKey").orderBy(number.cast("int")).rangeBetween(-weeks_averaged, -1)
    seen = F.least(F.lit(weeks_averaged), F.datediff("WeekStart", opened) / 7)
    mean = F.greatest(F.coalesce(F.sum("Units").over(earlier), F.lit(0)) / seen, F.lit(0.0))
    actual = F.when(F.col("WeekStart") < upcoming, F.coalesce("Units", F.lit(0)))
    forecasts = weeks.select("WeekStart", "ProductKey", mean.alias("ForecastUnits"), actual.alias("ActualUnits"), "FirstWeek")
    return warehouse.overwrite(forecasts.where("FirstWeek IS NOT NULL").drop("FirstWeek"), "unit_forecasts")


def rpt_customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's recency, frequency and revenue with scores, to choose customers for campaigns."""
    return customer_value(sold_lines(spark, tables_dir))


def rpt_promotion_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue during each promotion against the same number of days before it."""
    return promotion_uplift(sold_lines(spark, tables_dir), read_source(spark, tables_dir, "promotion"))


def store_sales_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days without sales per store, to find closed days and missing data."""
    return sales_gaps(sold_lines(spark, tables_dir), read_source(spark, tables_dir, "retail_store"))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's units per product, and the same forecast for each week of the past half year."""
    return forecast_units(sold_lines(spark, tables_dir), Warehouse.fresh(spark, "demand"))


# --- DuckDB statements of the same answers --------------------------------------------

_DAYS_SQL = f"SELECT *, {FACT_DATE_SQL} AS d FROM ({FACT_LINES_SQL})"
_SCORE_SQL = "CAST((rank() OVER (ORDER BY {}) - 1) * 5 // count(*) OVER () + 1 AS INT)"

CUSTOMER_VALUE_SQL = f"""
WITH t AS (
  SELECT CustomerKey, max(d) AS LastOrderDate, count(DISTINCT OrderID) AS TotalOrders, sum(NetSalesAmount) AS NetRevenue
  FROM ({_DAYS_SQL}) GROUP BY CustomerKey
)
SELECT *, {_SCORE_SQL.format("LastOrderDate")} AS RecencyScore, {_SCORE_SQL.format("TotalOrders")} AS FrequencyScore,
       {_SCORE_SQL.format("NetRevenue")} AS RevenueScore
FROM t
"""

PROMOTION_UPLIFT_SQL = f"""
WITH f AS ({_DAYS_SQL}),
b AS (SELECT min(d) AS low, max(d) AS high FROM f),
p AS (SELECT *, StartDate - CAST(EndDate - StartDate + 1 AS INT) AS before FROM promotion),
s AS (
  SELECT PromotionID, PromotionName,
         CASE WHEN EndDate >= StartDate AND StartDate >= low AND EndDate <= high
              THEN (SELECT coalesce(sum(NetSalesAmount), 0) FROM f WHERE d BETWEEN StartDate AND EndDate) END AS a,
         CASE WHEN EndDate >= StartDate AND before >= low AND StartDate - 1 <= high
              THEN (SELECT coalesce(sum(NetSalesAmount), 0) FROM f WHERE d BETWEEN before AND StartDate - 1) END AS z
  FROM p, b
)
SELECT PromotionID, PromotionName, a AS PromotionRevenue, z AS BaselineRevenue, {exact_ratio_sql("a - z", "z", 1, 100, scale=2)} AS UpliftPct
FROM s
"""

SALES_GAPS_SQL = f"""
WITH f AS ({_DAYS_SQL}),
b AS (SELECT min(d) AS low, max(d) AS high FROM f),
days AS (
  SELECT StoreID, StoreName, CAST(unnest(generate_series(greatest(OpenDate, low), high, INTERVAL 1 DAY)) AS DATE) AS d
  FROM retail_store, b
),
silent AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY StoreID ORDER BY d) AS INT) AS run
  FROM days WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.StoreKey = days.StoreID AND f.d = days.d)
)
SELECT StoreID, StoreName, min(d) AS GapStart, max(d) AS GapEnd, CAST(count(*) AS INT) AS GapDays
FROM silent GROUP BY StoreID, StoreName, run
"""
