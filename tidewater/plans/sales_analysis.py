"""Sales analyses over the star: weekly change, baskets, customer cities and repeat customers.

Every analysis aggregates the order lines to its own grain first, so windows
and joins only see one row per store and week, product pair, customer and day,
or customer and month.  A busy store or a guest account with many orders is
already small by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.money import AMOUNT, exact_ratio
from tidewater.functions.sql_text import exact_ratio_sql
from tidewater.plans import customers, star
from tidewater.plans.star_reports import DIM_STORE_SQL, FACT_LINES_SQL
from tidewater.sources.tables import read_source, read_sources


def sold_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact's rows without their sequence key."""
    s = read_sources(spark, tables_dir, "order_line", "order_header", "product")
    return star.fact_lines(s["order_line"], s["order_header"], s["product"])


def order_date() -> F.Column:
    """The date behind a fact row's ``DateKey``."""
    return F.to_date(F.col("DateKey").cast("string"), "yyyyMMdd")


def week_over_week(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Net revenue per store and ISO week, with the change against the week just before.

    A store without sales in that week has no change; an older week never stands in.
    """
    weeks = fact.groupBy("StoreKey", F.date_trunc("week", order_date()).cast("date").alias("Monday")).agg(
        F.sum("NetSalesAmount").cast(AMOUNT).alias("NetRevenue")
    )
    by_store = Window.partitionBy("StoreKey").orderBy("Monday")
    follows = F.lag("Monday").over(by_store) == F.date_sub("Monday", 7)
    weeks = weeks.withColumn("PreviousNetRevenue", F.when(follows, F.lag("NetRevenue").over(by_store)))
    change = (F.col("NetRevenue") - F.col("PreviousNetRevenue")).cast(AMOUNT)
    return weeks.withColumn("NetChange", change).join(dim_store.select("StoreKey", "StoreName"), "StoreKey").select(
        "StoreKey",
        "StoreName",
        F.expr("CAST(extract(YEAROFWEEK FROM Monday) AS INT)").alias("IsoYear"),
        F.weekofyear("Monday").alias("IsoWeek"),
        "NetRevenue",
        "PreviousNetRevenue",
        "NetChange",
        exact_ratio("NetChange", "PreviousNetRevenue", places=1, multiplier=100, to="decimal(18,1)", input_scale=2).alias(
            "NetChangePct"
        ),
    )


def bought_together(fact: DataFrame, partners: int = 3) -> DataFrame:
    """The ``partners`` products most often found in the same orders as each product.

    Ties go to the lower partner key.  Pairs are counted once, lower key first,
    and seen from both sides afterwards.
    """
    baskets = fact.select("OrderID", "ProductKey").distinct()
    orders = baskets.groupBy("ProductKey").agg(F.count("*").alias("Orders"))
    other = baskets.select("OrderID", F.col("ProductKey").alias("PartnerProductKey"))
    pairs = baskets.join(other, "OrderID").where("ProductKey < PartnerProductKey").groupBy("ProductKey", "PartnerProductKey")
    sides = F.array(F.struct("ProductKey", "PartnerProductKey"), F.struct(
        F.col("PartnerProductKey").alias("ProductKey"), F.col("ProductKey").alias("PartnerProductKey")
    ))
    seen = pairs.agg(F.count("*").alias("SharedOrders")).select(F.inline(sides), "SharedOrders")
    best = Window.partitionBy("ProductKey").orderBy(F.desc("SharedOrders"), "PartnerProductKey")
    ranked = seen.withColumn("PairRank", F.row_number().over(best)).where(F.col("PairRank") <= partners)
    return ranked.join(orders, "ProductKey").select(
        "ProductKey",
        "PairRank",
        "PartnerProductKey",
        "SharedOrders",
        exact_ratio("SharedOrders", "Orders", places=1, multiplier=100, to="decimal(5,1)", input_scale=0).alias("SharedPct"),
    )


def city_revenue(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Net revenue per city the customer lived in when buying, and per city of today.

    ``versions`` is the type 2 customer dimension.  Sales without a matching
    version, or with a version without a city, are in the row with a NULL city.
    """
    days = fact.groupBy("CustomerKey", order_date().alias("OrderDate")).agg(F.sum("NetSalesAmount").alias("Net"))
    then = versions.select(
        F.col("BusinessCustomerID").alias("ThenKey"), F.col("City").alias("SaleCity"), "EffectiveStartDate", "EffectiveEndDate"
    )
    valid = F.col("OrderDate").between(F.col("EffectiveStartDate"), F.coalesce("EffectiveEndDate", "OrderDate"))
    now = versions.where("IsCurrent = 1").select(F.col("BusinessCustomerID").alias("NowKey"), F.col("City").alias("CurrentCity"))
    sales = days.join(then, (F.col("CustomerKey") == F.col("ThenKey")) & valid, "left").join(
        now, F.col("CustomerKey") == F.col("NowKey"), "left"
    )
    none = F.lit(0).cast(AMOUNT)
    both = F.array(
        F.struct(F.col("SaleCity").alias("City"), F.col("Net").alias("AtSale"), none.alias("Now")),
        F.struct(F.col("CurrentCity").alias("City"), none.alias("AtSale"), F.col("Net").alias("Now")),
    )
    return sales.select(F.inline(both)).groupBy("City").agg(
        F.sum("AtSale").cast(AMOUNT).alias("RevenueAtSale"), F.sum("Now").cast(AMOUNT).alias("RevenueNow")
    )


def cohort_retention(order_header: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in each later month."""
    month = F.trunc("OrderDate", "month").alias("Month")
    active = order_header.select("CustomerID", month).distinct()
    first = F.min("Month").over(Window.partitionBy("CustomerID"))
    since = F.months_between("Month", "CohortMonth").cast("int").alias("MonthsSince")
    counts = active.withColumn("CohortMonth", first).groupBy("CohortMonth", since).agg(F.count("*").alias("ActiveCustomers"))
    # Everyone in a cohort ordered in its first month.
    everyone = F.max(F.when(F.col("MonthsSince") == 0, F.col("ActiveCustomers"))).over(Window.partitionBy("CohortMonth"))
    return counts.withColumn("CohortCustomers", everyone).select(
        "CohortMonth",
        "MonthsSince",
        "CohortCustomers",
        "ActiveCustomers",
        exact_ratio("ActiveCustomers", "CohortCustomers", places=1, multiplier=100, to="decimal(5,1)", input_scale=0).alias(
            "RetentionPct"
        ),
    )


def store_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per store and ISO week with the change against the previous week."""
    s = read_sources(spark, tables_dir, "retail_store", "city")
    return week_over_week(sold_lines(spark, tables_dir), star.dim_store(s["retail_store"], s["city"]))


def rpt_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's three most frequent companions in an order."""
    return bought_together(sold_lines(spark, tables_dir))


def rpt_city_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue by the customer's city at the time of sale and by today's city."""
    return city_revenue(sold_lines(spark, tables_dir), customers.scd_type2(spark, tables_dir))


def rpt_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat customers per first-order month and months since."""
    return cohort_retention(read_source(spark, tables_dir, "order_header"))


# --- DuckDB statements of the same answers --------------------------------------------

FACT_DATE_SQL = "CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE)"

WEEK_OVER_WEEK_SQL = f"""
WITH w AS (
  SELECT StoreKey, CAST(date_trunc('week', {FACT_DATE_SQL}) AS DATE) AS Monday, sum(NetSalesAmount) AS Net
  FROM ({FACT_LINES_SQL}) GROUP BY ALL
)
SELECT w.StoreKey, d.StoreName, isoyear(w.Monday) AS IsoYear, weekofyear(w.Monday) AS IsoWeek, w.Net AS NetRevenue,
       p.Net AS PreviousNetRevenue, w.Net - p.Net AS NetChange,
       {exact_ratio_sql("w.Net - p.Net", "p.Net", 1, 100, scale=2)} AS NetChangePct
FROM w JOIN ({DIM_STORE_SQL}) d ON w.StoreKey = d.StoreKey
LEFT JOIN w p ON p.StoreKey = w.StoreKey AND p.Monday = w.Monday - 7
"""

BOUGHT_TOGETHER_SQL = f"""
WITH f AS (SELECT DISTINCT OrderID, ProductKey FROM ({FACT_LINES_SQL})),
n AS (SELECT ProductKey, count(*) AS Orders FROM f GROUP BY ProductKey),
p AS (
  SELECT a.ProductKey, b.ProductKey AS PartnerProductKey, count(*) AS SharedOrders
  FROM f a JOIN f b ON a.OrderID = b.OrderID AND a.ProductKey <> b.ProductKey GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY ProductKey ORDER BY SharedOrders DESC, PartnerProductKey) AS PairRank FROM p)
SELECT r.ProductKey, PairRank, PartnerProductKey, SharedOrders,
       {exact_ratio_sql("SharedOrders", "Orders", 1, 100, scale=0)} AS SharedPct
FROM r JOIN n ON r.ProductKey = n.ProductKey WHERE PairRank <= 3
"""

CITY_AT_SALE_SQL = f"""
WITH v AS ({customers.TYPE2_SQL}),
f AS (SELECT CustomerKey, {FACT_DATE_SQL} AS d, NetSalesAmount AS Net FROM ({FACT_LINES_SQL})),
x AS (
  SELECT s.City AS SaleCity, c.City AS CurrentCity, Net
  FROM f LEFT JOIN v s ON f.CustomerKey = s.BusinessCustomerID AND s.EffectiveStartDate <= f.d
                      AND (s.EffectiveEndDate IS NULL OR s.EffectiveEndDate >= f.d)
         LEFT JOIN v c ON f.CustomerKey = c.BusinessCustomerID AND c.IsCurrent = 1
)
SELECT City, sum(a) AS RevenueAtSale, sum(n) AS RevenueNow
FROM (SELECT SaleCity AS City, Net AS a, 0 AS n FROM x UNION ALL SELECT CurrentCity, 0, Net FROM x) GROUP BY City
"""

COHORT_RETENTION_SQL = f"""
WITH o AS (SELECT CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS m FROM order_header),
c AS (SELECT CustomerID, min(m) AS CohortMonth FROM o GROUP BY CustomerID),
s AS (SELECT CohortMonth, count(*) AS CohortCustomers FROM c GROUP BY CohortMonth),
a AS (
  SELECT CohortMonth, date_diff('month', CohortMonth, m) AS MonthsSince, count(DISTINCT o.CustomerID) AS ActiveCustomers
  FROM o JOIN c ON o.CustomerID = c.CustomerID GROUP BY ALL
)
SELECT a.CohortMonth, MonthsSince, CohortCustomers, ActiveCustomers,
       {exact_ratio_sql("ActiveCustomers", "CohortCustomers", 1, 100, scale=0)} AS RetentionPct
FROM a JOIN s ON a.CohortMonth = s.CohortMonth
"""
