"""Revenue, margin and loyalty reports over the star schema and the normalized tables.

Each report is a join of the fact (or the order lines) with small
dimensions followed by one grouped aggregate; Spark does the partial
aggregation before the shuffle, so the shuffled volume is one row per group
per task.  Means and ratios use the exact integer formulation of
:func:`tidewater.functions.money.exact_ratio`.

Each report also has a DuckDB statement of the same answer (``*_SQL``) over
the source tables, used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.money import AMOUNT, PERCENT_1, exact_ratio, gross_exact, net_exact, round_half_up
from tidewater.functions.sql_text import exact_ratio_sql
from tidewater.plans import star
from tidewater.sources.tables import read_source, read_sources
from tidewater.sources.warehouse import Warehouse

CATEGORY_STATE_KEY = ["SalesYear", "SalesMonth", "CategoryName", "StateProvince"]


def _sum_amount(column: str, alias: str):
    return F.sum(column).cast(AMOUNT).alias(alias)


def category_state_3nf(order_line: DataFrame, order_header: DataFrame, product: DataFrame,
                       category: DataFrame, store: DataFrame, city: DataFrame) -> DataFrame:
    """Monthly revenue and profit by category and store state, straight from normalized tables."""
    lines = (
        star.with_orders(order_line, order_header.select("OrderID", "OrderDate", "StoreID"))
        .join(product.select("ProductID", "CategoryID", "UnitCost"), "ProductID")
        .join(category.select("CategoryID", "CategoryName"), "CategoryID")
        .join(store.select("StoreID", "CityID"), "StoreID")
        .join(city.select("CityID", "StateProvince"), "CityID")
    )
    q, p, d = "Quantity", "UnitPrice", "Discount"
    net = net_exact(q, p, d)
    cost = F.col(q).cast("decimal(10,0)") * F.col("UnitCost")
    measured = lines.select(
        F.year("OrderDate").alias("SalesYear"),
        F.month("OrderDate").alias("SalesMonth"),
        "CategoryName",
        "StateProvince",
        "OrderID",
        F.col(q).alias("Quantity"),
        round_half_up(gross_exact(q, p)).alias("Gross"),
        round_half_up(net).alias("Net"),
        round_half_up(net - cost).alias("Profit"),
    )
    return measured.groupBy(*CATEGORY_STATE_KEY).agg(
        F.count_distinct("OrderID").alias("TotalOrders"),
        F.sum("Quantity").cast("bigint").alias("UnitsSold"),
        _sum_amount("Gross", "GrossRevenue"),
        _sum_amount("Net", "NetRevenue"),
        _sum_amount("Profit", "GrossProfit"),
    )


def category_state_star(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                        dim_store: DataFrame) -> DataFrame:
    """The same monthly category and state answer from the star."""
    joined = (
        fact.join(dim_date.select("DateKey", "Year", "MonthNumber"), "DateKey")
        .join(dim_product.select("ProductKey", "CategoryName"), "ProductKey")
        .join(dim_store.select("StoreKey", "StateProvince"), "StoreKey")
    )
    return joined.groupBy(
        F.col("Year").alias("SalesYear"), F.col("MonthNumber").alias("SalesMonth"), "CategoryName", "StateProvince"
    ).agg(
        F.count_distinct("OrderID").alias("TotalOrders"),
        F.sum("QuantitySold").cast("bigint").alias("UnitsSold"),
        _sum_amount("GrossSalesAmount", "GrossRevenue"),
        _sum_amount("NetSalesAmount", "NetRevenue"),
        _sum_amount("GrossProfit", "GrossProfit"),
    )


def reconcile(normalized: DataFrame, starred: DataFrame) -> DataFrame:
    """Rows present in one answer but not the other (NULLs equal), tagged by side."""
    left = normalized.exceptAll(starred).withColumn("Side", F.lit("3nf"))
    right = starred.exceptAll(normalized).withColumn("Side", F.lit("star"))
    cols = ["Side", *normalized.columns]
    return left.select(*cols).unionByName(right.select(*cols))


def monthly_profit(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, units, gross, net, profit and margin per calendar year and month."""
    joined = fact.join(dim_date.select("DateKey", "Year", "MonthName", "MonthNumber"), "DateKey")
    grouped = joined.groupBy("Year", "MonthName", "MonthNumber").agg(
        F.count_distinct("OrderID").alias("TotalOrders"),
        F.sum("QuantitySold").cast("bigint").alias("UnitsSold"),
        _sum_amount("GrossSalesAmount", "GrossRevenue"),
        _sum_amount("NetSalesAmount", "NetRevenue"),
        _sum_amount("GrossProfit", "GrossProfit"),
    )
    return grouped.withColumn(
        "ProfitMarginPct", exact_ratio("GrossProfit", "NetRevenue", places=1, multiplier=100, to=PERCENT_1)
    )


def _mean_margin(column: str = "GrossProfitPct"):
    """Unweighted mean of non-NULL line margins, rounded half up to one place."""
    return exact_ratio(F.sum(column), F.count(column), places=1, to=PERCENT_1)


def top_products(fact: DataFrame, dim_product: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling (name, category, brand) groups by net revenue, ranked."""
    joined = fact.join(dim_product.select("ProductKey", "ProductName", "CategoryName", "Brand"), "ProductKey")
    grouped = joined.groupBy("ProductName", "CategoryName", "Brand").agg(
        F.sum("QuantitySold").cast("bigint").alias("UnitsSold"),
        _sum_amount("NetSalesAmount", "NetRevenue"),
        _sum_amount("GrossProfit", "GrossProfit"),
        _mean_margin().alias("AvgMarginPct"),
    )
    order = [F.col("NetRevenue").desc(), "ProductName", "CategoryName", "Brand"]
    # orderBy + limit plans as a distributed top-k; the rank then sees only n rows.
    top = grouped.orderBy(*order).limit(n)
    ranked = top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("Rank", "ProductName", "CategoryName", "Brand", "UnitsSold", "NetRevenue",
                         "GrossProfit", "AvgMarginPct")


def store_productivity(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Orders, net revenue and revenue per square foot per store location, type and size."""
    joined = fact.join(
        dim_store.select("StoreKey", "City", "StateProvince", "StoreType", "SizeCategory", "SquareFootage"),
        "StoreKey",
    )
    grouped = joined.groupBy("City", "StateProvince", "StoreType", "SizeCategory", "SquareFootage").agg(
        F.count_distinct("OrderID").alias("Orders"),
        _sum_amount("NetSalesAmount", "NetRevenue"),
    )
    return grouped.select(
        "City", "StateProvince", "StoreType", "SizeCategory", "Orders", "NetRevenue",
        exact_ratio("NetRevenue", "SquareFootage", places=2, to=AMOUNT).alias("RevenuePerSqFt"),
    )


def loyalty(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers, orders, revenue and revenue per customer per loyalty tier and age group."""
    joined = fact.join(dim_customer.select("CustomerKey", "LoyaltyTier", "AgeGroup"), "CustomerKey")
    grouped = joined.groupBy("LoyaltyTier", "AgeGroup").agg(
        F.count_distinct("CustomerKey").alias("UniqueCustomers"),
        F.count_distinct("OrderID").alias("TotalOrders"),
        _sum_amount("NetSalesAmount", "TotalRevenue"),
    )
    return grouped.withColumn(
        "RevenuePerCustomer", exact_ratio("TotalRevenue", "UniqueCustomers", places=2, to=AMOUNT)
    )


def promotions(fact: DataFrame, dim_promotion: DataFrame) -> DataFrame:
    """Orders, discount, net, profit and mean margin per promotion; no promotion is one row."""
    joined = fact.join(
        dim_promotion.select("PromotionKey", "PromotionName", "Channel", "DiscountTier"), "PromotionKey", "left"
    )
    grouped = joined.groupBy("PromotionName", "Channel", "DiscountTier").agg(
        F.count_distinct("OrderID").alias("Orders"),
        _sum_amount("DiscountAmount", "TotalDiscountGiven"),
        _sum_amount("NetSalesAmount", "NetRevenue"),
        _sum_amount("GrossProfit", "GrossProfit"),
        _mean_margin().alias("AvgMarginPct"),
    )
    return grouped.select(
        F.coalesce("PromotionName", F.lit("No Promotion")).alias("Promotion"),
        F.coalesce("Channel", F.lit("N/A")).alias("Channel"),
        F.coalesce("DiscountTier", F.lit("N/A")).alias("DiscountTier"),
        "Orders", "TotalDiscountGiven", "NetRevenue", "GrossProfit", "AvgMarginPct",
    )


def quarterly_star(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Net, profit and units per year, quarter, category, department and store state."""
    joined = (
        fact.join(dims["dim_date"].select("DateKey", "Year", "QuarterName"), "DateKey")
        .join(dims["dim_product"].select("ProductKey", "CategoryName", "Department"), "ProductKey")
        .join(dims["dim_store"].select("StoreKey", "StateProvince"), "StoreKey")
        .join(dims["dim_customer"].select("CustomerKey"), "CustomerKey")
        .join(dims["dim_promotion"].select("PromotionKey"), "PromotionKey", "left")
    )
    return joined.groupBy("Year", "QuarterName", "CategoryName", "Department", "StateProvince").agg(
        _sum_amount("NetSalesAmount", "NetRevenue"),
        _sum_amount("GrossProfit", "GrossProfit"),
        F.sum("QuantitySold").cast("bigint").alias("UnitsSold"),
    )


def net_quantiles(fact: DataFrame, dim_product: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line net per category.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches after a map-side partial aggregate.  It answers with the element
    of rank ``ceil(q * n)``, give or take ``n / accuracy`` ranks.
    """
    joined = fact.join(dim_product.select("ProductKey", "CategoryName"), "ProductKey")
    q = F.percentile_approx("NetSalesAmount", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("CategoryName").agg(q.alias("_q")).select(
        "CategoryName",
        F.col("_q")[0].cast(AMOUNT).alias("P50"),
        F.col("_q")[1].cast(AMOUNT).alias("P90"),
        F.col("_q")[2].cast(AMOUNT).alias("P99"),
    )


# --- queries over a folder of source tables -------------------------------------------

_STAR_SOURCES = ["order_line", "order_header", "product", "product_category", "product_supplier",
                 "shopper", "city", "retail_store", "promotion"]


def _star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return star.star_schema(read_sources(spark, tables_dir, *_STAR_SOURCES))


def _fact_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_sources(spark, tables_dir, "order_line", "order_header", "product")
    return star.fact_sales(s["order_line"], s["order_header"], s["product"])


def rpt_category_state_3nf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and profit per category and store state from the normalized tables."""
    s = read_sources(spark, tables_dir, "order_line", "order_header", "product", "product_category",
                     "retail_store", "city")
    return category_state_3nf(s["order_line"], s["order_header"], s["product"], s["product_category"],
                              s["retail_store"], s["city"])


def rpt_category_state_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and profit per category and store state from the star."""
    s = read_sources(spark, tables_dir, *_STAR_SOURCES)
    fact = star.fact_lines(s["order_line"], s["order_header"], s["product"])
    return category_state_star(
        fact,
        star.dim_date(s["order_header"]),
        star.dim_product(s["product"], s["product_category"], s["product_supplier"]),
        star.dim_store(s["retail_store"], s["city"]),
    )


def reconcile_3nf_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows on which the normalized and star answers disagree (empty when the star is right)."""
    return reconcile(rpt_category_state_3nf(spark, tables_dir), rpt_category_state_star(spark, tables_dir))


def rpt_monthly_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units, gross, net, profit and margin per calendar year and month."""
    s = read_sources(spark, tables_dir, "order_line", "order_header", "product")
    fact = star.fact_lines(s["order_line"], s["order_header"], s["product"])
    return monthly_profit(fact, star.dim_date(s["order_header"]))


def rpt_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-selling products by net revenue."""
    s = read_sources(spark, tables_dir, "order_line", "order_header", "product", "product_category",
                     "product_supplier")
    fact = star.fact_lines(s["order_line"], s["order_header"], s["product"])
    return top_products(fact, star.dim_product(s["product"], s["product_category"], s["product_supplier"]))


def rpt_store_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, net revenue and revenue per square foot per store location, type and size."""
    s = read_sources(spark, tables_dir, "order_line", "order_header", "product", "retail_store", "city")
    fact = star.fact_lines(s["order_line"], s["order_header"], s["product"])
    return store_productivity(fact, star.dim_store(s["retail_store"], s["city"]))


def rpt_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, orders and revenue per loyalty tier and age group."""
    s = read_sources(spark, tables_dir, "order_line", "order_header", "product", "shopper", "city")
    fact = star.fact_lines(s["order_line"], s["order_header"], s["product"])
    return loyalty(fact, star.dim_customer(s["shopper"], s["city"]))


def rpt_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, discount, net, profit and margin per promotion, no promotion as one row."""
    s = read_sources(spark, tables_dir, "order_line", "order_header", "product", "promotion")
    fact = star.fact_lines(s["order_line"], s["order_header"], s["product"])
    return promotions(fact, star.dim_promotion(s["promotion"]))


def rpt_quarterly_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net, profit and units per year, quarter, category, department and store state."""
    s = read_sources(spark, tables_dir, *_STAR_SOURCES)
    fact = star.fact_lines(s["order_line"], s["order_header"], s["product"])
    return quarterly_star(fact, star.dimensions(s))


def approx_net_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line net per category."""
    s = read_sources(spark, tables_dir, "order_line", "order_header", "product", "product_category",
                     "product_supplier")
    fact = star.fact_lines(s["order_line"], s["order_header"], s["product"])
    return net_quantiles(fact, star.dim_product(s["product"], s["product_category"], s["product_supplier"]))


def approx_daily_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order date (HyperLogLog++ sketch per date)."""
    headers = read_source(spark, tables_dir, "order_header")
    return headers.groupBy("OrderDate").agg(
        F.approx_count_distinct("CustomerID", rsd).cast("bigint").alias("Customers")
    )


STAR_TABLES = ["dim_date", "dim_product", "dim_customer", "dim_store", "dim_promotion", "fact_sales"]


def build_star(sources: dict[str, DataFrame], wh: Warehouse) -> dict[str, DataFrame]:
    """Replace the star's six tables in ``wh``: earlier tables are dropped, never appended to."""
    wh.drop(*STAR_TABLES)
    return {name: wh.overwrite(df, name) for name, df in star.star_schema(sources).items()}


def job_star_build(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the five dimensions and the fact in a warehouse; returns the stored fact."""
    wh = warehouse or Warehouse.fresh(spark, "star")
    return build_star(read_sources(spark, tables_dir, *_STAR_SOURCES), wh)["fact_sales"]


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-line sales fact keyed 1..n in order-line order."""
    return _fact_only(spark, tables_dir)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar dimension over every order date."""
    return star.dim_date(read_source(spark, tables_dir, "order_header"))


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension with category, supplier, list price and margin."""
    s = read_sources(spark, tables_dir, "product", "product_category", "product_supplier")
    return star.dim_product(s["product"], s["product_category"], s["product_supplier"])


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension with city, full name and age group."""
    s = read_sources(spark, tables_dir, "shopper", "city")
    return star.dim_customer(s["shopper"], s["city"])


def dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store dimension with city and size category."""
    s = read_sources(spark, tables_dir, "retail_store", "city")
    return star.dim_store(s["retail_store"], s["city"])


def dim_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The promotion dimension with duration and discount tier."""
    return star.dim_promotion(read_source(spark, tables_dir, "promotion"))


# --- DuckDB statements of the same answers --------------------------------------------

_GROSS = "CAST(l.Quantity AS DECIMAL(10,0)) * l.UnitPrice"
_NET = f"{_GROSS} * (1 - l.Discount * 0.01)"
_COST = "CAST(l.Quantity AS DECIMAL(10,0)) * p.UnitCost"

FACT_LINES_SQL = f"""
SELECT CAST(year(h.OrderDate) * 10000 + month(h.OrderDate) * 100 + day(h.OrderDate) AS INTEGER) AS DateKey,
       l.ProductID AS ProductKey, h.CustomerID AS CustomerKey, h.StoreID AS StoreKey,
       h.PromotionID AS PromotionKey, l.OrderID, l.OrderLineID, l.Quantity AS QuantitySold,
       l.UnitPrice, l.Discount AS DiscountPct,
       CAST(round({_GROSS} * l.Discount * 0.01, 2) AS DECIMAL(18,2)) AS DiscountAmount,
       CAST(round({_GROSS}, 2) AS DECIMAL(18,2)) AS GrossSalesAmount,
       CAST(round({_NET}, 2) AS DECIMAL(18,2)) AS NetSalesAmount,
       CAST(round({_COST}, 2) AS DECIMAL(18,2)) AS CostAmount,
       CAST(round({_NET} - {_COST}, 2) AS DECIMAL(18,2)) AS GrossProfit,
       {exact_ratio_sql(f"{_NET} - {_COST}", _NET, 2, 100, to="DECIMAL(9,2)")} AS GrossProfitPct
FROM order_line l JOIN order_header h ON l.OrderID = h.OrderID JOIN product p ON l.ProductID = p.ProductID
"""

FACT_SALES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY OrderLineID) AS BIGINT) AS SalesKey, * FROM ({FACT_LINES_SQL}) f
"""

DIM_DATE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS FullDate
  FROM (SELECT min(OrderDate) lo, max(OrderDate) hi FROM order_header) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
)
SELECT CAST(year(FullDate) * 10000 + month(FullDate) * 100 + day(FullDate) AS INTEGER) AS DateKey,
       FullDate, dayname(FullDate) AS DayOfWeek, CAST(day(FullDate) AS INTEGER) AS DayNumber,
       CAST((dayofyear(FullDate) + dayofweek(make_date(year(FullDate), 1, 1)) - 1) // 7 + 1 AS INTEGER) AS WeekNumber,
       CAST(month(FullDate) AS INTEGER) AS MonthNumber, monthname(FullDate) AS MonthName,
       CAST(quarter(FullDate) AS INTEGER) AS Quarter, 'Q' || quarter(FullDate) AS QuarterName,
       CAST(year(FullDate) AS INTEGER) AS Year, dayofweek(FullDate) IN (0, 6) AS IsWeekend,
       CAST(year(FullDate) AS INTEGER) AS FiscalYear, CAST(quarter(FullDate) AS INTEGER) AS FiscalQuarter
FROM days
"""

DIM_PRODUCT_SQL = f"""
SELECT p.ProductID AS ProductKey, p.ProductID, p.ProductName, p.Brand, c.CategoryName, c.Department,
       s.SupplierName, s.Country AS SupplierCountry, p.UnitCost, p.UnitPrice AS ListPrice,
       {exact_ratio_sql("p.UnitPrice - p.UnitCost", "p.UnitPrice", 2, 100, to="DECIMAL(9,2)")} AS GrossMarginPct
FROM product p JOIN product_category c ON p.CategoryID = c.CategoryID
JOIN product_supplier s ON p.SupplierID = s.SupplierID
"""

DIM_CUSTOMER_SQL = """
SELECT s.CustomerID AS CustomerKey, s.CustomerID, concat_ws(' ', s.FirstName, s.LastName) AS FullName,
       s.Email, s.Gender, s.BirthYear,
       CASE WHEN 2024 - s.BirthYear < 25 THEN '18-24' WHEN 2024 - s.BirthYear < 35 THEN '25-34'
            WHEN 2024 - s.BirthYear < 45 THEN '35-44' WHEN 2024 - s.BirthYear < 55 THEN '45-54'
            ELSE '55+' END AS AgeGroup,
       s.LoyaltyTier, c.CityName AS City, c.StateProvince, c.Country
FROM shopper s JOIN city c ON s.CityID = c.CityID
"""

DIM_STORE_SQL = """
SELECT s.StoreID AS StoreKey, s.StoreID, s.StoreName, s.StoreType, c.CityName AS City, c.StateProvince,
       c.Country, s.OpenDate, s.SquareFootage,
       CASE WHEN s.SquareFootage < 5000 THEN 'Small' WHEN s.SquareFootage < 10000 THEN 'Medium'
            ELSE 'Large' END AS SizeCategory
FROM retail_store s JOIN city c ON s.CityID = c.CityID
"""

DIM_PROMOTION_SQL = """
SELECT PromotionID AS PromotionKey, PromotionID, PromotionName, DiscountPct,
       CASE WHEN DiscountPct >= 30 THEN 'High' WHEN DiscountPct >= 15 THEN 'Medium' ELSE 'Low' END AS DiscountTier,
       Channel, StartDate, EndDate, CAST(datediff('day', StartDate, EndDate) + 1 AS INTEGER) AS DurationDays
FROM promotion
"""

CATEGORY_STATE_3NF_SQL = f"""
SELECT CAST(year(h.OrderDate) AS INTEGER) AS SalesYear, CAST(month(h.OrderDate) AS INTEGER) AS SalesMonth,
       c.CategoryName, ci.StateProvince,
       CAST(count(DISTINCT l.OrderID) AS BIGINT) AS TotalOrders,
       CAST(sum(l.Quantity) AS BIGINT) AS UnitsSold,
       CAST(sum(round({_GROSS}, 2)) AS DECIMAL(18,2)) AS GrossRevenue,
       CAST(sum(round({_NET}, 2)) AS DECIMAL(18,2)) AS NetRevenue,
       CAST(sum(round({_NET} - {_COST}, 2)) AS DECIMAL(18,2)) AS GrossProfit
FROM order_line l JOIN order_header h ON l.OrderID = h.OrderID
JOIN product p ON l.ProductID = p.ProductID
JOIN product_category c ON p.CategoryID = c.CategoryID
JOIN retail_store s ON h.StoreID = s.StoreID
JOIN city ci ON s.CityID = ci.CityID
GROUP BY ALL
"""

CATEGORY_STATE_STAR_SQL = f"""
SELECT CAST(d.Year AS INTEGER) AS SalesYear, CAST(d.MonthNumber AS INTEGER) AS SalesMonth,
       p.CategoryName, s.StateProvince,
       CAST(count(DISTINCT f.OrderID) AS BIGINT) AS TotalOrders,
       CAST(sum(f.QuantitySold) AS BIGINT) AS UnitsSold,
       CAST(sum(f.GrossSalesAmount) AS DECIMAL(18,2)) AS GrossRevenue,
       CAST(sum(f.NetSalesAmount) AS DECIMAL(18,2)) AS NetRevenue,
       CAST(sum(f.GrossProfit) AS DECIMAL(18,2)) AS GrossProfit
FROM ({FACT_LINES_SQL}) f JOIN ({DIM_DATE_SQL}) d ON f.DateKey = d.DateKey
JOIN ({DIM_PRODUCT_SQL}) p ON f.ProductKey = p.ProductKey
JOIN ({DIM_STORE_SQL}) s ON f.StoreKey = s.StoreKey
GROUP BY ALL
"""

RECONCILE_3NF_STAR_SQL = f"""
WITH a AS ({CATEGORY_STATE_3NF_SQL}), b AS ({CATEGORY_STATE_STAR_SQL})
SELECT '3nf' AS Side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'star' AS Side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""

MONTHLY_PROFIT_SQL = f"""
SELECT Year, MonthName, MonthNumber, TotalOrders, UnitsSold, GrossRevenue, NetRevenue, GrossProfit,
       {exact_ratio_sql("GrossProfit", "NetRevenue", 1, 100, to="DECIMAL(9,1)")} AS ProfitMarginPct
FROM (
  SELECT d.Year, d.MonthName, d.MonthNumber,
         CAST(count(DISTINCT f.OrderID) AS BIGINT) AS TotalOrders,
         CAST(sum(f.QuantitySold) AS BIGINT) AS UnitsSold,
         CAST(sum(f.GrossSalesAmount) AS DECIMAL(18,2)) AS GrossRevenue,
         CAST(sum(f.NetSalesAmount) AS DECIMAL(18,2)) AS NetRevenue,
         CAST(sum(f.GrossProfit) AS DECIMAL(18,2)) AS GrossProfit
  FROM ({FACT_LINES_SQL}) f JOIN ({DIM_DATE_SQL}) d ON f.DateKey = d.DateKey
  GROUP BY ALL
)
"""

_MEAN_MARGIN_SQL = exact_ratio_sql("sum(f.GrossProfitPct)", "count(f.GrossProfitPct)", 1, to="DECIMAL(9,1)")

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY NetRevenue DESC, ProductName, CategoryName, Brand) AS INTEGER) AS Rank, *
FROM (
  SELECT p.ProductName, p.CategoryName, p.Brand,
         CAST(sum(f.QuantitySold) AS BIGINT) AS UnitsSold,
         CAST(sum(f.NetSalesAmount) AS DECIMAL(18,2)) AS NetRevenue,
         CAST(sum(f.GrossProfit) AS DECIMAL(18,2)) AS GrossProfit,
         {_MEAN_MARGIN_SQL} AS AvgMarginPct
  FROM ({FACT_LINES_SQL}) f JOIN ({DIM_PRODUCT_SQL}) p ON f.ProductKey = p.ProductKey
  GROUP BY ALL
)
ORDER BY NetRevenue DESC, ProductName, CategoryName, Brand
LIMIT 5
"""

STORE_PRODUCTIVITY_SQL = f"""
SELECT City, StateProvince, StoreType, SizeCategory, Orders, NetRevenue,
       {exact_ratio_sql("NetRevenue", "SquareFootage", 2, to="DECIMAL(18,2)")} AS RevenuePerSqFt
FROM (
  SELECT s.City, s.StateProvince, s.StoreType, s.SizeCategory, s.SquareFootage,
         CAST(count(DISTINCT f.OrderID) AS BIGINT) AS Orders,
         CAST(sum(f.NetSalesAmount) AS DECIMAL(18,2)) AS NetRevenue
  FROM ({FACT_LINES_SQL}) f JOIN ({DIM_STORE_SQL}) s ON f.StoreKey = s.StoreKey
  GROUP BY ALL
)
"""

LOYALTY_SQL = f"""
SELECT LoyaltyTier, AgeGroup, UniqueCustomers, TotalOrders, TotalRevenue,
       {exact_ratio_sql("TotalRevenue", "UniqueCustomers", 2, to="DECIMAL(18,2)")} AS RevenuePerCustomer
FROM (
  SELECT c.LoyaltyTier, c.AgeGroup,
         CAST(count(DISTINCT f.CustomerKey) AS BIGINT) AS UniqueCustomers,
         CAST(count(DISTINCT f.OrderID) AS BIGINT) AS TotalOrders,
         CAST(sum(f.NetSalesAmount) AS DECIMAL(18,2)) AS TotalRevenue
  FROM ({FACT_LINES_SQL}) f JOIN ({DIM_CUSTOMER_SQL}) c ON f.CustomerKey = c.CustomerKey
  GROUP BY ALL
)
"""

PROMOTIONS_SQL = f"""
SELECT coalesce(p.PromotionName, 'No Promotion') AS Promotion, coalesce(p.Channel, 'N/A') AS Channel,
       coalesce(p.DiscountTier, 'N/A') AS DiscountTier,
       CAST(count(DISTINCT f.OrderID) AS BIGINT) AS Orders,
       CAST(sum(f.DiscountAmount) AS DECIMAL(18,2)) AS TotalDiscountGiven,
       CAST(sum(f.NetSalesAmount) AS DECIMAL(18,2)) AS NetRevenue,
       CAST(sum(f.GrossProfit) AS DECIMAL(18,2)) AS GrossProfit,
       {_MEAN_MARGIN_SQL} AS AvgMarginPct
FROM ({FACT_LINES_SQL}) f LEFT JOIN ({DIM_PROMOTION_SQL}) p ON f.PromotionKey = p.PromotionKey
GROUP BY p.PromotionName, p.Channel, p.DiscountTier
"""

QUARTERLY_STAR_SQL = f"""
SELECT d.Year, d.QuarterName, p.CategoryName, p.Department, s.StateProvince,
       CAST(sum(f.NetSalesAmount) AS DECIMAL(18,2)) AS NetRevenue,
       CAST(sum(f.GrossProfit) AS DECIMAL(18,2)) AS GrossProfit,
       CAST(sum(f.QuantitySold) AS BIGINT) AS UnitsSold
FROM ({FACT_LINES_SQL}) f JOIN ({DIM_DATE_SQL}) d ON f.DateKey = d.DateKey
JOIN ({DIM_PRODUCT_SQL}) p ON f.ProductKey = p.ProductKey
JOIN ({DIM_STORE_SQL}) s ON f.StoreKey = s.StoreKey
JOIN ({DIM_CUSTOMER_SQL}) c ON f.CustomerKey = c.CustomerKey
LEFT JOIN ({DIM_PROMOTION_SQL}) pr ON f.PromotionKey = pr.PromotionKey
GROUP BY ALL
"""
