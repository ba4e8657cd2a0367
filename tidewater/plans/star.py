"""Star schema built from the normalized order system.

Five dimensions (date, product, customer, store, promotion) and an
order-line sales fact.  Dimension keys equal business keys, so the fact
needs no lookup joins to find them; the only joins are line to order (both
large, shuffled on OrderID) and line to product (a fixed-size reference table
that Spark broadcasts when its measured size is under the broadcast limit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import calendar
from tidewater.functions.bands import at_least_bands, below_bands
from tidewater.functions.money import (
    PERCENT,
    exact_ratio,
    gross_exact,
    net_exact,
    discount_exact,
    round_half_up,
)
from tidewater.operators.keys import numbered_by

# The reference year for customer age groups.
AGE_REFERENCE_YEAR = 2024
# Age groups: (age below, label); older or unknown ages fall in the last group.
AGE_GROUPS = [(25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54")]
AGE_GROUP_DEFAULT = "55+"
# Store sizes by square footage: (below, label), otherwise Large.
STORE_SIZES = [(5000, "Small"), (10000, "Medium")]
STORE_SIZE_DEFAULT = "Large"
# Promotion discount tiers: (at least, label), otherwise Low.
DISCOUNT_TIERS = [(30, "High"), (15, "Medium")]
DISCOUNT_TIER_DEFAULT = "Low"
# Order lines that one task joins and groups, some hundred megabytes in memory.
LINES_PER_TASK = 500_000

FACT_COLUMNS = [
    "SalesKey", "DateKey", "ProductKey", "CustomerKey", "StoreKey", "PromotionKey", "OrderID",
    "OrderLineID", "QuantitySold", "UnitPrice", "DiscountPct", "DiscountAmount",
    "GrossSalesAmount", "NetSalesAmount", "CostAmount", "GrossProfit", "GrossProfitPct",
]


def dim_date(order_header: DataFrame, date_column: str = "OrderDate") -> DataFrame:
    """One row per day from the earliest to the latest order date, inclusive.

    The day list is generated from the two bounds, so its size follows the
    date span, not the number of orders.
    """
    bounds = order_header.agg(F.min(date_column).alias("lo"), F.max(date_column).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("FullDate")
    )
    d = F.col("FullDate")
    quarter = F.quarter(d)
    return days.select(
        calendar.date_key(d).alias("DateKey"),
        d.alias("FullDate"),
        calendar.day_name(d).alias("DayOfWeek"),
        F.dayofmonth(d).alias("DayNumber"),
        calendar.sunday_week_number(d).alias("WeekNumber"),
        F.month(d).alias("MonthNumber"),
        calendar.month_name(d).alias("MonthName"),
        quarter.alias("Quarter"),
        F.concat(F.lit("Q"), quarter.cast("string")).alias("QuarterName"),
        F.year(d).alias("Year"),
        calendar.is_weekend(d).alias("IsWeekend"),
        F.year(d).alias("FiscalYear"),
        quarter.alias("FiscalQuarter"),
    )


def dim_product(product: DataFrame, category: DataFrame, supplier: DataFrame) -> DataFrame:
    """Product with its category and supplier flattened in, plus list price and margin."""
    joined = product.join(category, "CategoryID").join(supplier, "SupplierID")
    return joined.select(
        F.col("ProductID").alias("ProductKey"),
        "ProductID",
        "ProductName",
        "Brand",
        "CategoryName",
        "Department",
        "SupplierName",
        F.col("Country").alias("SupplierCountry"),
        "UnitCost",
        F.col("UnitPrice").alias("ListPrice"),
        exact_ratio(
            F.col("UnitPrice") - F.col("UnitCost"), "UnitPrice", places=2, multiplier=100, to=PERCENT
        ).alias("GrossMarginPct"),
    )


def dim_customer(shopper: DataFrame, city: DataFrame, as_of_year: int = AGE_REFERENCE_YEAR) -> DataFrame:
    """Customer with city attributes, a full name and an age group."""
    age = F.lit(as_of_year) - F.col("BirthYear")
    joined = shopper.join(city, "CityID")
    return joined.select(
        F.col("CustomerID").alias("CustomerKey"),
        "CustomerID",
        F.concat_ws(" ", "FirstName", "LastName").alias("FullName"),
        "Email",
        "Gender",
        "BirthYear",
        below_bands(age, AGE_GROUPS, AGE_GROUP_DEFAULT).alias("AgeGroup"),
        "LoyaltyTier",
        F.col("CityName").alias("City"),
        "StateProvince",
        "Country",
    )


def dim_store(store: DataFrame, city: DataFrame) -> DataFrame:
    """Store with city attributes and a size category."""
    joined = store.join(city, "CityID")
    return joined.select(
        F.col("StoreID").alias("StoreKey"),
        "StoreID",
        "StoreName",
        "StoreType",
        F.col("CityName").alias("City"),
        "StateProvince",
        "Country",
        "OpenDate",
        "SquareFootage",
        below_bands("SquareFootage", STORE_SIZES, STORE_SIZE_DEFAULT).alias("SizeCategory"),
    )


def dim_promotion(promotion: DataFrame) -> DataFrame:
    """Promotion with an inclusive duration in days and a discount tier."""
    return promotion.select(
        F.col("PromotionID").alias("PromotionKey"),
        "PromotionID",
        "PromotionName",
        "DiscountPct",
        at_least_bands("DiscountPct", DISCOUNT_TIERS, DISCOUNT_TIER_DEFAULT).alias("DiscountTier"),
        "Channel",
        "StartDate",
        "EndDate",
        (F.datediff("EndDate", "StartDate") + 1).cast("int").alias("DurationDays"),
    )


def with_orders(order_line: DataFrame, header: DataFrame, per_task: int = LINES_PER_TASK) -> DataFrame:
    """Order lines joined to their orders, about ``per_task`` lines in a task at most.

    Lines of an order stay together, so counting distinct orders or pairing an
    order's products needs no further shuffle and works in the same tasks.  Their
    number follows the lines, so a task's memory does not grow with the table.
    """
    spark = order_line.sparkSession
    tasks = -(-order_line.count() // per_task)
    if tasks > spark.sparkContext.defaultParallelism:
        # With fewer tasks than a shuffle of its own has, the join would deal the lines again.
        tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        order_line = order_line.repartition(tasks, "OrderID")
    return order_line.join(header, "OrderID")


def fact_lines(order_line: DataFrame, order_header: DataFrame, product: DataFrame) -> DataFrame:
    """Order lines whose order and product exist, with dimension keys and six measures.

    Every measure is rounded half up to cents from exact inputs on its own;
    the margin percent is an exact ratio, NULL when net is zero.
    """
    header = order_header.select("OrderID", "OrderDate", "CustomerID", "StoreID", "PromotionID")
    cost = product.select("ProductID", "UnitCost")
    lines = with_orders(order_line, header).join(cost, "ProductID")
    q, p, d, c = "Quantity", "UnitPrice", "Discount", "UnitCost"
    net = net_exact(q, p, d)
    cost_exact = F.col(q).cast("decimal(10,0)") * F.col(c)
    return lines.select(
        calendar.date_key("OrderDate").alias("DateKey"),
        F.col("ProductID").alias("ProductKey"),
        F.col("CustomerID").alias("CustomerKey"),
        F.col("StoreID").alias("StoreKey"),
        F.col("PromotionID").alias("PromotionKey"),
        "OrderID",
        "OrderLineID",
        F.col(q).alias("QuantitySold"),
        F.col(p).alias("UnitPrice"),
        F.col(d).alias("DiscountPct"),
        round_half_up(discount_exact(q, p, d)).alias("DiscountAmount"),
        round_half_up(gross_exact(q, p)).alias("GrossSalesAmount"),
        round_half_up(net).alias("NetSalesAmount"),
        round_half_up(cost_exact).alias("CostAmount"),
        round_half_up(net - cost_exact).alias("GrossProfit"),
        exact_ratio(net - cost_exact, net, places=2, multiplier=100, to=PERCENT).alias("GrossProfitPct"),
    )


def fact_sales(order_line: DataFrame, order_header: DataFrame, product: DataFrame) -> DataFrame:
    """The sales fact with ``SalesKey`` numbering lines 1..n in OrderLineID order."""
    lines = fact_lines(order_line, order_header, product)
    return numbered_by(lines, ["OrderLineID"], "SalesKey").select(*FACT_COLUMNS)


def dimensions(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five dimensions from the normalized source tables."""
    return {
        "dim_date": dim_date(sources["order_header"]),
        "dim_product": dim_product(sources["product"], sources["product_category"], sources["product_supplier"]),
        "dim_customer": dim_customer(sources["shopper"], sources["city"]),
        "dim_store": dim_store(sources["retail_store"], sources["city"]),
        "dim_promotion": dim_promotion(sources["promotion"]),
    }


def star_schema(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five dimensions and the fact from the normalized source tables."""
    fact = fact_sales(sources["order_line"], sources["order_header"], sources["product"])
    return dimensions(sources) | {"fact_sales": fact}
