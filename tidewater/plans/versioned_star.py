"""The sales fact keyed by the customer version that was valid when the sale happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.keys import dense_keys, max_key
from tidewater.plans import customers, star
from tidewater.plans.star_reports import FACT_SALES_SQL
from tidewater.sources.tables import read_sources
from tidewater.sources.warehouse import Warehouse

UNKNOWN = "Unknown"


def placeholder_versions(versions: DataFrame, sold_orders: DataFrame) -> DataFrame:
    """One version for each customer who bought before their first version starts, or has none.

    It runs from the customer's first order to the day before the first known
    version, with unknown attributes.  Keys follow the highest existing one, in
    customer order.
    """
    buyers = sold_orders.groupBy("CustomerID").agg(F.min("OrderDate").alias("EffectiveStartDate"))
    known = versions.groupBy("BusinessCustomerID").agg(F.min("EffectiveStartDate").alias("known"))
    early = buyers.join(known, F.col("CustomerID") == F.col("BusinessCustomerID"), "left").where(
        "known IS NULL OR EffectiveStartDate < known"
    )
    rows = early.select(
        F.col("CustomerID").alias("BusinessCustomerID"),
        *[F.lit(UNKNOWN).alias(c) for c in ("FullName", "Email", "City", "LoyaltyTier")],
        "EffectiveStartDate",
        F.date_sub("known", 1).alias("EffectiveEndDate"),
        F.col("known").isNull().cast("int").alias("IsCurrent"),
    )
    return dense_keys(rows, ["BusinessCustomerID"], "CustomerKey", start=max_key(versions, "CustomerKey"))


def store_versioned_star(versions: DataFrame, sources: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Store the completed customer versions and the fact that refers to them; returns the fact.

    The version is looked up per order, not per line.
    """
    lines = sources["order_line"].join(sources["product"], "ProductID", "left_semi")
    orders = sources["order_header"]
    added = placeholder_versions(versions, orders.join(lines, "OrderID", "left_semi"))
    complete = warehouse.overwrite(versions.unionByName(added), "dim_customer_version")
    found = customers.as_of_lookup(orders, complete).select("OrderID", F.col("CustomerKey").alias("CustomerID"))
    dated = orders.drop("CustomerID").join(found, "OrderID")
    return warehouse.overwrite(star.fact_sales(sources["order_line"], dated, sources["product"]), "fact_sales")


def versioned_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact against the type 2 customer dimension, no sale without a customer version."""
    dims = customers.build(spark, tables_dir, ["scd_type2"])
    return store_versioned_star(
        dims.table("scd_type2"), read_sources(spark, tables_dir, "order_line", "order_header", "product"), dims.wh
    )


# --- DuckDB statement of the same answer ----------------------------------------------

VERSIONED_SALES_SQL = f"""
WITH v AS ({customers.TYPE2_SQL}),
f AS (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM ({FACT_SALES_SQL})),
b AS (SELECT CustomerKey AS c, min(d) AS first FROM f GROUP BY ALL),
k AS (SELECT BusinessCustomerID AS c, min(EffectiveStartDate) AS known FROM v GROUP BY ALL),
every AS (
  SELECT CustomerKey AS id, BusinessCustomerID AS c, EffectiveStartDate AS a, EffectiveEndDate AS z FROM v
  UNION ALL
  SELECT (SELECT coalesce(max(CustomerKey), 0) FROM v) + row_number() OVER (ORDER BY b.c), b.c, first, known - 1
  FROM b LEFT JOIN k ON b.c = k.c WHERE known IS NULL OR first < known
)
SELECT f.* EXCLUDE (d) REPLACE (id AS CustomerKey)
FROM f LEFT JOIN every ON f.CustomerKey = every.c AND d >= a AND (z IS NULL OR d <= z)
"""
