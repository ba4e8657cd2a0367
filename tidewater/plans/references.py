"""Unmatched references between the source tables, which explain rows that joins drop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_source

#: Child table, its column, the parent table and the parent's column.
REFERENCES = [
    ("order_line", "OrderID", "order_header", "OrderID"),
    ("order_line", "ProductID", "product", "ProductID"),
    ("order_header", "CustomerID", "shopper", "CustomerID"),
    ("order_header", "StoreID", "retail_store", "StoreID"),
    ("order_header", "PromotionID", "promotion", "PromotionID"),
    ("product", "CategoryID", "product_category", "CategoryID"),
    ("product", "SupplierID", "product_supplier", "SupplierID"),
    ("shopper", "CityID", "city", "CityID"),
    ("retail_store", "CityID", "city", "CityID"),
    ("retail_stage", "CustomerID", "shopper", "CustomerID"),
    ("retail_stage", "ProductID", "product", "ProductID"),
    ("retail_stage", "StoreID", "retail_store", "StoreID"),
    ("trip", "PickupGeographyID", "city", "CityID"),
]


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: all child rows, those whose value the parent lacks, and the distinct such values.

    The child is counted per value before it meets the parent, so a value that
    fills much of the table costs one row.
    """
    values = child.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    known = parent.select(F.col(parent_column).alias("value")).distinct().withColumn("known", F.lit(True))
    missing = F.col("known").isNull() & F.col("value").isNotNull()
    return values.join(known, "value", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("ChildRows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("OrphanRows"),
        F.count_if(missing).alias("OrphanKeys"),
    )


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched rows and keys for every reference between the source tables."""
    found = [
        orphans(read_source(spark, tables_dir, child), column, read_source(spark, tables_dir, parent), parent_column).select(
            F.lit(child).alias("ChildTable"), F.lit(column).alias("ChildColumn"), F.lit(parent).alias("ParentTable"), "*"
        )
        for child, column, parent, parent_column in REFERENCES
    ]
    return reduce(DataFrame.unionByName, found)


ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS ChildTable, '{column}' AS ChildColumn, '{parent}' AS ParentTable, count(*) AS ChildRows, "
    f"count({column}) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS OrphanRows, "
    f"count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS OrphanKeys "
    f"FROM {child}"
    for child, column, parent, key in REFERENCES
)
