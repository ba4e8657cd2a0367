"""Reading the warehouse's source tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The retail warehouse's twelve source tables.
SOURCE_TABLES = [
    "retail_stage", "customer_snapshot", "trip", "shopper", "order_header", "order_line",
    "product", "product_category", "product_supplier", "city", "retail_store", "promotion",
]


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One source table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    """Several source tables by name."""
    return {n: read_source(spark, tables_dir, n) for n in names}
