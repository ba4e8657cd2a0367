"""Profiling: row counts, value distributions and NULL counts, each in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``TableName`` and ``RowCount`` (repeats and NULL rows counted).

    The per-table counts run as one job: a union of global aggregates, each
    of which Spark can answer from parquet metadata and partial counts.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("RowCount")).select(F.lit(name).alias("TableName"), "RowCount")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_distribution(df: DataFrame, column: str, count: str = "RowCount", condition: Column | None = None) -> DataFrame:
    """Rows per distinct value of ``column`` (NULL is a value), optionally filtered first."""
    src = df.where(condition) if condition is not None else df
    return src.groupBy(column).agg(F.count(F.lit(1)).alias(count))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None, prefix: str = "Null",
                total: str = "TotalRows") -> DataFrame:
    """One row: the total row count and, per column, the rows where it is NULL."""
    cols = list(columns) if columns is not None else df.columns
    return df.agg(
        F.count(F.lit(1)).alias(total),
        *[F.count_if(F.col(c).isNull()).alias(f"{prefix}{c}") for c in cols],
    )


def group_counts(df: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Rows per combination of ``keys`` that occurs (NULLs form their own groups)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))
