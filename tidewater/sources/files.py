"""Landing files: CSV, JSON Lines and JSON array, written and read with Spark.

Landing writes are distributed (one or more files per task).  A JSON array
file, by its format, is one document per batch: each batch's rows go to a
single task and a single file, and the reader must open that file whole
(``multiLine``), so it is not splittable.  Prefer JSON Lines for large feeds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text columns keep leading and trailing spaces and empty strings round-trip as NULL.
# A text may hold line breaks, so each file is read by one task; the row limit keeps files small.
_CSV_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1000000",
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """CSV landing files with a header row."""
    writer = df.write.mode("errorifexists").options(**_CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header; a declared schema, or every column as text when none is given.

    Reading text keeps the landed values exactly as written, so typing is a
    separate, explicit step; ``inferSchema`` would cost a full extra pass.
    """
    reader = spark.read.option("header", "true").option("multiLine", "true").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false"
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    header = reader.csv(path).columns
    text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    return reader.schema(text).csv(path)


def write_json_lines(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """One JSON object per line, with every column as a property, also where it is NULL.

    The files are compressed: property names repeat in every line.  A compressed file
    is read by one task, so the row limit keeps files small.
    """
    writer = df.write.mode("errorifexists").option("dateFormat", "yyyy-MM-dd").option("ignoreNullFields", "false")
    writer = writer.option("compression", "gzip").option("maxRecordsPerFile", "1000000")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines with a declared schema (or inferred types when none is given)."""
    reader = spark.read.option("dateFormat", "yyyy-MM-dd")
    return (reader.schema(schema) if schema is not None else reader).json(path)


def write_json_arrays(df: DataFrame, path: str, batch_column: str, order: Sequence[str]) -> None:
    """One JSON array file per value of ``batch_column`` under ``<path>/<batch_column>=<v>/``.

    Each object holds every column of ``df`` except ``batch_column``, which
    only names the folders.  The files are compressed.
    The array brackets and commas are added per row from its position in the
    batch, so no batch is ever gathered into one in-memory value.
    """
    w = Window.partitionBy(batch_column).orderBy(*order)
    n = F.count(F.lit(1)).over(Window.partitionBy(batch_column))
    pos = F.row_number().over(w)
    props = [F.col(c) for c in df.columns if c != batch_column]
    obj = F.to_json(F.struct(*props), {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"})
    line = F.concat(
        F.when(pos == 1, F.lit("[")).otherwise(F.lit("")),
        obj,
        F.when(pos == n, F.lit("]")).otherwise(F.lit(",")),
    )
    lines = df.select(F.col(batch_column), pos.alias("_pos"), line.alias("value"))
    (
        lines.repartition(batch_column)
        .sortWithinPartitions(batch_column, "_pos")
        .drop("_pos")
        .write.mode("errorifexists")
        .partitionBy(batch_column)
        .option("compression", "gzip")
        .text(path)
    )


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON array files, one row per array element, with a declared schema."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def copy_mapped(df: DataFrame, mapping: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Map source properties to typed columns: ``{target: (source property, type)}``."""
    return df.select(*[F.col(src).cast(t).alias(dst) for dst, (src, t) in mapping.items()])
