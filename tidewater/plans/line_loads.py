"""Loading order lines from JSON Lines landing records into a declared table.

A landing record may leave a property out.  The declared table gives the
discount a DEFAULT of 0, and the load keeps the difference between "left
out" (the default applies) and "sent as null" (NULL is stored): it reads the
raw lines, parses each with the declared schema and also lists which
properties the record actually carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.typed import DeclaredColumn, create_declared, insert_with_defaults
from tidewater.sources.warehouse import Warehouse

ORDER_LINE_COLUMNS = [
    DeclaredColumn("OrderLineID", "bigint"),
    DeclaredColumn("OrderID", "bigint"),
    DeclaredColumn("ProductID", "int"),
    DeclaredColumn("Quantity", "int"),
    DeclaredColumn("UnitPrice", "decimal(10,2)"),
    DeclaredColumn("Discount", "decimal(5,2)", nullable=True, default="0"),
]


def parse_landing_lines(spark: SparkSession, path: str, columns: list[DeclaredColumn]) -> DataFrame:
    """Parsed records plus ``_present_<c>`` flags for every column the record carries."""
    schema = T.StructType([T.StructField(c.name, T._parse_datatype_string(c.spark_type())) for c in columns])
    lines = spark.read.text(path)
    keys = F.json_object_keys("value")
    parsed = lines.select(F.from_json("value", schema).alias("r"), keys.alias("_keys"))
    return parsed.select(
        "r.*", *[F.array_contains("_keys", c.name).alias(f"_present_{c.name}") for c in columns]
    )


def load_with_defaults(spark: SparkSession, path: str, wh: Warehouse, table: str = "order_line",
                       columns: list[DeclaredColumn] = ORDER_LINE_COLUMNS) -> DataFrame:
    """Append landed records to the declared table; omitted defaulted properties get their DEFAULT."""
    create_declared(wh, table, columns)
    records = parse_landing_lines(spark, path, columns)
    defaulted = [c.name for c in columns if c.default is not None]
    insert_with_defaults(
        wh, table, records, [c.name for c in columns],
        {c: F.col(f"_present_{c}") for c in defaulted},
    )
    return wh.table(table)
