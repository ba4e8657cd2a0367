"""Loading into declared tables: types, text lengths, NOT NULL and column defaults.

Parquet tables accept ``NOT NULL`` and ``VARCHAR(n)`` in their DDL but a
DataFrame write does not hold rows to them, so the load checks each row
first, reports the rows it rejects and appends only the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DeclaredColumn:
    """One column of a declared table."""

    name: str
    sql_type: str
    nullable: bool = False
    max_length: int | None = None
    default: str | None = None

    def ddl(self) -> str:
        t = f"VARCHAR({self.max_length})" if self.max_length else self.sql_type
        null = "" if self.nullable else " NOT NULL"
        default = f" DEFAULT {self.default}" if self.default is not None else ""
        return f"`{self.name}` {t}{null}{default}"

    def spark_type(self) -> str:
        return "string" if self.max_length else self.sql_type


def create_declared(wh: Warehouse, table: str, columns: Sequence[DeclaredColumn]) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the declared types, lengths, nullability and defaults."""
    body = ", ".join(c.ddl() for c in columns)
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(table)} ({body}) USING parquet")


def rejection_reason(
    columns: Sequence[DeclaredColumn],
    parsers: dict[str, Callable[[Column], Column]] | None = None,
) -> Column:
    """The first failing check: ``NULL <col>``, then ``Bad <col>`` for a failed parse,
    then ``Too long <col>``, each in declared column order; NULL when the row is accepted."""
    parsers = parsers or {}
    checks: list[tuple[Column, str]] = []
    checks += [(F.col(c.name).isNull(), f"NULL {c.name}") for c in columns if not c.nullable]
    checks += [(parse(F.col(name)).isNull() & F.col(name).isNotNull(), f"Bad {name}") for name, parse in parsers.items()]
    checks += [(F.char_length(c.name) > c.max_length, f"Too long {c.name}") for c in columns if c.max_length]
    expr = None
    for cond, label in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def load_typed(
    wh: Warehouse,
    table: str,
    df: DataFrame,
    columns: Sequence[DeclaredColumn],
    parsers: dict[str, Callable[[Column], Column]] | None = None,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Append rows that satisfy the declaration; return the rejected rows with a ``Reason``.

    Accepted rows are converted (``parsers`` for text such as dates, casts
    otherwise) and appended by position; nothing is trimmed, truncated or
    padded.  Accepted plus rejected equals the input.
    """
    parsers = parsers or {}
    create_declared(wh, table, columns)
    checked = df.withColumn("_reason", rejection_reason(columns, parsers))
    converted = [
        (parsers[c.name](F.col(c.name)) if c.name in parsers else F.col(c.name).cast(c.spark_type())).alias(c.name)
        for c in columns
    ]
    checked.where(F.col("_reason").isNull()).select(*converted).write.insertInto(wh.name(table))
    keep = list(identity) or [c.name for c in columns]
    return checked.where(F.col("_reason").isNotNull()).select(*keep, F.col("_reason").alias("Reason"))


def insert_with_defaults(
    wh: Warehouse,
    table: str,
    df: DataFrame,
    columns: Sequence[str],
    present: dict[str, Column],
) -> None:
    """Append ``df`` to ``table``, with the table's declared DEFAULT for omitted values.

    ``present[c]`` says per row whether column ``c`` was supplied; an explicit
    NULL stays NULL.  The DEFAULT expressions come from the catalog, so one
    pass over ``df`` serves rows with any set of omitted columns.  Columns of
    the table that are not among ``columns`` get their DEFAULT in every row.
    """

    def value(field: T.StructField) -> Column:
        default = F.expr(field.metadata.get("CURRENT_DEFAULT", "NULL")).cast(field.dataType)
        if field.name not in columns:
            return default
        if field.name not in present:
            return F.col(field.name)
        return F.when(present[field.name], F.col(field.name)).otherwise(default)

    fields = wh.table(table).schema.fields
    df.select(*[value(field).alias(field.name) for field in fields]).write.insertInto(wh.name(table))
