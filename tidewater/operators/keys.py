"""Dense surrogate keys without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
:func:`numbered_by` is for wide rows ordered by a whole number first: it counts the
rows per range of that number from the one column, and the rows themselves are
numbered where they are written, range by range.

:func:`dense_keys` takes any order.  Rows are range-partitioned and sorted on the key order, each range is
counted, and the running offsets (one small row per range, a size bounded by
the partition count) are broadcast back.  A key is then its range's offset
plus its position inside the range.  The sorted and tagged rows are
checkpointed to the shared folder first, so the counts and the numbering come
from the same materialised layout even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.warehouse import shared_folder

# monotonically_increasing_id puts the partition index in the upper 31 bits.
_ROW_BITS = 33


def dense_keys(
    df: DataFrame,
    order: Sequence[str | Column],
    key: str,
    start: int | Column = 0,
) -> DataFrame:
    """Add ``key`` numbering the rows ``start + 1 .. start + n`` in ``order``.

    ``order`` must be a total order (no two rows equal in it) for the result
    to be independent of data layout.  ``start`` may be a literal or a
    scalar column expression such as a broadcast maximum.
    """
    shared_folder(df.sparkSession)
    sorted_rows = df.orderBy(*order)
    tagged = sorted_rows.withColumn("_row_id", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_range", F.shiftright("_row_id", _ROW_BITS)).checkpoint(eager=True)
    counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: a global window here sees only a few hundred rows.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_row_id") - F.shiftleft(F.col("_range"), _ROW_BITS)
    base = start if isinstance(start, Column) else F.lit(start)
    keyed = tagged.join(F.broadcast(offsets), "_range").withColumn(
        key, (base + F.col("_offset") + position + F.lit(1)).cast("bigint")
    )
    return keyed.drop("_row_id", "_range", "_offset")


def numbered_by(df: DataFrame, order: Sequence[str], key: str, ranges: int = 10_000) -> DataFrame:
    """Add ``key`` numbering the rows ``1 .. n`` in ``order``, whose first column is a whole number.

    ``order`` must be a total order.  The first column is split into up to ``ranges``
    equal ranges, which are counted first; that reads no other column.  The result
    depends on neither partitions nor files, and no row is stored before its number
    is known.  NULLs come first.
    """
    first = F.col(order[0]).cast("decimal(20,0)")
    low, high = df.agg(F.min(first), F.max(first)).first()
    width = Decimal(1 if low is None else (int(high) - int(low)) // ranges + 1)
    split = F.coalesce(F.floor((first - F.lit(low)) / width), F.lit(-1)).cast("bigint").alias("_range")
    # One row per range, so the global window and the broadcast stay small.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(split).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = df.select("*", split).withColumn("_place", place).join(F.broadcast(offsets), "_range")
    return placed.withColumn(key, (F.col("_offset") + F.col("_place")).cast("bigint")).drop("_range", "_place", "_offset")


def max_key(df: DataFrame, key: str) -> Column:
    """The highest ``key`` in ``df`` as a scalar, 0 for an empty table."""
    value = df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).first()[0]
    return F.lit(value).cast("bigint")


def continue_keys(
    new_rows: DataFrame,
    existing: DataFrame,
    business_key: Sequence[str],
    key: str,
    order: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Number the business keys of ``new_rows`` not yet in ``existing``.

    New keys follow the current highest ``key`` of ``existing`` in ``order``
    (the business key by default); keys already assigned are not renumbered.
    Returns only the newly keyed rows.
    """
    fresh = new_rows.join(existing.select(*business_key), list(business_key), "left_anti")
    return dense_keys(fresh, order or list(business_key), key, start=max_key(existing, key))
