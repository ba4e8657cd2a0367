"""Row-level changes on tables that have no UPDATE, DELETE or MERGE.

Each operator returns the table's next state as a DataFrame; storing it is
the caller's choice (see :meth:`tidewater.sources.warehouse.Warehouse.overwrite`,
which writes a new version and swaps it in).  Merges check that the source
has at most one row per key inside the plan, so a bad batch fails the job
instead of silently multiplying target rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def update_where(target: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``condition`` is true; NULL conditions change nothing."""
    hit = F.coalesce(condition, F.lit(False))
    return target.select(
        *[
            F.when(hit, assignments[c].cast(t)).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c, t in target.dtypes
        ]
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    condition: Column | None = None,
) -> DataFrame:
    """Set columns of target rows from their matching source row (``UPDATE ... FROM``).

    ``assignments`` and ``condition`` may refer to target columns as
    ``F.col("t.<name>")`` and source columns as ``F.col("s.<name>")``; every
    expression sees the old target row.  Rows without a match, or whose
    condition is not true, are unchanged.  The source must hold at most one
    row per key.
    """
    src = require_unique(source, keys).withColumn("_hit", F.lit(True))
    joined = target.alias("t").join(src.alias("s"), [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "left")
    hit = F.coalesce(F.col("s._hit"), F.lit(False))
    if condition is not None:
        hit = hit & F.coalesce(condition, F.lit(False))
    return joined.select(
        *[
            F.when(hit, assignments[c].cast(t)).otherwise(F.col(f"t.{c}")).alias(c)
            if c in assignments
            else F.col(f"t.{c}").alias(c)
            for c, t in target.dtypes
        ]
    )


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; a NULL condition keeps the row."""
    return target.where(~F.coalesce(condition, F.lit(False)))


def delete_all(target: DataFrame) -> DataFrame:
    """An empty table with the same schema."""
    return target.limit(0)


def require_unique(source: DataFrame, keys: Sequence[str], what: str = "merge source") -> DataFrame:
    """Fail the job if two source rows share a key; otherwise pass rows through.

    The check is a windowed count inside the plan, evaluated as part of the
    merge itself rather than by a separate action.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    checked = source.withColumn(
        "_dup",
        F.when(n > 1, F.raise_error(F.lit(f"{what} holds a key more than once: {', '.join(keys)}"))),
    )
    return checked.where(F.col("_dup").isNull()).drop("_dup")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], check_unique: bool = True) -> DataFrame:
    """Replace every column of matching rows, insert new keys, keep all other rows.

    Written as ``target`` minus matched keys, plus the source: an anti join
    and a union, so Spark can broadcast a small source batch instead of
    shuffling the whole target.  A NULL key never matches.
    """
    src = require_unique(source, keys) if check_unique else source
    src = src.select(*target.columns)
    kept = target.join(src.select(*keys), list(keys), "left_anti")
    return kept.unionByName(src)


def merge_partial(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    check_unique: bool = True,
) -> DataFrame:
    """On a key match replace only ``update_columns``; insert whole rows for new keys."""
    src = require_unique(source, keys) if check_unique else source
    src = src.select(*target.columns)
    updates = src.select(
        *keys, F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in update_columns]
    )
    joined = target.join(updates, list(keys), "left")
    updated = joined.select(
        *[
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in update_columns
            else F.col(c)
            for c in target.columns
        ]
    )
    inserted = src.join(target.select(*keys), list(keys), "left_anti")
    return updated.unionByName(inserted)


def merge_aggregate(summary: DataFrame, detail_groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert recomputed group totals into a stored summary: totals are replaced, not added."""
    return merge_upsert(summary, detail_groups, keys)
