"""Slowly changing dimensions of types 0, 1, 2, 3, 4 and 6.

Each snapshot is joined once to the current rows (one shuffle on the
business key) and every key is classed as new, changed, unchanged or
absent.  All six types are projections of that classification, so one
change detection feeds every table.  New surrogate keys continue from the
current highest key in business-key order, using the distributed numbering
of :mod:`tidewater.operators.keys`.

Change detection is exact and NULL-safe: case and spaces matter and NULL
equals NULL.  Keys absent from a snapshot are left alone.  Versions are
valid from their start date to the day before the next version starts;
an open version ends in NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.keys import dense_keys, max_key

NEW, CHANGED, UNCHANGED, ABSENT = "new", "changed", "unchanged", "absent"


@dataclass(frozen=True)
class ScdSpec:
    """Names of the business key, surrogate key and tracked columns."""

    business_key: str = "BusinessCustomerID"
    surrogate_key: str = "CustomerKey"
    tracked: Sequence[str] = field(default_factory=lambda: ["FullName", "Email", "City", "LoyaltyTier"])
    remembered: str = "City"


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def classify(current: DataFrame, snapshot: DataFrame, spec: ScdSpec) -> DataFrame:
    """Snapshot against current values: one row per key in either, with ``Change`` and both sides.

    ``current`` holds one row per business key with the tracked columns;
    the output has ``new_<c>`` (snapshot) and ``old_<c>`` (current) for each
    tracked column.
    """
    bk = spec.business_key
    snap = snapshot.select(bk, *[F.col(c).alias(f"new_{c}") for c in spec.tracked]).withColumn("_in_snap", F.lit(True))
    cur = current.select(bk, *[F.col(c).alias(f"old_{c}") for c in spec.tracked]).withColumn("_in_dim", F.lit(True))
    joined = snap.join(cur, bk, "full")
    any_change = None
    for c in spec.tracked:
        d = _differs(f"new_{c}", f"old_{c}")
        any_change = d if any_change is None else (any_change | d)
    change = (
        F.when(F.col("_in_dim").isNull(), F.lit(NEW))
        .when(F.col("_in_snap").isNull(), F.lit(ABSENT))
        .when(any_change, F.lit(CHANGED))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.withColumn("Change", change).drop("_in_snap", "_in_dim")


def _new_values(classified: DataFrame, spec: ScdSpec, kinds: Sequence[str]) -> DataFrame:
    return classified.where(F.col("Change").isin(*kinds)).select(
        spec.business_key, "Change", *[F.col(f"new_{c}").alias(c) for c in spec.tracked],
        *[F.col(f"old_{c}") for c in spec.tracked],
    )


def number_new_keys(classified: DataFrame, dim: DataFrame, spec: ScdSpec) -> DataFrame:
    """Surrogate keys for keys new in this snapshot: after ``dim``'s highest key, in business-key order.

    Types 0, 1, 3 and 4 hold one row per key ever seen, so one numbering serves all of them.
    """
    new = classified.where(F.col("Change") == NEW).select(spec.business_key)
    return dense_keys(new, [spec.business_key], spec.surrogate_key, start=max_key(dim, spec.surrogate_key))


def number_opened_versions(classified: DataFrame, dim: DataFrame, spec: ScdSpec) -> DataFrame:
    """Surrogate keys for versions opened by new and changed keys (types 2 and 6), in one sequence."""
    opened = classified.where(F.col("Change").isin(NEW, CHANGED)).select(spec.business_key)
    return dense_keys(opened, [spec.business_key], spec.surrogate_key, start=max_key(dim, spec.surrogate_key))


def _with_keys(rows: DataFrame, keys: DataFrame, spec: ScdSpec) -> DataFrame:
    return rows.join(keys, spec.business_key)


def type0(dim: DataFrame, classified: DataFrame, snapshot_date: Column, spec: ScdSpec,
          new_keys: DataFrame | None = None) -> DataFrame:
    """Keep original values forever; insert only keys never seen before."""
    new = _new_values(classified, spec, [NEW])
    keys = new_keys if new_keys is not None else number_new_keys(classified, dim, spec)
    rows = _with_keys(new, keys, spec).select(
        spec.surrogate_key, spec.business_key, "FullName",
        F.col("City").alias("OriginalCity"), F.col("LoyaltyTier").alias("OriginalLoyaltyTier"),
        snapshot_date.alias("CreatedDate"),
    )
    return dim.unionByName(rows)


def _overwrite(dim: DataFrame, classified: DataFrame, snapshot_date: Column, spec: ScdSpec,
               date_column: str, previous: str | None = None, new_keys: DataFrame | None = None) -> DataFrame:
    """Type 1 (and type 3 when ``previous`` names the remembered-value column)."""
    bk = spec.business_key
    changed = _new_values(classified, spec, [CHANGED]).select(
        bk, *[F.col(c).alias(f"_n_{c}") for c in spec.tracked], F.lit(True).alias("_hit")
    )
    joined = dim.join(changed, bk, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = []
    for c in dim.columns:
        if c in spec.tracked:
            cols.append(F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        elif c == date_column:
            cols.append(F.when(hit, snapshot_date).otherwise(F.col(c)).alias(c))
        elif c == previous:
            moved = hit & _differs(f"_n_{spec.remembered}", spec.remembered)
            cols.append(F.when(moved, F.col(spec.remembered)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    updated = joined.select(*cols)
    new = _new_values(classified, spec, [NEW])
    extra = {date_column: snapshot_date}
    if previous:
        extra[previous] = F.lit(None).cast("string")
    keys = new_keys if new_keys is not None else number_new_keys(classified, dim, spec)
    inserted = _with_keys(new, keys, spec).withColumns(extra).select(*dim.columns)
    return updated.unionByName(inserted)


def type1(dim: DataFrame, classified: DataFrame, snapshot_date: Column, spec: ScdSpec,
          new_keys: DataFrame | None = None) -> DataFrame:
    """Overwrite changed values and their date in place; insert new keys."""
    return _overwrite(dim, classified, snapshot_date, spec, "LastUpdatedDate", new_keys=new_keys)


def type3(dim: DataFrame, classified: DataFrame, snapshot_date: Column, spec: ScdSpec,
          previous: str = "PreviousCity", new_keys: DataFrame | None = None) -> DataFrame:
    """As type 1, remembering the replaced value of ``spec.remembered`` when it changed."""
    return _overwrite(dim, classified, snapshot_date, spec, "LastUpdatedDate", previous, new_keys)


def type4_history(history: DataFrame, current: DataFrame, classified: DataFrame, snapshot_date: Column,
                  batch_id: Column, spec: ScdSpec, reason_prefix: str = "Changed in source batch ") -> DataFrame:
    """Append before-images of changed keys, numbered after the highest history key."""
    bk = spec.business_key
    changed = classified.where(F.col("Change") == CHANGED).select(bk)
    before = current.join(changed, bk).select(bk, *spec.tracked)
    rows = dense_keys(before, [bk], "HistoryKey", start=max_key(history, "HistoryKey")).select(
        "HistoryKey", bk, *spec.tracked,
        F.concat(F.lit(reason_prefix), batch_id.cast("string")).alias("HistoryReason"),
        snapshot_date.alias("HistoryCapturedDate"),
    )
    return history.unionByName(rows)


def versioned(dim: DataFrame, classified: DataFrame, snapshot_date: Column, spec: ScdSpec,
              previous: str | None = None, opened_keys: DataFrame | None = None) -> DataFrame:
    """Type 2 (and type 6 when ``previous`` names the carried-value column).

    A changed key's current version closes the day before the snapshot and
    a new version opens; new keys open their first version.  Changed and new
    keys share one key sequence in business-key order.  A snapshot that would add
    or change rows fails the job if dated on or before any current version's start.
    """
    bk = spec.business_key
    changed = classified.where(F.col("Change") == CHANGED).select(bk).withColumn("_hit", F.lit(True))
    joined = dim.join(changed, bk, "left")
    closing = F.coalesce(F.col("_hit"), F.lit(False)) & (F.col("IsCurrent") == 1)
    closed = joined.select(*[
        F.when(closing, F.date_sub(snapshot_date, 1)).otherwise(F.col(c)).alias(c) if c == "EffectiveEndDate"
        else F.when(closing, F.lit(0)).otherwise(F.col(c)).alias(c) if c == "IsCurrent"
        else F.col(c)
        for c in dim.columns
    ])
    latest = dim.where("IsCurrent = 1").agg(F.max("EffectiveStartDate")).scalar()
    too_early = F.raise_error(F.lit("snapshot dated on or before a current version's start")).cast("boolean")
    classified = classified.where(
        ~F.col("Change").isin(NEW, CHANGED) | F.when(latest >= snapshot_date, too_early).otherwise(F.lit(True))
    )
    opened = _new_values(classified, spec, [NEW, CHANGED])
    extra = {
        "EffectiveStartDate": snapshot_date,
        "EffectiveEndDate": F.lit(None).cast("date"),
        "IsCurrent": F.lit(1),
    }
    if previous:
        extra[previous] = F.when(F.col("Change") == CHANGED, F.col(f"old_{spec.remembered}")).otherwise(
            F.lit(None).cast("string")
        )
    keys = opened_keys if opened_keys is not None else number_opened_versions(classified, dim, spec)
    inserted = _with_keys(opened, keys, spec).withColumns(extra).select(*dim.columns)
    return closed.unionByName(inserted)


def type2(dim: DataFrame, classified: DataFrame, snapshot_date: Column, spec: ScdSpec,
          opened_keys: DataFrame | None = None) -> DataFrame:
    """Type 2: close changed current versions the day before the snapshot and open new ones."""
    return versioned(dim, classified, snapshot_date, spec, opened_keys=opened_keys)


def type6(dim: DataFrame, classified: DataFrame, snapshot_date: Column, spec: ScdSpec,
          previous: str = "PreviousCity", opened_keys: DataFrame | None = None) -> DataFrame:
    """Type 6: as type 2, each version opened by a change also carrying the replaced version's city."""
    return versioned(dim, classified, snapshot_date, spec, previous, opened_keys)


def current_rows(dim: DataFrame) -> DataFrame:
    """Current versions of a versioned dimension."""
    return dim.where(F.col("IsCurrent") == 1)


def change_classes_by_snapshot(snapshots: DataFrame, spec: ScdSpec, batch: str = "BatchID") -> DataFrame:
    """Per snapshot: keys new, changed, unchanged and absent against all earlier snapshots.

    Computed for every snapshot at once: each key's row is compared with its
    row in the latest earlier snapshot holding it (a window per key, so no
    key's history ever meets another's), and absent keys are the keys seen
    before minus those present again.
    """
    from pyspark.sql import Window

    bk = spec.business_key
    rows = snapshots.select(batch, bk, *spec.tracked).dropDuplicates([batch, bk])
    w = Window.partitionBy(bk).orderBy(batch)
    prev = {f"_p_{c}": F.lag(c).over(w) for c in spec.tracked}
    rows = rows.withColumns(prev).withColumn("_seen", F.lag(F.lit(1)).over(w))
    differs = None
    for c in spec.tracked:
        d = ~F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        differs = d if differs is None else (differs | d)
    per = rows.groupBy(batch).agg(
        F.count_if(F.col("_seen").isNull()).alias("NewKeys"),
        F.count_if(F.col("_seen").isNotNull() & differs).alias("ChangedKeys"),
        F.count_if(F.col("_seen").isNotNull() & ~differs).alias("UnchangedKeys"),
    )
    # One row per snapshot: a global running sum here sees only a handful of rows.
    before = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    seen_before = F.coalesce(F.sum("NewKeys").over(before), F.lit(0))
    return per.select(
        F.col(batch).cast("int"),
        F.col("NewKeys").cast("bigint"),
        F.col("ChangedKeys").cast("bigint"),
        F.col("UnchangedKeys").cast("bigint"),
        (seen_before - F.col("ChangedKeys") - F.col("UnchangedKeys")).cast("bigint").alias("AbsentKeys"),
    )
