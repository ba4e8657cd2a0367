"""Validation rules, row labelling, quarantine and data-quality counts.

A rule is a label plus the condition a good row satisfies.  A condition that
evaluates to NULL counts as a failure, so a missing quantity is never
silently ``Valid``.  Labelling keeps every row: valid plus rejected rows
always equal the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parse import is_strict_date

VALID = "Valid"
DUPLICATE = "Duplicate Key"


@dataclass(frozen=True)
class Rule:
    """A validation rule: ``label`` is reported when ``passes`` is not true."""

    label: str
    passes: Column
    name: str = ""

    def fails(self) -> Column:
        return ~F.coalesce(self.passes, F.lit(False))


def _between(c: str, low: int, high: int) -> Column:
    return (F.col(c) >= low) & (F.col(c) <= high)


def retail_line_rules(date_column: str | None = "OrderDate") -> list[Rule]:
    """The order-line rules in precedence order; the date rule only for text-dated stages."""
    rules = []
    if date_column:
        rules.append(Rule("Invalid OrderDate", is_strict_date(date_column), "InvalidOrderDate"))
    rules += [
        Rule("Invalid Quantity", F.col("Quantity") > 0, "InvalidQuantity"),
        Rule("Invalid Unit Price", F.col("UnitPrice") > 0, "InvalidUnitPrice"),
        Rule("Invalid Discount Percent", _between("DiscountPct", 0, 100), "InvalidDiscountPct"),
        Rule("Invalid CustomerID", F.col("CustomerID") > 0, "InvalidCustomerID"),
        Rule("Invalid ProductID", F.col("ProductID") > 0, "InvalidProductID"),
        Rule("Invalid StoreID", F.col("StoreID") > 0, "InvalidStoreID"),
    ]
    return rules


def amount_rules(date_column: str | None = None) -> list[Rule]:
    """Quantity, price and discount rules only (optionally after a date rule)."""
    keep = {"Invalid OrderDate", "Invalid Quantity", "Invalid Unit Price", "Invalid Discount Percent"}
    return [r for r in retail_line_rules(date_column) if r.label in keep]


def trip_rules() -> list[Rule]:
    """Trip rules in precedence order, over converted amounts."""
    return [
        Rule("Invalid DateID", F.col("DateID").isNotNull(), "InvalidDateID"),
        Rule("Invalid GeographyID", F.col("PickupGeographyID").isNotNull(), "InvalidGeographyID"),
        Rule("Missing TotalAmount", F.col("TotalAmount").isNotNull(), "MissingTotalAmount"),
        Rule("Invalid TripDistanceMiles", F.col("TripDistanceMiles") > 0, "InvalidTripDistanceMiles"),
    ]


def first_failure(rules: Sequence[Rule]) -> Column:
    """The label of the first failing rule, or ``Valid``."""
    expr = F.lit(VALID)
    for rule in reversed(rules):
        expr = F.when(rule.fails(), F.lit(rule.label)).otherwise(expr)
    return expr


def label_rows(df: DataFrame, rules: Sequence[Rule], status: str = "ValidationStatus") -> DataFrame:
    """Add ``status``: the first failing rule's label, else ``Valid``.  Removes nothing."""
    return df.withColumn(status, first_failure(rules))


def keep_valid(labeled: DataFrame, status: str = "ValidationStatus") -> DataFrame:
    """Rows that break no rule, with the status column removed."""
    return labeled.where(F.col(status) == VALID).drop(status)


def quarantine(
    labeled: DataFrame,
    identity: Sequence[str],
    run_date: str | Column,
    status: str = "ValidationStatus",
) -> DataFrame:
    """Error rows: identity columns, ``ErrorReason`` and ``ErrorCapturedDate``, no payload."""
    captured = run_date if isinstance(run_date, Column) else F.to_date(F.lit(run_date))
    return labeled.where(F.col(status) != VALID).select(
        *identity,
        F.col(status).alias("ErrorReason"),
        captured.cast("date").alias("ErrorCapturedDate"),
    )


def violation_counts(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Rows failing each rule, counted independently (a row may fail several), per group."""
    measures = [F.count(F.lit(1)).alias("TotalRows")] + [
        F.count_if(r.fails()).alias(r.name or r.label) for r in rules
    ]
    if by:
        return df.groupBy(*by).agg(*measures)
    return df.agg(*measures)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count: str = "DuplicateCount") -> DataFrame:
    """Keys held by two or more rows, with their row count.  Removes nothing."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count)).where(F.col(count) > 1)


def split_batch_duplicates(
    batch: DataFrame,
    keys: Sequence[str],
    batch_column: str = "BatchID",
    label: str = DUPLICATE,
    status: str = "ValidationStatus",
) -> DataFrame:
    """Collapse identical rows within a batch and flag keys with conflicting rows.

    Rows equal in every column count once.  A key holding two or more
    different rows in one batch gets ``status = label``; other rows get NULL
    (to be filled by the rule chain).

    Nothing here partitions whole rows by the business key, so a key that
    holds a third of a batch never lands in one task.  Whether a key's rows
    differ is decided by the minimum and maximum of two independent 64- and
    32-bit row fingerprints per key (NULLs marked, so ``(a, NULL)`` and
    ``(NULL, a)`` differ): a fixed-width partial aggregate that collapses
    copies and floods map-side.  Exact copies collapse in the map-side half
    of the de-duplication, and the conflicting keys are joined back onto the
    distinct rows, a join that adaptive execution broadcasts when they are
    few and splits when one key is hot.
    """
    part = [batch_column, *keys]
    payload = [c for c in batch.columns if c not in part]
    marks = [F.col(c).isNull() for c in payload]
    wide = F.xxhash64(*[F.col(c) for c in payload], *marks)
    narrow = F.hash(*[F.col(c) for c in payload], *marks)
    conflicts = (
        batch.groupBy(*part)
        .agg(F.min(wide).alias("_w0"), F.max(wide).alias("_w1"), F.min(narrow).alias("_n0"), F.max(narrow).alias("_n1"))
        .where((F.col("_w0") != F.col("_w1")) | (F.col("_n0") != F.col("_n1")))
        .select(*part, F.lit(label).alias(status))
    )
    distinct_rows = batch.dropDuplicates()
    return distinct_rows.join(conflicts, part, "left").select(*distinct_rows.columns, status)


def label_batch_rows(
    batch: DataFrame,
    keys: Sequence[str],
    rules: Sequence[Rule],
    batch_column: str = "BatchID",
    status: str = "ValidationStatus",
) -> DataFrame:
    """Distinct rows of each batch labelled 'Duplicate Key', a rule label or Valid."""
    flagged = split_batch_duplicates(batch, keys, batch_column, status=status)
    return flagged.withColumn(status, F.coalesce(F.col(status), first_failure(rules)))
