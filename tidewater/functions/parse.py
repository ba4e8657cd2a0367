"""Strict and lenient text conversion, written as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO calendar date text, nothing before or after it; unlike $, \z also rejects a final line break.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Optional minus sign, digits, optionally a point and one or two digits.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date, NULL unless it is exactly a real date.

    The pattern check rejects padding, extra digits and other layouts; the
    parse rejects impossible days such as ``2024-02-30``.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def is_strict_date(text: str | Column) -> Column:
    """True when ``text`` is exactly a real ``yyyy-MM-dd`` date, else false (never NULL)."""
    return F.coalesce(strict_date(text).isNotNull(), F.lit(False))


def lenient_decimal(text: str | Column, to: str = "decimal(18,2)") -> Column:
    """Convert amount text leniently: trimmed plain decimals convert, anything else is NULL.

    Blank text, thousands separators, exponents and words such as ``N/A``
    all give NULL instead of failing the job.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(to))


def blank_to(text: str | Column, replacement: str = "Unknown") -> Column:
    """Replace NULL or blank (after trimming) text; other values stay untrimmed."""
    t = _col(text)
    return F.when(t.isNull() | (F.trim(t) == ""), F.lit(replacement)).otherwise(t)


def date_from_key(date_key: str | Column) -> Column:
    """Turn an integer ``yyyyMMdd`` key into a date (NULL when it is not a real date)."""
    k = _col(date_key)
    return F.try_to_date(k.cast("string"), "yyyyMMdd")
