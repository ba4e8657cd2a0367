"""Calendar attributes as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English day names, Sunday first (Spark's dayofweek gives 1 for Sunday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: str | Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_name(d: str | Column) -> Column:
    """Full English day name (``dayname`` would abbreviate)."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(_col(d)))


def month_name(d: str | Column) -> Column:
    """Full English month name (``monthname`` would abbreviate)."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(_col(d)))


def sunday_week_number(d: str | Column) -> Column:
    """Week of the year with weeks starting on Sunday and week 1 holding 1 January.

    ISO ``weekofyear`` starts weeks on Monday and can put early January in
    the previous year's week, so it is not used.
    """
    d = _col(d)
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    return (F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")


def is_weekend(d: str | Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)
