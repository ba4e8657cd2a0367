"""Labelling a value by the first threshold it falls under."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def below_bands(value: str | Column, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """``bands`` are ``(upper bound, label)`` pairs tried in order with ``value < bound``.

    A value under no bound, or a NULL value, gets ``default``.
    """
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, label in bands:
        expr = F.when(v < bound, F.lit(label)) if expr is None else expr.when(v < bound, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def at_least_bands(value: str | Column, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """``bands`` are ``(lower bound, label)`` pairs tried in order with ``value >= bound``."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, label in bands:
        expr = F.when(v >= bound, F.lit(label)) if expr is None else expr.when(v >= bound, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
