"""Exact money arithmetic as native Spark column expressions.

Sales amounts are computed from exact decimal inputs and each one is rounded
half up (away from zero) to cents on its own.  Ratios are computed with
integer arithmetic so the rounding never depends on an intermediate decimal
scale chosen by the engine.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Totals of cent amounts; wide enough for warehouse-scale sums.
AMOUNT = "decimal(18,2)"
# Percentages such as a margin, kept wider than their 0-100 range because
# a loss can make them very negative.
PERCENT = "decimal(9,2)"
PERCENT_1 = "decimal(9,1)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(value: str | Column, places: int = 2, to: str = AMOUNT) -> Column:
    """Round a decimal half up (away from zero) and cast it to ``to``.

    Spark's ``round`` on a decimal uses HALF_UP; ``bround`` would round to
    even and is never used here.
    """
    return F.round(_col(value), places).cast(to)


def gross_exact(quantity: str | Column, price: str | Column) -> Column:
    """``q * p`` with no rounding (quantity made decimal first)."""
    return _col(quantity).cast("decimal(10,0)") * _col(price)


def discount_exact(quantity, price, discount_pct) -> Column:
    """``q * p * d / 100`` exactly; ``* 0.01`` keeps the scale exact."""
    return gross_exact(quantity, price) * _col(discount_pct) * F.lit(Decimal("0.01"))


def net_exact(quantity, price, discount_pct) -> Column:
    """``q * p * (1 - d / 100)`` exactly."""
    factor = F.lit(Decimal("1")) - _col(discount_pct) * F.lit(Decimal("0.01"))
    return gross_exact(quantity, price) * factor


def sales_amount_columns(
    quantity: str = "Quantity",
    price: str = "UnitPrice",
    discount_pct: str = "DiscountPct",
) -> dict[str, Column]:
    """Gross, discount and net amounts, each rounded to cents independently.

    Net is deliberately not gross minus discount: both are rounded from the
    exact product, so they may differ from that difference by a cent.
    """
    return {
        "GrossSalesAmount": round_half_up(gross_exact(quantity, price)),
        "DiscountAmount": round_half_up(discount_exact(quantity, price, discount_pct)),
        "NetSalesAmount": round_half_up(net_exact(quantity, price, discount_pct)),
    }


def exact_ratio(
    numerator: str | Column,
    denominator: str | Column,
    places: int,
    multiplier: int = 1,
    to: str | None = None,
    input_scale: int = 6,
) -> Column:
    """``numerator / denominator * multiplier`` rounded half up to ``places``.

    Both inputs are decimals (or integers) with at most ``input_scale``
    fractional digits.  They are scaled to integers ``u`` and ``v`` and the
    result in units of ``10**-places`` is ``sign * (2|u|m10^k + |v|) div 2|v|``,
    which is exact.  The result is NULL when either input is NULL or the
    denominator is zero.
    """
    scale = F.lit(10**input_scale).cast("decimal(19,0)")
    u = (_col(numerator) * scale).cast("decimal(38,0)")
    v = (_col(denominator) * scale).cast("decimal(38,0)")
    factor = F.lit(2 * multiplier * 10**places).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    # ``div`` is Spark's exact integral division; it returns a long.
    quotient = F.call_function("div", F.abs(u) * factor + F.abs(v), two * F.abs(v))
    signed = F.when((u < 0) != (v < 0), -quotient).otherwise(quotient)
    units = signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-places))
    out = F.when(v != 0, units)
    return out.cast(to) if to else out
