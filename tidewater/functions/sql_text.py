"""SQL text fragments for DuckDB statements of the same computations.

The library states some queries a second time as plain SQL so tests can
check the Spark plans against an independent engine.  These helpers spell
the exact-decimal conventions of :mod:`tidewater.functions.money` in that
dialect.
"""

from __future__ import annotations


def exact_ratio_sql(num: str, den: str, places: int, multiplier: int = 1, scale: int = 6,
                    to: str | None = None) -> str:
    """``num / den * multiplier`` rounded half up to ``places``, NULL on a zero denominator."""
    u = f"CAST(CAST(({num}) AS DECIMAL(38,{scale})) * {10**scale} AS HUGEINT)"
    v = f"CAST(CAST(({den}) AS DECIMAL(38,{scale})) * {10**scale} AS HUGEINT)"
    q = f"((2 * abs({u}) * {multiplier * 10**places} + abs({v})) // (2 * abs({v})))"
    signed = f"(CASE WHEN ({u} < 0) <> ({v} < 0) THEN -{q} ELSE {q} END)"
    unit = "0." + "0" * (places - 1) + "1" if places > 0 else "1"
    value = f"(CASE WHEN {v} = 0 THEN NULL ELSE CAST({signed} AS DECIMAL(30,0)) * {unit} END)"
    return f"CAST({value} AS {to})" if to else value


def strict_date_sql(text: str) -> str:
    """Date of exact ``yyyy-MM-dd`` text, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({text} AS DATE) END)"
    )


def lenient_decimal_sql(text: str, to: str = "DECIMAL(18,2)") -> str:
    """Trimmed plain decimal text converted, anything else NULL."""
    t = f"trim({text})"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({t} AS {to}) END)"


def amounts_sql(q: str = "Quantity", p: str = "UnitPrice", d: str = "DiscountPct") -> dict[str, str]:
    """Gross, discount and net amounts, each rounded half up to cents from exact values."""
    gross = f"CAST({q} AS DECIMAL(10,0)) * {p}"
    return {
        "GrossSalesAmount": f"CAST(round({gross}, 2) AS DECIMAL(18,2))",
        "DiscountAmount": f"CAST(round({gross} * {d} * 0.01, 2) AS DECIMAL(18,2))",
        "NetSalesAmount": f"CAST(round({gross} * (1 - {d} * 0.01), 2) AS DECIMAL(18,2))",
    }
