"""Number formatting for reports and evidence files.

``format_number`` rounds the exact value of a double half to even, and keeps the minus sign when a
negative value rounds to zero. ``format_string`` would round half up instead.
"""

from tallyward.functions.sql import Sql, switch


def format_decimal(number: Sql, pattern: str, signed: bool = False) -> Sql:
    """Format ``number`` with a decimal pattern such as ``0.0``. If ``signed``, non-negative values get a plus sign."""
    return (
        f"format_number({number}, '{f'+{pattern};-{pattern}' if signed else pattern}')"
    )


def format_count(number: Sql, signed: bool = False) -> Sql:
    """Format a count with thousands separators, e.g. ``1,234``."""
    return format_decimal(number, "#,##0", signed)


def format_percent(fraction: Sql, signed: bool = False, unit: str = "%") -> Sql:
    """Format a fraction as a whole percentage, e.g. ``20%`` for 0.2."""
    return f"concat({format_decimal(f'{fraction} * 100', '0', signed)}, '{unit}')"


def format_kpi(value: Sql, display_format: Sql, change: bool = False) -> Sql:
    """Format a KPI value (``20%``, ``5.0 days``, ``1,234``) or, if ``change`` is set, a signed delta (``+20 pp``)."""
    return switch(
        display_format,
        {
            "percent": format_percent(value, change, " pp" if change else "%"),
            "days": f"concat({format_decimal(value, '0.0', change)}, ' days')",
            "integer": format_count(value, change),
        },
    )


def format_significant_digits(number: Sql) -> Sql:
    """At most twelve significant digits, without trailing zeros: ``5``, ``0.333333333333``, ``2.5e-05``."""
    scientific = format_decimal(number, "0.###########E00")
    return f"""CASE
        WHEN abs({number}) >= 999999999999.5D THEN replace({scientific}, 'E', 'e+')
        WHEN {number} = rint({number}) THEN CAST(CAST({number} AS BIGINT) AS STRING)
        WHEN abs({number}) < 0.001D AND abs(CAST({scientific} AS DOUBLE)) < 0.0001D
            THEN replace({scientific}, 'E', 'e')
        ELSE trim(TRAILING '.' FROM trim(TRAILING '0' FROM CAST(CAST({scientific} AS DECIMAL(28, 15)) AS STRING)))
    END"""


def percentage(numerator: Sql, denominator: Sql) -> Sql:
    """Compute ``100 * numerator / denominator``, rounded half up to two decimals using exact integer arithmetic."""
    return f"((20000 * ({numerator}) + {denominator}) DIV (2 * {denominator}) / 100D)"
