"""SQL expressions for dates and ``YYYY-MM`` periods, independent of the session time zone and ANSI mode."""

from tallyward.functions.sql import Sql, literal

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = rf"^{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_US_DATE_PATTERN = rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})\z"


def parse_date(text: Sql) -> Sql:
    """Read ``2025-03-07``, ``2025-03-07 00:00:00`` or ``3/7/2025``. Other text and impossible dates give null."""
    return f"""CASE
        WHEN {text} RLIKE {literal(_ISO_DATE_PATTERN)} THEN try_cast({text} AS DATE)
        WHEN {text} RLIKE {literal(_US_DATE_PATTERN)}
            THEN try_cast(regexp_replace({text}, {literal(_US_DATE_PATTERN)}, '$3-$1-$2') AS DATE)
    END"""


def period_start(period: Sql) -> Sql:
    """Return the first day of a period."""
    return f"CAST({period} AS DATE)"


def period_end(period: Sql) -> Sql:
    """Return the last day of a period."""
    return f"last_day({period_start(period)})"


def next_period_end(period: Sql) -> Sql:
    """Return the last day of the month after a period."""
    return f"last_day(add_months({period_start(period)}, 1))"


def period_to_month_index(period: Sql) -> Sql:
    """Convert a period to an integer month index, where consecutive months differ by one."""
    return f"(CAST(substr({period}, 1, 4) AS INT) * 12 + CAST(substr({period}, 6, 2) AS INT) - 1)"


def month_index_to_period(month_index: Sql) -> Sql:
    """Convert a month index to a period. Inverse of ``period_to_month_index``."""
    return f"format_string('%04d-%02d', ({month_index}) DIV 12, pmod({month_index}, 12) + 1)"


def date_key(date: Sql) -> Sql:
    """Convert a date to an integer key in yyyymmdd form."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"
