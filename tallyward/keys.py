"""Key columns and reporting period helpers shared across the library."""

import re

from pyspark.sql import DataFrame

PERIOD = "reporting_period"
PERIOD_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"
PERIOD_GLOB = "[0-9][0-9][0-9][0-9]-{0[1-9],1[0-2]}"
SOURCE_FILE_KEY = ("source_file_type", "source_file_name")
SOURCE_ROW_KEY = (*SOURCE_FILE_KEY, "source_row_num")
ITEM_KEY = ("provider_npi", "market_name")
CUT_KEY = ("cut_type", "cut_name")
SERIES_KEY = (*CUT_KEY, "kpi_code")

# Sort order of cuts in reports: overall, then markets, then teams.
CUT_TYPE_ORDER = "CASE cut_type WHEN 'overall' THEN 1 WHEN 'market' THEN 2 ELSE 3 END"


def get_scope_columns(df: DataFrame) -> list[str]:
    """Return the grouping columns for merging, validation and aggregation: ``run_id`` if present, and the period."""
    return ["run_id", PERIOD] if "run_id" in df.columns else [PERIOD]


def checked_period(text: str) -> str:
    """Validate that ``text`` is a ``YYYY-MM`` month and return it. Strict because periods become folder names."""
    if not re.fullmatch(PERIOD_PATTERN, text):
        raise ValueError(f"{text!r} is not a month written YYYY-MM.")
    return text


def collect_periods(df: DataFrame) -> list[str]:
    """Return the distinct periods in ``df``, oldest first. Safe to collect, as there is at most one per month."""
    return sorted(row[0] for row in df.select(PERIOD).distinct().collect())
