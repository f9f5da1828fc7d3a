"""Normalize raw feed rows to a common staging schema. This is a pure projection, so it also runs on streams."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tallyward.config import DATE_FIELDS, DEFAULTS, FIELDS, ROSTER, Settings
from tallyward.functions.dates import parse_date
from tallyward.functions.sql import is_in, literal
from tallyward.functions.text import strip_whitespace
from tallyward.keys import PERIOD, SOURCE_ROW_KEY, collect_periods

LINEAGE_COLUMNS = (PERIOD, *SOURCE_ROW_KEY, "landed_at")


def stage_feeds(
    feeds: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Union and clean raw feed tables, keyed by feed name. No rows are dropped; missing fields are null."""
    return clean_fields(
        reduce(
            DataFrame.union,
            (_align_to_staging_schema(name, df) for name, df in feeds.items()),
        ),
        settings,
    )


def clean_fields(
    df: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Normalize nulls, trim whitespace and parse dates in the canonical fields.

    Empty strings and ``settings.null_words`` become null before trimming, so a whitespace-only value
    becomes an empty string and stays distinct from a missing one. Unparseable dates become null.
    """
    null_values = ("", *settings.null_words)
    cleaned_exprs = [
        f"IF({is_in(field, null_values)}, NULL, {strip_whitespace(field)}) AS {field}"
        for field in FIELDS
    ]
    typed_exprs = [
        f"{parse_date(field)} AS {field}" if field in DATE_FIELDS else field
        for field in FIELDS
    ]
    return df.selectExpr(*LINEAGE_COLUMNS, *cleaned_exprs, *keep).selectExpr(
        *LINEAGE_COLUMNS, *typed_exprs, *keep
    )


def filter_by_feed(df: DataFrame, feed: str) -> DataFrame:
    """Filter staged rows, issues or source files to one feed."""
    return df.filter(f"source_file_type = {literal(feed)}")


def list_event_periods(staged: DataFrame) -> list[str]:
    """Return the periods that have events, oldest first. The roster determines these, so no events need to be built."""
    return collect_periods(filter_by_feed(staged, ROSTER))


def _align_to_staging_schema(feed: str, df: DataFrame) -> DataFrame:
    existing_columns = set(df.columns)
    return df.selectExpr(
        PERIOD,
        f"{literal(feed)} AS source_file_type",
        "source_file_name",
        "source_row_num",
        "landed_at",
        *(
            field if field in existing_columns else f"CAST(NULL AS STRING) AS {field}"
            for field in FIELDS
        ),
    )
