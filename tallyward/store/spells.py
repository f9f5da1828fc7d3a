"""SCD Type 2 history of each work item's status and team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.dates import period_to_month_index, month_index_to_period
from tallyward.functions.sql import literal
from tallyward.keys import ITEM_KEY, PERIOD
from tallyward.operators.history import merge_adjacent_intervals, to_monthly_intervals
from tallyward.runtime import materialize
from tallyward.store.table import KeyedTable

_SCHEMA = """provider_npi string, market_name string, first_period string, last_period string, event_status string,
    team_code string, month_count int"""


class StatusIntervalHistory:
    """Status intervals, partitioned by end month so that adding a month reads only the previous month's partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark,
            path,
            _SCHEMA,
            ["last_period"],
            key=[*ITEM_KEY, "first_period"],
            version="month_count",
        )

    def load(self, events: DataFrame) -> None:
        """Initialize the history from events covering any number of months."""
        self.table.replace_partitions(
            merge_adjacent_intervals(to_monthly_intervals(events))
        )

    def merge_month(self, events: DataFrame, period: str) -> None:
        """Add or reprocess the latest month, extending the intervals of unchanged items and closing the rest.

        Intervals that already extend into ``period`` are first upserted as of the previous month, so that no history
        is lost when the period's partition is overwritten.
        """
        prev_month_index = f"({period_to_month_index(literal(period))} - 1)"
        ends_prev_month = f"{period_to_month_index('last_period')} = {prev_month_index}"
        extended_df = self.table.read(last_period=[period]).filter("month_count > 1")
        if not extended_df.isEmpty():
            rollback_cols = {
                "last_period": F.expr(month_index_to_period(prev_month_index)),
                "month_count": F.expr("month_count - 1"),
            }
            existing_df = self.table.read().filter(ends_prev_month)
            self.table.upsert(
                materialize(
                    extended_df.withColumns(rollback_cols).join(
                        existing_df, self.table.key, "left_anti"
                    )
                )
            )
        open_df = self.table.read().filter(ends_prev_month)
        intervals_df = merge_adjacent_intervals(
            open_df.union(to_monthly_intervals(events.filter(F.col(PERIOD) == period)))
        )
        self.table.replace_periods(intervals_df, [period])

    def read(self, latest_period: str | None) -> DataFrame:
        """Return all intervals, flagging those that end in ``latest_period`` as ``is_current``."""
        return self.table.current().selectExpr(
            "*", f"last_period <=> {literal(latest_period)} AS is_current"
        )
