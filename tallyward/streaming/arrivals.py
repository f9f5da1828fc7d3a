"""Monitor daily feed arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.dates import period_end
from tallyward.functions.text import all_non_blank
from tallyward.keys import PERIOD
from tallyward.rules import REQUIRED_FIELDS
from tallyward.store.table import KeyedTable
from tallyward.streaming.job import StreamJob

_KEY_COLUMNS = ("landing_date", "source_file_type", PERIOD)
_SCHEMA = """landing_date date, source_file_type string, reporting_period string, file_count bigint, row_count bigint,
    incomplete_rows bigint, days_after_period int, is_late boolean"""


class ArrivalMonitor(StreamJob):
    """Aggregates a stream of staged rows, keeping one set of counters in state per landing date, feed and period."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, grace_days: int = 5) -> None:
        super().__init__(spark, root)
        self.grace_days = grace_days
        self._counts = KeyedTable(
            spark, f"{root}/arrivals", _SCHEMA, key=_KEY_COLUMNS, version="row_count"
        )

    def counts(self) -> DataFrame:
        return self._counts.current()

    def prepare(self, stream: DataFrame) -> DataFrame:
        days_after_period = f"datediff(landing_date, {period_end(PERIOD)})"
        return (
            stream.selectExpr("*", "CAST(landed_at AS DATE) AS landing_date")
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.expr("count_if(source_row_num = 1) AS file_count"),
                F.expr("count(*) AS row_count"),
                F.expr(
                    f"count_if(NOT {all_non_blank(*REQUIRED_FIELDS)}) AS incomplete_rows"
                ),
            )
            .selectExpr(
                "*",
                f"{days_after_period} AS days_after_period",
                f"{days_after_period} > {self.grace_days} AS is_late",
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_df)
