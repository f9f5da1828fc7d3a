"""Maintain KPIs incrementally with retractions, so batch cost scales with the changes and no stored event is reread.

Three streaming queries are chained, because Spark allows only one aggregation per query in update mode:

1. Staged rows become new event versions, with each item's best candidates kept in state.
2. Each new version retracts the previous one: the old event is emitted with sign -1 and the new one with sign +1.
3. Signed events update the running totals for each KPI. A reference count per NPI and cut detects when an NPI is
   added or removed, which keeps distinct counts exact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.config import DEFAULTS, Settings
from tallyward.keys import CUT_KEY, ITEM_KEY, PERIOD, SERIES_KEY, collect_periods
from tallyward.operators.dimensions import with_snapshot_keys
from tallyward.operators.kpis import (
    NPI_REFERENCE_KEY,
    compute_kpi_deltas,
    get_npi_references,
    compute_snapshots_from_totals,
)
from tallyward.operators.series import with_variance
from tallyward.runtime import cached
from tallyward.store import schemas
from tallyward.store.journal import RestatedTable
from tallyward.streaming.events import EventUpsert
from tallyward.streaming.job import BatchLog, QueryChain, StreamJob

_KEY_COLUMNS = (*ITEM_KEY, PERIOD)
_KEY_SCHEMA = f"provider_npi string, market_name string, {PERIOD} string"
# Non-key event columns that the KPIs depend on.
_KPI_INPUT_SCHEMA = """team_code string, completion_flag boolean, turnaround_days int, backlog_flag boolean,
    backlog_over_sla_flag boolean, qa_issue_flag boolean, required_field_complete_flag boolean"""
_SUM_COLUMNS = ("amount", "weight")


class KpiMaintenance(EventUpsert):
    """Consumes a stream of staged rows and incrementally updates events, KPIs and the variances of later periods."""

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, root, settings)
        self._versions = BatchLog(
            spark,
            f"{root}/event_versions",
            f"{_KEY_SCHEMA}, batch_id bigint, {_KPI_INPUT_SCHEMA}",
        )
        self.retractions = RetractionStream(spark, root)
        self.totals = KpiAggregator(spark, root)

    def snapshots(self) -> DataFrame:
        """Return the KPI snapshots as of the last committed batch. The result is isolated from later batches."""
        return self.totals.snapshots.read().drop(*_SUM_COLUMNS)

    def start(self, stream: DataFrame, **trigger: object) -> QueryChain:
        downstream = [
            (self.retractions, self._versions),
            (self.totals, self.retractions.changes),
        ]
        return QueryChain(super().start(stream, **trigger), downstream, trigger)

    def _keep(self, events_df: DataFrame, batch_id: int) -> None:
        with cached(events_df) as cached_df:
            super()._keep(cached_df, batch_id)
            self._versions.add(cached_df, batch_id)


class RetractionStream(StreamJob):
    """Converts event versions into a signed changelog, ``changes``. Versions with unchanged KPI inputs emit nothing.

    An item's state grows by a few bytes for each batch that updates it, regardless of its row count.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.changes = BatchLog(
            spark,
            f"{root}/event_changes",
            f"{_KEY_SCHEMA}, sign int, {_KPI_INPUT_SCHEMA}",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_struct = F.struct(*stream.drop(*_KEY_COLUMNS, "batch_id").columns).alias(
            "event"
        )
        # All rows in a micro-batch share one timestamp, even on replay.
        batch_time = F.current_timestamp().alias("batch_time")
        before_expr = "array_max(filter(versions, version -> version.batch_time != batch_time)).event AS before"
        # With a separate filter, Spark would scan the versions array twice: for the filter and for the projection.
        changes_expr = "stack(2, -1, nullif(before, after), 1, nullif(after, before)) AS (sign, event)"
        return (
            stream.select(
                *_KEY_COLUMNS,
                F.struct("batch_id", batch_time, event_struct).alias("version"),
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(F.expr("collect_list(version) AS versions"))
            .select("*", batch_time)
            .selectExpr(
                *_KEY_COLUMNS, before_expr, "array_max(versions).event AS after"
            )
            .selectExpr(*_KEY_COLUMNS, changes_expr)
            .filter("event IS NOT NULL")
            .select(*_KEY_COLUMNS, "sign", "event.*")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changes.add(batch_df, batch_id)


class KpiAggregator(StreamJob):
    """Applies signed events to the running totals per period, cut and KPI, and restates the affected ``snapshots``.

    Snapshots are stored with their totals and each batch commits atomically, so a replay never double-counts.
    A cut whose totals are all zero has no remaining events and is dropped.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.snapshots = RestatedTable(
            spark,
            f"{root}/snapshots",
            f"{schemas.SNAPSHOT}, amount double, weight double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the signed events with the updated reference count of each affected NPI and cut."""
        ref_counts_df = (
            get_npi_references(stream)
            .groupBy(*NPI_REFERENCE_KEY)
            .agg(F.expr("sum(sign) AS reference_count"))
        )
        return stream.unionByName(ref_counts_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            if (
                earliest_period := min(collect_periods(cached_df), default=None)
            ) is None:
                return
            deltas_df = compute_kpi_deltas(
                cached_df.filter("sign IS NOT NULL").drop(*CUT_KEY),
                cached_df.filter("sign IS NULL"),
            )
            totals_df = (
                deltas_df.unionByName(
                    self.snapshots.read().select(PERIOD, *SERIES_KEY, *_SUM_COLUMNS)
                )
                .groupBy(PERIOD, *SERIES_KEY)
                .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
                .selectExpr(
                    "*",
                    f"max(abs(amount)) OVER (PARTITION BY {PERIOD}, cut_type, cut_name) AS greatest",
                )
            )
            restated_df = with_variance(
                compute_snapshots_from_totals(
                    totals_df.filter("greatest > 0").drop("greatest")
                )
            )
            self.snapshots.restate(
                with_snapshot_keys(restated_df), earliest_period, batch_id
            )
