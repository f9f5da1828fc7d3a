"""Shared report inputs, built lazily on first access."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.config import ROSTER
from tallyward.keys import get_scope_columns
from tallyward.operators import runs
from tallyward.operators.events import EVENT_STATE_COLUMNS, build_events, mask_free_text
from tallyward.operators.gathering import ShuffleStrategy
from tallyward.operators.kpis import compute_kpi_snapshots
from tallyward.operators.series import with_variance
from tallyward.operators.staging import list_event_periods, stage_feeds
from tallyward.operators.validation import issue_log
from tallyward.rules import ReferenceData
from tallyward.runtime import (
    limit_split_size,
    materialize,
    scratch_path,
    enable_concurrent_writers,
    written,
)
from tallyward.sources.tables import read_feeds, read_reference_data, read_table
from tallyward.store.warehouse import Warehouse


class Inputs:
    """Report inputs derived from the tables in ``folder``, including all late-arriving rows.

    Reports that need both issues and KPIs set ``save_events`` to materialize the events and merge the feeds only once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, save_events: bool = False
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.save_events = save_events

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def reference(self) -> ReferenceData:
        return read_reference_data(self.spark, self.folder)

    @cached_property
    def staged(self) -> DataFrame:
        return self._all_rows

    @cached_property
    def roster(self) -> DataFrame:
        return stage_feeds({ROSTER: self.table(ROSTER)})

    @cached_property
    def periods(self) -> list[str]:
        return list_event_periods(self.staged)

    @property
    def newest_period(self) -> str | None:
        return max(self.periods, default=None)

    @cached_property
    def events(self) -> DataFrame:
        return build_events(self.staged)

    @cached_property
    def lean_events(self) -> DataFrame:
        """Events with free text masked. Do not use their names, specialties, owners or findings."""
        events = self._build_lean_events()
        if self.save_events:
            return written(
                events.select(*get_scope_columns(events), *EVENT_STATE_COLUMNS),
                scratch_path(self.spark, "events"),
            )
        return events

    @cached_property
    def issues(self) -> DataFrame:
        return issue_log(
            self.staged, self.lean_events if self.save_events else None, self.reference
        )

    @cached_property
    def snapshots(self) -> DataFrame:
        return compute_kpi_snapshots(self.lean_events, stored=self.save_events)

    @cached_property
    def variance(self) -> DataFrame:
        return with_variance(self.snapshots)

    @cached_property
    def _all_rows(self) -> DataFrame:
        """Staged rows from all feeds. Also limits the session's input split size for the downstream shuffle."""
        limit_split_size(self.spark)
        return stage_feeds(read_feeds(self.spark, self.folder))

    def _build_lean_events(self) -> DataFrame:
        return build_events(mask_free_text(self.staged))


class RunInputs(Inputs):
    """Point-in-time inputs for each successful run in ``refresh_runs``, using the rows landed as of its start."""

    @cached_property
    def logged_runs(self) -> DataFrame:
        return self.table("refresh_runs")

    @cached_property
    def successful_runs(self) -> DataFrame:
        return runs.successful_runs(self.logged_runs)

    @cached_property
    def current_runs(self) -> DataFrame:
        return runs.current_runs(self.logged_runs)

    @cached_property
    def staged(self) -> DataFrame:
        return runs.rows_seen_by(self.replayed_runs, self._all_rows)

    @cached_property
    def issues(self) -> DataFrame:
        return self.issues_of(self.replayed_runs)

    def issues_of(self, selected_runs: DataFrame) -> DataFrame:
        """Build the issue log for the selected runs only."""
        events = (
            runs.filter_by_runs(self.lean_events, selected_runs)
            if self.save_events
            else None
        )
        visible_rows = runs.filter_visible_to_any_run(selected_runs, self._all_rows)
        return issue_log(
            visible_rows,
            events,
            self.reference,
            per_run=partial(runs.rows_seen_by, selected_runs),
        )

    @property
    def replayed_runs(self) -> DataFrame:
        return self.successful_runs

    @cached_property
    def saved_snapshots(self) -> DataFrame:
        """Materialized ``snapshots``, for reports that read them more than once."""
        return materialize(self.snapshots)

    @cached_property
    def variance(self) -> DataFrame:
        return runs.compute_variance_as_of_run(
            self.snapshots, runs.build_run_history(self.successful_runs)
        )

    def _build_lean_events(self) -> DataFrame:
        masked_rows = mask_free_text(
            runs.filter_visible_to_any_run(self.replayed_runs, self._all_rows)
        )
        return build_events(
            masked_rows,
            gathering=ShuffleStrategy.of(
                masked_rows, partial(runs.rows_seen_by, self.replayed_runs)
            ),
        )


class CurrentRunInputs(RunInputs):
    """Inputs limited to each period's current run, for reports that do not need run history."""

    @property
    def replayed_runs(self) -> DataFrame:
        return self.current_runs


def empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory and configure the session for loading it."""
    limit_split_size(spark)
    enable_concurrent_writers(spark)
    return Warehouse(spark, scratch_path(spark, "warehouse"))
