"""Compute and write the warehouse tables for any number of runs in one batch.

Each large table is written once and read back by downstream steps. This truncates the lineage, so
losing an executor costs only one task, and lets each step read only the columns it needs.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.config import DEFAULTS, Settings
from tallyward.functions.sql import is_in, literal
from tallyward.keys import PERIOD
from tallyward.operators.dimensions import (
    with_event_keys,
    with_forecast_keys,
    with_snapshot_keys,
)
from tallyward.operators.events import build_events
from tallyward.operators.gathering import ShuffleStrategy, PerRunTransform, uncopied
from tallyward.operators.kpis import compute_kpi_snapshots
from tallyward.operators.runs import (
    RUN_COUNT_COLUMNS,
    compute_forecasts_as_of_run,
    rows_seen_by,
    build_run_history,
    source_files,
    compute_variance_as_of_run,
)
from tallyward.operators.validation import issue_log
from tallyward.rules import ReferenceData
from tallyward.runtime import run_concurrently, create_local_df, materialize, utc_now
from tallyward.store.table import Table
from tallyward.store.warehouse import Warehouse


class RunLoader:
    """Writes the tables for ``runs``, a mapping of run id to period. The caller must update the ledger."""

    def __init__(
        self,
        warehouse: Warehouse,
        runs: Mapping[int, str],
        settings: Settings = DEFAULTS,
    ) -> None:
        self.warehouse = warehouse
        self.runs = dict(runs)
        self.settings = settings
        self._now = F.expr(literal(utc_now()))

    def load(
        self,
        staged: DataFrame,
        reference: ReferenceData,
        files: DataFrame | None = None,
    ) -> dict[str, DataFrame]:
        """Write the staged rows and all derived tables, and return them keyed by ledger count column.

        If ``files`` is omitted, the source files are inferred from the staged rows.
        """
        staged, history = run_concurrently(
            self.warehouse.spark, lambda: self.store_staged(staged), self.history
        )
        return self._derive(staged, staged, uncopied, history, reference, files)

    def replay(
        self, run_log: DataFrame, staged: DataFrame, reference: ReferenceData
    ) -> dict[str, DataFrame]:
        """Like ``load``, but give each run only the rows that had landed by its start time in ``run_log``.

        The latest run of a period contains all rows of the earlier runs, so its stored rows are reused for them.
        """
        runs = run_log.filter(is_in("run_id", self.runs))
        per_run = partial(rows_seen_by, runs)
        stored, history, latest_runs = run_concurrently(
            self.warehouse.spark,
            lambda: self.store_staged(per_run(staged)),
            self.history,
            runs.groupBy(PERIOD)
            .agg(F.expr("max_by(run_id, run_started_at) AS run_id"), F.count("*"))
            .collect,
        )
        if sum(entry_count for _, _, entry_count in latest_runs) > len(self.runs):
            # A run with duplicate log entries has duplicate rows, so they cannot be reused for other runs.
            return self._derive(stored, stored, uncopied, history, reference)
        shared = stored.filter(
            is_in("run_id", [run.run_id for run in latest_runs])
        ).drop("run_id")
        return self._derive(stored, shared, per_run, history, reference)

    def history(self) -> DataFrame:
        """Map each run to the runs that supply its prior values, either already stored or in this batch."""
        batch_runs = [
            {"run_id": run_id, PERIOD: period} for run_id, period in self.runs.items()
        ]
        stored_runs = self.warehouse.ledger.successful().select("run_id", PERIOD)
        all_runs = stored_runs.union(
            create_local_df(self.warehouse.spark, batch_runs, stored_runs.schema)
        )
        return materialize(
            build_run_history(all_runs).filter(is_in("run_id", self.runs))
        )

    def store_staged(self, staged: DataFrame) -> DataFrame:
        """Write the staged rows. Rows that did not come from files have no raw payload."""
        return self._store(self.warehouse.staged, self.warehouse.staged.padded(staged))

    def store_source_files(self, files: DataFrame) -> DataFrame:
        return self._store(
            self.warehouse.source_files, files.withColumn("loaded_at", self._now)
        )

    def store_events(
        self, staged: DataFrame, per_run: PerRunTransform = uncopied
    ) -> DataFrame:
        # Stored events have no owner, so null it out to keep it out of the deduplication shuffle.
        rows = staged.withColumn("owner_name", F.expr("string(NULL)"))
        events = build_events(rows, self.settings, ShuffleStrategy.of(rows, per_run))
        return self._store(self.warehouse.events, with_event_keys(events))

    def store_issues(self, issues: DataFrame) -> DataFrame:
        return self._store(
            self.warehouse.issues, issues.withColumn("created_at", self._now)
        )

    def store_snapshots(self, variance: DataFrame) -> DataFrame:
        return self._store(self.warehouse.snapshots, with_snapshot_keys(variance))

    def store_forecasts(self, forecasts: DataFrame) -> DataFrame:
        return self._store(self.warehouse.forecasts, with_forecast_keys(forecasts))

    def store_kpis(self, events: DataFrame, history: DataFrame) -> list[DataFrame]:
        """Write snapshots and forecasts. Earlier months are read from stored snapshots, not recomputed from events."""
        new_snapshots = compute_kpi_snapshots(events, stored=True)
        existing_snapshots = self.warehouse.snapshots.read().filter(
            f"NOT {is_in('run_id', self.runs)}"
        )
        all_snapshots = materialize(
            new_snapshots.union(existing_snapshots.select(*new_snapshots.columns))
        )
        return run_concurrently(
            self.warehouse.spark,
            lambda: self.store_snapshots(
                compute_variance_as_of_run(all_snapshots, history)
            ),
            lambda: self.store_forecasts(
                compute_forecasts_as_of_run(all_snapshots, history, self.settings)
            ),
        )

    def extend_dimensions(
        self, events: DataFrame, markets: DataFrame | None, teams: DataFrame
    ) -> None:
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.add_markets(events, markets),
            lambda: self.warehouse.add_teams(events, teams),
            lambda: self.warehouse.add_dates(events),
            self.warehouse.add_kpis,
        )

    def _derive(
        self,
        staged: DataFrame,
        shared: DataFrame,
        per_run: PerRunTransform,
        history: DataFrame,
        reference: ReferenceData,
        files: DataFrame | None = None,
    ) -> dict[str, DataFrame]:
        """Write the tables derived from the stored ``staged`` rows, which are ``per_run`` applied to ``shared``."""
        spark = self.warehouse.spark
        events, files = run_concurrently(
            spark,
            lambda: self.store_events(shared, per_run),
            lambda: self.store_source_files(
                source_files(staged) if files is None else files
            ),
        )
        issues, (snapshots, forecasts), _ = run_concurrently(
            spark,
            lambda: self.store_issues(
                issue_log(shared, events, reference, self.settings, per_run)
            ),
            lambda: self.store_kpis(events, history),
            lambda: self.extend_dimensions(events, reference.markets, reference.teams),
        )
        return dict(
            zip(
                RUN_COUNT_COLUMNS,
                (files, staged, events, issues, snapshots, forecasts),
                strict=True,
            )
        )

    def _store(self, table: Table, df: DataFrame) -> DataFrame:
        table.replace_partitions(df)
        return table.read(reporting_period=set(self.runs.values())).filter(
            is_in("run_id", self.runs)
        )
