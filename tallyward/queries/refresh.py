"""End-to-end refresh jobs, each run against an empty warehouse."""

from contextlib import suppress
from functools import partial, reduce
from threading import Barrier

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.dates import period_end
from tallyward.keys import PERIOD
from tallyward.operators.runs import FAILED, RUN_COUNT_COLUMNS, with_row_counts
from tallyward.plans.catch_up import catch_up
from tallyward.plans.load import RunLoader
from tallyward.plans.refresh import (
    backfill,
    refresh_from_files,
    refresh_from_staged,
    replay_runs,
)
from tallyward.queries.inputs import Inputs, empty_warehouse
from tallyward.runtime import run_concurrently, materialize, scratch_path
from tallyward.store.warehouse import Warehouse

# Rows that land within this many days after the period ends (inclusive) count as on time.
GRACE_DAYS = 5


class SimulatedCrash(Exception):
    """Raised to abort a refresh midway when simulating crash recovery."""


def monthly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly refresh for every period in the source files and return each run's status and row counts."""
    inputs = Inputs(spark, folder)
    output_dir = scratch_path(spark, "published")
    runs = refresh_from_files(
        empty_warehouse(spark), inputs.table("feed_files"), inputs.reference, output_dir
    )
    return runs.select(PERIOD, "run_id", "run_status", "reason", *RUN_COUNT_COLUMNS)


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all months of the feed tables in one job and return the stored row counts per month."""
    inputs = Inputs(spark, folder)
    warehouse = empty_warehouse(spark)
    runs = backfill(warehouse, inputs.staged, inputs.reference)
    snapshots_with_prior = warehouse.snapshots.read().filter(
        "prior_period_value IS NOT NULL"
    )
    runs_with_counts = with_row_counts(
        runs, {"snapshots_with_prior": snapshots_with_prior}
    )
    return runs_with_counts.select(PERIOD, *RUN_COUNT_COLUMNS, "snapshots_with_prior")


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each logged run as a version of its period and return its row counts and ``is_current`` flag."""
    inputs = Inputs(spark, folder)
    runs = replay_runs(
        empty_warehouse(spark),
        inputs.table("refresh_runs"),
        inputs.staged,
        inputs.reference,
    )
    return runs.select("run_id", PERIOD, "run_status", "is_current", *RUN_COUNT_COLUMNS)


def catch_up_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the logged runs, refresh stale months, and return each month's current run and staleness reason, if any."""
    inputs = Inputs(spark, folder)
    warehouse = empty_warehouse(spark)
    replay_runs(
        warehouse, inputs.table("refresh_runs"), inputs.staged, inputs.reference
    )
    catch_up_results = catch_up(warehouse, inputs.staged, inputs.reference)
    runs = (
        warehouse.ledger.current()
        .select(PERIOD, "run_id", *RUN_COUNT_COLUMNS)
        .drop("source_file_count")
    )
    aggregations = {
        "sum(prior_period_value) AS prior_total": warehouse.snapshots,
        "sum(forecast_value) AS forecast_total": warehouse.forecasts,
    }
    for agg_expr, fact_table in aggregations.items():
        runs = runs.join(
            fact_table.read().groupBy("run_id").agg(F.expr(agg_expr)), "run_id", "left"
        )
    return catch_up_results.join(runs.fillna(0), PERIOD)


def refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash, restart and rerun of the latest month's refresh, returning reader-visible counts after each."""
    inputs = Inputs(spark, folder)
    warehouse = empty_warehouse(spark)
    if prior_periods := inputs.periods[:-1]:
        backfill(
            warehouse, inputs.staged, inputs.reference, last_period=prior_periods[-1]
        )

    with suppress(SimulatedCrash), warehouse.ledger.attempt(
        inputs.periods[-1:]
    ) as attempt:
        loader = RunLoader(warehouse, attempt.open_runs)
        loader.store_events(loader.store_staged(attempt.assign(inputs.staged)))
        raise SimulatedCrash("stopped after the events were stored")
    phase_counts = [_capture_reader_view(warehouse, "stopped")]

    for phase in ("restarted", "repeated"):
        backfill(
            warehouse,
            inputs.staged,
            inputs.reference,
            first_period=inputs.newest_period,
        )
        phase_counts.append(_capture_reader_view(warehouse, phase))
    return reduce(DataFrame.union, phase_counts)


def overlapping_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate three concurrent month-end refreshes against a backfilled warehouse and return all of its runs.

    One reruns the second-latest month. The other two refresh the latest month, one from on-time rows and one from all rows.
    """
    inputs = Inputs(spark, folder)
    warehouse = empty_warehouse(spark)
    output_dir = scratch_path(spark, "published")
    staged = inputs.staged
    reference = inputs.reference
    if prior_periods := inputs.periods[:-1]:
        backfill(
            warehouse,
            staged,
            reference,
            last_period=prior_periods[-1],
            operator_name="backfill",
        )
    on_time_rows = staged.filter(
        f"datediff(date(landed_at), {period_end(PERIOD)}) <= {GRACE_DAYS}"
    )
    refresh_args = [("repeat", staged, period) for period in prior_periods[-1:]]
    for period in inputs.periods[-1:]:
        refresh_args += [
            ("on_time", on_time_rows, period),
            ("complete", staged, period),
        ]

    def run_refresh(label: str, rows: DataFrame, period: str) -> None:
        start_barrier.wait()
        refresh_from_staged(
            Warehouse(spark, warehouse.root),
            rows,
            reference,
            output_dir,
            [period],
            operator_name=label,
        )

    start_barrier = Barrier(len(refresh_args) or 1)
    run_concurrently(spark, *(partial(run_refresh, *args) for args in refresh_args))
    totals = (
        warehouse.snapshots.read()
        .groupBy("run_id")
        .agg(F.expr("sum(actual_value) AS actual_total"))
    )
    runs = (
        warehouse.ledger.runs()
        .withColumnRenamed("operator_name", "run_label")
        .join(totals, "run_id", "left")
    )
    return runs.select(
        PERIOD,
        "run_label",
        "run_id",
        "run_status",
        "is_current",
        *RUN_COUNT_COLUMNS,
        "actual_total",
    ).fillna(0)


def _capture_reader_view(warehouse: Warehouse, phase: str) -> DataFrame:
    ledger_records = warehouse.ledger.table.read()
    tables_to_count = {
        "successful_runs": warehouse.ledger.successful(),
        "failed_runs": ledger_records.filter(f"run_status = '{FAILED}'"),
        "visible_events": warehouse.current(warehouse.events),
        "visible_issues": warehouse.current(warehouse.issues),
        "visible_snapshots": warehouse.current(warehouse.snapshots),
        "visible_forecasts": warehouse.current(warehouse.forecasts),
    }
    counts = with_row_counts(
        ledger_records.select(PERIOD).distinct(), tables_to_count, PERIOD
    )
    return materialize(counts.selectExpr(f"'{phase}' AS phase", "*"))
