"""Run the monthly refresh from delivered files or from staged rows.

The period is a column, so one month and ten years take the same few Spark jobs, and the results match
refreshing each month in chronological order. Each entry point returns the ledger rows of its runs.
Refreshes can run concurrently, even across processes: they share only the warehouse and the published folder.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyward.config import DEFAULTS, ROSTER, Settings
from tallyward.functions.sql import is_in, switch, string_array
from tallyward.keys import PERIOD
from tallyward.operators.runs import RUNNING, successful_runs, with_row_counts
from tallyward.operators.staging import list_event_periods
from tallyward.plans.load import RunLoader
from tallyward.plans.publish import (
    build_all_outputs,
    complete_pending_publications,
    load_run_facts,
)
from tallyward.rules import ReferenceData
from tallyward.runtime import scratch_folder, written
from tallyward.sinks.published import PublishedFolder
from tallyward.sources.drops import plan_refresh
from tallyward.sources.feed_files import build_file_manifest, stage_files
from tallyward.sources.large_csv import decode_files_of_any_size
from tallyward.store.ledger import RunAttempt, RunFailure
from tallyward.store.warehouse import Warehouse

_NO_EVENTS_FAILURE = RunFailure("no_events", "The roster has no rows.")


def refresh_from_files(
    warehouse: Warehouse,
    files: DataFrame,
    reference: ReferenceData,
    output_dir: str,
    periods: Sequence[str] | None = None,
    *,
    settings: Settings = DEFAULTS,
    allow_missing: bool = False,
    operator_name: str | None = None,
) -> DataFrame:
    """Refresh the given periods (default: all that have files) and publish the successful ones to ``output_dir``.

    A period fails, without blocking the others, if it is missing a required feed, has an unreadable
    file or has no roster rows. Validation issues never fail a period. Runs succeed only after all their
    outputs are written, and the result lists the output folders in ``output_paths``.
    """
    folder = PublishedFolder(warehouse.spark, output_dir)
    complete_pending_publications(warehouse, folder)
    plan = plan_refresh(files, periods, settings).collect()
    paths = {}
    with (
        scratch_folder(warehouse.spark, "refresh") as scratch,
        warehouse.ledger.attempt(
            [entry[PERIOD] for entry in plan], operator_name
        ) as attempt,
    ):
        if not allow_missing:
            attempt.fail(_check_missing_feeds(plan, settings))
        period_files = files.filter(is_in(PERIOD, attempt.periods))
        chunks = written(
            decode_files_of_any_size(period_files, scratch, settings),
            f"{scratch}/decoded",
        )
        manifest = build_file_manifest(chunks)
        attempt.fail(_check_unusable_deliveries(manifest, attempt.periods))
        if attempt.periods:
            loader = RunLoader(warehouse, attempt.open_runs, settings)
            loaded_files = attempt.assign(manifest.filter("file_state = 'loaded'"))
            tables = loader.load(
                attempt.assign(stage_files(chunks, settings)), reference, loaded_files
            )
            paths = _publish_and_commit(warehouse, attempt, tables, folder)
    return _with_output_paths(attempt.outcome(), paths)


def refresh_from_staged(
    warehouse: Warehouse,
    staged: DataFrame,
    reference: ReferenceData,
    output_dir: str,
    periods: Sequence[str],
    *,
    settings: Settings = DEFAULTS,
    operator_name: str | None = None,
) -> DataFrame:
    """Like ``refresh_from_files``, for staged rows. A period without roster rows fails; other feeds are optional."""
    folder = PublishedFolder(warehouse.spark, output_dir)
    paths = {}
    complete_pending_publications(warehouse, folder)
    with warehouse.ledger.attempt(periods, operator_name) as attempt:
        roster_periods = list_event_periods(attempt.assign(staged))
        attempt.fail(
            {
                period: _NO_EVENTS_FAILURE
                for period in attempt.periods
                if period not in roster_periods
            }
        )
        if attempt.periods:
            tables = RunLoader(warehouse, attempt.open_runs, settings).load(
                attempt.assign(staged), reference
            )
            paths = _publish_and_commit(warehouse, attempt, tables, folder)
    return _with_output_paths(attempt.outcome(), paths)


def backfill(
    warehouse: Warehouse,
    staged: DataFrame,
    reference: ReferenceData,
    first_period: str | None = None,
    last_period: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    operator_name: str | None = None,
) -> DataFrame:
    """Refresh every period in the inclusive range that has roster rows. Other feeds are optional."""
    if first_period is not None:
        staged = staged.filter(F.col(PERIOD) >= first_period)
    if last_period is not None:
        staged = staged.filter(F.col(PERIOD) <= last_period)
    with warehouse.ledger.attempt(list_event_periods(staged), operator_name) as attempt:
        if attempt.periods:
            attempt.succeed(
                RunLoader(warehouse, attempt.open_runs, settings).load(
                    attempt.assign(staged), reference
                )
            )
    return attempt.outcome()


def replay_runs(
    warehouse: Warehouse,
    runs: DataFrame,
    staged: DataFrame,
    reference: ReferenceData,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild a warehouse from a log of past runs, giving each run the rows that had landed by its start time.

    Runs that the ledger already records as finished are skipped.
    """
    warehouse.ledger.reserve_up_to(runs.agg(F.max("run_id")).first()[0] or 0)
    finished = warehouse.ledger.table.read().filter(f"run_status != '{RUNNING}'")
    pending = runs.join(finished.select("run_id"), "run_id", "left_anti")
    loader = RunLoader(
        warehouse, collect_periods_by_run(successful_runs(pending)), settings
    )
    tables = loader.replay(runs, staged, reference)
    warehouse.ledger.adopt(with_row_counts(pending, tables))
    return warehouse.ledger.runs()


def collect_periods_by_run(runs: DataFrame) -> dict[int, str]:
    """Collect a mapping of run id to period. It has one entry per run, regardless of data volume."""
    return dict(runs.select("run_id", PERIOD).collect())


def _publish_and_commit(
    warehouse: Warehouse,
    attempt: RunAttempt,
    tables: Mapping[str, DataFrame],
    folder: PublishedFolder,
) -> dict[str, list[str]]:
    """Write the outputs, mark the runs as successful, and only then make the outputs visible to readers."""
    facts = load_run_facts(warehouse, attempt.results(tables))
    with folder.publishing(
        build_all_outputs(facts), facts.run_ids, facts.store_id
    ) as paths:
        attempt.finish(facts.runs)
    return paths


def _with_output_paths(
    runs: DataFrame, paths: Mapping[str, Sequence[str]]
) -> DataFrame:
    paths_expr = switch(
        PERIOD, {period: string_array(folders) for period, folders in paths.items()}
    )
    return runs.selectExpr(
        "*", f"coalesce({paths_expr}, {string_array([])}) AS output_paths"
    )


def _check_missing_feeds(
    plan: Sequence[Row], settings: Settings
) -> dict[str, RunFailure]:
    required = {feed.name for feed in settings.feeds if feed.required}
    missing: dict[str, list[str]] = {}
    for entry in plan:
        if entry.is_missing and entry.source_file_type in required:
            missing.setdefault(entry[PERIOD], []).append(entry.source_file_type)
    return {
        period: RunFailure("missing_feed", f"No file for {', '.join(feeds)}.")
        for period, feeds in missing.items()
    }


def _check_unusable_deliveries(
    manifest: DataFrame, periods: Sequence[str]
) -> dict[str, RunFailure]:
    failures = dict.fromkeys(periods, _NO_EVENTS_FAILURE)
    file_stats = manifest.groupBy(PERIOD).agg(
        F.expr("count_if(file_state = 'unreadable') AS unreadable"),
        F.expr("min(concat(source_file_name, ': ', problem)) AS first_problem"),
        F.expr(f"count_if(source_file_type = '{ROSTER}' AND row_count > 0) AS rosters"),
    )
    for period, unreadable_count, first_error, roster_count in file_stats.collect():
        if unreadable_count:
            failures[period] = RunFailure(
                "unreadable_file",
                f"{unreadable_count} unreadable file(s), first {first_error}",
            )
        elif roster_count:
            del failures[period]
    return failures
