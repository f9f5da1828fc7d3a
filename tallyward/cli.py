"""Command-line interface for running jobs from a shell or a scheduler."""

import json
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallyward.catalog import KPIS
from tallyward.config import DEFAULTS, Settings
from tallyward.functions.sql import is_in
from tallyward.keys import PERIOD, checked_period
from tallyward.models.text import TEMPLATE_MODEL
from tallyward.operators.drafts import REVIEW_DECISIONS
from tallyward.operators.runs import FAILED, successful_runs
from tallyward.operators.staging import stage_feeds
from tallyward.plans import drafting, intake, publish, refresh
from tallyward.plans.audit_workbook import publish_workbooks
from tallyward.plans.catch_up import catch_up
from tallyward.plans.handover import HandoverFolder, hand_over
from tallyward.plans.review import PAGES, OperatingReview
from tallyward.plans.sql_model import publish_model
from tallyward.plans.verification import verify_store
from tallyward.queries.directory import discover_reports
from tallyward.rules import RULES
from tallyward.runtime import build_session, materialize
from tallyward.sinks.database import JdbcDatabase
from tallyward.sinks.published import PublishedFolder
from tallyward.sources.drops import plan_refresh, read_landing_files
from tallyward.sources.tables import read_feeds, read_reference_data, read_table
from tallyward.storage import is_accessible_from_tasks
from tallyward.store.warehouse import BLOCKED, Warehouse
from tallyward.streaming.arrivals import ArrivalMonitor
from tallyward.streaming.events import EventUpsert
from tallyward.streaming.files import LandingFolderIngest, FileIngest
from tallyward.streaming.job import StreamJob
from tallyward.streaming.kpis import KpiMaintenance
from tallyward.streaming.reviews import ReviewStream
from tallyward.streaming.validation import RowValidation


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a refresh recorded a failed run or an integrity check failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.command(build_session(), args) or 0


def show_config(spark: SparkSession, args: Namespace) -> None:
    """Print the effective settings, KPI definitions and validation rules."""
    catalogs = {
        "kpis": {kpi.code: kpi.formula_text for kpi in KPIS},
        "rules": [asdict(rule) for rule in RULES],
    }
    print(
        json.dumps(
            {"spark_version": spark.version, **asdict(args.settings), **catalogs},
            indent=2,
        )
    )


def plan(spark: SparkSession, args: Namespace) -> None:
    """List the available and missing landing files for each period and feed."""
    _save_or_show(
        plan_refresh(
            read_landing_files(spark, args.drops, args.periods),
            args.periods,
            args.settings,
        ),
        args,
    )


def precheck(spark: SparkSession, args: Namespace) -> None:
    """Validate landing files and log their issues without running a refresh. Reference data is optional."""
    reference_data = (
        read_reference_data(spark, args.reference) if args.reference else None
    )
    files_df = read_landing_files(spark, args.drops, args.periods)
    _save_or_show(
        intake.precheck_files(
            files_df, args.report, args.periods, reference_data, args.settings
        ),
        args,
    )


def refresh_drops(spark: SparkSession, args: Namespace) -> int:
    """Refresh periods from landing files and publish the results."""
    warehouse = Warehouse(spark, args.store)
    runs_df = refresh.refresh_from_files(
        warehouse,
        read_landing_files(spark, args.drops, args.periods),
        read_reference_data(spark, args.tables),
        args.published,
        args.periods,
        settings=args.settings,
        allow_missing=args.allow_missing,
        operator_name=args.operator,
    )
    if args.model:
        _draft_emails(warehouse, successful_runs(runs_df), args)
    _save_or_show(runs_df, args)
    return int(not runs_df.filter(f"run_status = '{FAILED}'").isEmpty())


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a range of periods from the feed tables."""
    runs_df = refresh.backfill(
        Warehouse(spark, args.store),
        stage_feeds(read_feeds(spark, args.tables), args.settings),
        read_reference_data(spark, args.tables),
        args.first,
        args.last,
        settings=args.settings,
        operator_name=args.operator,
    )
    _save_or_show(runs_df, args)


def catch_up_store(spark: SparkSession, args: Namespace) -> None:
    """Refresh only the periods made stale by late-arriving rows."""
    staged_df = stage_feeds(read_feeds(spark, args.tables), args.settings)
    _save_or_show(
        catch_up(
            Warehouse(spark, args.store),
            staged_df,
            read_reference_data(spark, args.tables),
            args.settings,
        ),
        args,
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse by replaying the run log."""
    staged_df = stage_feeds(read_feeds(spark, args.tables), args.settings)
    run_log_df = read_table(spark, args.tables, "refresh_runs")
    reference_data = read_reference_data(spark, args.tables)
    _save_or_show(
        refresh.replay_runs(
            Warehouse(spark, args.store),
            run_log_df,
            staged_df,
            reference_data,
            args.settings,
        ),
        args,
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Incrementally stage the landing files that arrived since the last ingest."""
    if is_accessible_from_tasks(spark, args.drops):
        job = LandingFolderIngest(
            spark, args.root, args.drops, args.periods, args.settings
        )
        _run_streaming_job(job, job.ticks(), args)
    else:
        files_df = read_landing_files(spark, args.drops, args.periods, streaming=True)
        _run_streaming_job(FileIngest(spark, args.root, args.settings), files_df, args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update issues, events, KPIs or arrival counts from new rows in the feed tables."""
    job_factories = {
        "issues": lambda: RowValidation(
            spark, args.root, read_reference_data(spark, args.tables), args.settings
        ),
        "events": lambda: EventUpsert(spark, args.root, args.settings),
        "kpis": lambda: KpiMaintenance(spark, args.root, args.settings),
        "arrivals": lambda: ArrivalMonitor(spark, args.root),
    }
    _run_streaming_job(
        job_factories[args.job](),
        stage_feeds(read_feeds(spark, args.tables, streaming=True), args.settings),
        args,
    )


def stream_reviews(spark: SparkSession, args: Namespace) -> None:
    """Apply review requests as they arrive in the draft_reviews table."""
    _run_streaming_job(
        ReviewStream(spark, args.store),
        read_table(spark, args.tables, "draft_reviews", streaming=True),
        args,
    )


def publish_files(spark: SparkSession, args: Namespace) -> None:
    """Republish the exports, evidence, commentary and report pack for current runs."""
    facts = publish.load_current_facts(Warehouse(spark, args.store), args.periods)
    print(
        *publish.publish(
            facts, PublishedFolder(spark, args.published)
        ).folders.values(),
        sep="\n",
    )


def workbooks(spark: SparkSession, args: Namespace) -> None:
    """Export the audit reports for current runs as XLSX workbooks and list their paths."""
    facts = publish.load_current_facts(Warehouse(spark, args.store), args.periods)
    _save_or_show(
        publish_workbooks(
            facts, PublishedFolder(spark, f"{args.published}/workbooks")
        ).select(PERIOD, "path"),
        args,
    )


def list_files(spark: SparkSession, args: Namespace) -> None:
    """List the current files in a published folder with their record counts and hashes."""
    _save_or_show(
        HandoverFolder(spark, args.published).current(args.periods).files(), args
    )


def verify_files(spark: SparkSession, args: Namespace) -> int:
    """List the current published files that are missing or were modified after they were written."""
    damaged_files_df = materialize(
        HandoverFolder(spark, args.published).current(args.periods).damaged_files()
    )
    _save_or_show(damaged_files_df, args)
    return int(not damaged_files_df.isEmpty())


def verify(spark: SparkSession, args: Namespace) -> int:
    """Reconcile the stored facts of one or all runs against their source rows, and block runs that do not match."""
    run_ids = None if args.run_id is None else [args.run_id]
    reference_data = read_reference_data(spark, args.tables)
    results_df = verify_store(
        Warehouse(spark, args.store), reference_data, run_ids, args.settings
    )
    _save_or_show(results_df, args)
    return int(not results_df.filter(is_in("trust_status", [BLOCKED])).isEmpty())


def hand_over_months(spark: SparkSession, args: Namespace) -> None:
    """Publish current runs to one folder per month and list every file with its hash."""
    _save_or_show(
        hand_over(
            publish.load_current_facts(Warehouse(spark, args.store), args.periods),
            args.published,
        ),
        args,
    )


def publish_sql(spark: SparkSession, args: Namespace) -> None:
    """Publish successful runs and their facts, dimensions and marts to a SQL database."""
    warehouse = Warehouse(spark, args.store)
    periods_by_run = refresh.collect_periods_by_run(warehouse.ledger.successful())
    run_ids = [
        run_id
        for run_id, period in periods_by_run.items()
        if args.periods is None or period in args.periods
    ]
    publish_model(warehouse, JdbcDatabase.from_session(spark), run_ids)


def draft(spark: SparkSession, args: Namespace) -> None:
    """Generate draft commentary with a text model for current runs or a specific earlier run."""
    warehouse = Warehouse(spark, args.store)
    runs_df = warehouse.ledger.current()
    if args.run_id is not None:
        runs_df = warehouse.ledger.successful().filter(is_in("run_id", [args.run_id]))
    outcomes_df = _draft_emails(
        warehouse,
        (
            runs_df
            if args.periods is None
            else runs_df.filter(is_in(PERIOD, args.periods))
        ),
        args,
    )
    _save_or_show(
        outcomes_df.select("draft_id", "run_id", PERIOD, "outcome", "error_message"),
        args,
    )


def review_draft(spark: SparkSession, args: Namespace) -> None:
    """Approve or reject a draft."""
    draft_store = Warehouse(spark, args.store).drafts
    draft_store.review(args.draft_id, args.by, args.status, args.notes)
    drafting.write_review_states(draft_store, args.published)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show one page of a period's operating review."""
    warehouse = Warehouse(spark, args.store)
    review = OperatingReview(
        warehouse, args.published, args.period, args.market, args.team, args.feed
    )
    _save_or_show(getattr(review, args.page)(), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report, such as kpi_variance, on the input tables."""
    _save_or_show(discover_reports()[args.name](spark, args.tables), args)


def _draft_emails(
    warehouse: Warehouse, runs_df: DataFrame, args: Namespace
) -> DataFrame:
    facts = publish.load_run_facts(warehouse, warehouse.usable(runs_df))
    outcomes_df = drafting.draft_commentary(
        facts, args.model or TEMPLATE_MODEL, warehouse.drafts
    )
    drafting.write_latest_drafts(warehouse.drafts, args.published)
    return outcomes_df


def _run_streaming_job(job: StreamJob, source_df: DataFrame, args: Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {}
    job.start(source_df, **trigger).awaitTermination()


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show_rows, truncate=False)


_OPTIONS = {
    "name": {
        "choices": sorted(discover_reports()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "page": {"choices": PAGES},
    "job": {"choices": ("issues", "events", "kpis", "arrivals")},
    "--drops": {
        "required": True,
        "help": "folder with one YYYY-MM folder of files per period",
    },
    "--tables": {
        "required": True,
        "help": "folder of Parquet input and reference tables",
    },
    "--reference": {
        "help": "folder of Parquet reference tables (default: apply only the rules that need none)"
    },
    "--report": {
        "required": True,
        "help": "folder for the issues and the list of unreadable files",
    },
    "--store": {"required": True, "help": "root folder of the reporting store"},
    "--published": {"required": True, "help": "folder of published files"},
    "--root": {
        "required": True,
        "help": "folder for this streaming job's tables and progress",
    },
    "--every": {
        "help": "keep running at an interval such as '10 minutes' (default: catch up and stop)"
    },
    "--settings": {
        "type": Settings.from_file,
        "default": DEFAULTS,
        "help": "YAML file of settings",
    },
    "--period": {"type": checked_period, "required": True},
    "--periods": {"type": checked_period, "nargs": "+", "help": "default: all"},
    "--first": {"type": checked_period},
    "--last": {"type": checked_period},
    "--allow-missing": {
        "action": "store_true",
        "help": "refresh even if a required feed has no file",
    },
    "--operator": {"help": "name to record in the ledger"},
    "--model": {
        "type": pkgutil.resolve_name,
        "help": "package.module:NAME of the TextModel that drafts commentary",
    },
    "--run-id": {"type": int},
    "--draft-id": {"type": int, "required": True},
    "--by": {"required": True, "help": "who decided"},
    "--status": {"required": True, "choices": REVIEW_DECISIONS},
    "--notes": {},
    "--market": {},
    "--team": {},
    "--feed": {},
}
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], int | None], str]] = {
    "show-config": (show_config, "--settings"),
    "plan": (plan, "--drops --periods --settings"),
    "precheck": (precheck, "--drops --report --periods --reference --settings"),
    "refresh": (
        refresh_drops,
        "--drops --tables --store --published --periods --allow-missing --operator --model --settings",
    ),
    "backfill": (backfill, "--tables --store --first --last --operator --settings"),
    "catch-up": (catch_up_store, "--tables --store --settings"),
    "replay": (replay, "--tables --store --settings"),
    "ingest": (ingest, "--drops --root --periods --every --settings"),
    "stream": (stream, "job --tables --root --every --settings"),
    "stream-reviews": (stream_reviews, "--tables --store --every"),
    "publish": (publish_files, "--store --published --periods"),
    "workbooks": (workbooks, "--store --published --periods"),
    "files": (list_files, "--published --periods"),
    "verify-files": (verify_files, "--published --periods"),
    "verify": (verify, "--tables --store --run-id --settings"),
    "hand-over": (hand_over_months, "--store --published --periods"),
    "publish-sql": (publish_sql, "--store --periods"),
    "draft": (draft, "--store --published --periods --run-id --model"),
    "review-draft": (
        review_draft,
        "--store --published --draft-id --by --status --notes",
    ),
    "show": (show, "page --store --published --period --market --team --feed"),
    "report": (report, "name --tables"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tallyward", description=__doc__)
    parser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show-rows",
        type=int,
        default=100,
        help="how many rows to show (default: 100)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        command_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        command_parser.set_defaults(command=command)
        for option in options.split():
            command_parser.add_argument(option, **_OPTIONS[option])
    return parser
