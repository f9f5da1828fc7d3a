"""Reports on the transformation of feed rows into events, and on the resulting events."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.keys import PERIOD
from tallyward.operators import queues
from tallyward.operators.events import (
    EVENT_COLUMNS,
    merge_feed_records,
    deduplicate_feeds,
    classify_row_dispositions,
)
from tallyward.operators.reconciliation import reconcile_sources, reconcile_population
from tallyward.queries.inputs import Inputs


def staged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three feeds cleaned and combined into one table with typed dates and row lineage."""
    return Inputs(spark, folder).staged


def source_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each feed by provider, market and month, then merge the feeds by field precedence."""
    return merge_feed_records(deduplicate_feeds(Inputs(spark, folder).staged))


def event_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly work item for each provider and market, with completion, backlog, SLA and quality flags."""
    return Inputs(spark, folder).events.select(PERIOD, *EVENT_COLUMNS)


def row_disposition(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each row as used, superseded or not on the roster, to explain why there are fewer events than rows."""
    return classify_row_dispositions(Inputs(spark, folder).staged)


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each file's row count with the events it contributed to."""
    inputs = Inputs(spark, folder)
    return reconcile_sources(inputs.staged, inputs.lean_events)


def population_tie_out(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw row counts with completed and flagged events, per feed and in total for each month."""
    return reconcile_population(source_reconciliation(spark, folder))


def event_drilldown(
    spark: SparkSession,
    folder: str,
    market: str = queues.NO_FILTER,
    team: str = queues.NO_FILTER,
) -> DataFrame:
    """Return work items with a readable status and Yes/No flags, optionally filtered by market or team."""
    return queues.build_drilldown(Inputs(spark, folder).events, market, team)


def latest_provider_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each provider across all months and markets."""
    return queues.get_latest_provider_states(Inputs(spark, folder).events)


def queue_aging_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Group open work items into age buckets by month, market and team, with SLA compliance."""
    inputs = Inputs(spark, folder)
    return queues.compute_queue_aging(inputs.lean_events, inputs.table("ref_teams"))


def open_queue_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 oldest open work items for each month."""
    return queues.get_oldest_open_items(Inputs(spark, folder).events)


def events_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily and year-to-date event counts, including days with no events."""
    inputs = Inputs(spark, folder)
    return queues.count_daily_events(inputs.lean_events, inputs.periods)
