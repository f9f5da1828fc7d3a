"""Reports on providers and their work items across months."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.sql import is_in
from tallyward.keys import PERIOD
from tallyward.operators import history, providers
from tallyward.operators.findings import build_audit_findings
from tallyward.operators.outlook import project_backlog
from tallyward.queries.inputs import Inputs
from tallyward.runtime import scratch_path
from tallyward.store.spells import StatusIntervalHistory


def roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect roster listings that were added, removed or changed month over month."""
    inputs = Inputs(spark, folder)
    return history.detect_listing_changes(inputs.events, inputs.periods)


def work_item_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each work item's status and team history (SCD Type 2), merging in the latest month incrementally."""
    inputs = Inputs(spark, folder)
    status_history = StatusIntervalHistory(spark, scratch_path(spark, "spells"))
    status_history.load(inputs.lean_events.filter(is_in(PERIOD, inputs.periods[:-1])))
    if inputs.newest_period:
        status_history.merge_month(inputs.lean_events, inputs.newest_period)
    return status_history.read(inputs.newest_period)


def backlog_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each market's change in open backlog into new, reopened, completed and dropped work items."""
    inputs = Inputs(spark, folder)
    return history.roll_backlog_forward(inputs.lean_events, inputs.periods)


def backlog_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Project each market's backlog burn-down over twelve months, assuming historical transition rates hold."""
    inputs = Inputs(spark, folder)
    return project_backlog(inputs.lean_events, inputs.newest_period)


def audit_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Track each failed directory audit until the listing next passes, with its duration and overdue status."""
    return build_audit_findings(Inputs(spark, folder).staged)


def provider_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each provider's sites with normalized phone numbers and addresses."""
    return providers.build_provider_sites(Inputs(spark, folder).roster)


def practice_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group providers by shared phone numbers so that outreach can contact each network once."""
    return providers.find_phone_networks(Inputs(spark, folder).roster)


def npi_repair_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Match each invalid NPI to known providers whose NPI differs by a single typo."""
    inputs = Inputs(spark, folder)
    return providers.find_npi_repair_candidates(
        inputs.staged, inputs.table("ref_providers")
    )


def overused_npis(spark: SparkSession, folder: str) -> DataFrame:
    """Find group and placeholder NPIs that make up a large share of a feed and collapse many rows into few events."""
    return providers.find_frequent_npis(Inputs(spark, folder).staged)
