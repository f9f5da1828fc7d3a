"""Reports on commentary drafts and their reviews."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.keys import PERIOD
from tallyward.models.text import TEMPLATE_MODEL
from tallyward.plans import drafting
from tallyward.plans.publish import load_current_facts
from tallyward.plans.refresh import replay_runs
from tallyward.queries.inputs import Inputs, empty_warehouse
from tallyward.runtime import scratch_path
from tallyward.store.marts import create_view
from tallyward.store.warehouse import Warehouse

_OUTCOME_COLUMNS = (
    "draft_id",
    "run_id",
    PERIOD,
    "model_name",
    "outcome",
    "review_status",
    "draft_text",
    "error_message",
)


def commentary_drafting(
    spark: SparkSession, folder: str, model: drafting.TextModel = TEMPLATE_MODEL
) -> DataFrame:
    """Generate a draft for each current run and store it for review, or report the model's error."""
    warehouse = _build_replayed_warehouse(Inputs(spark, folder))
    return drafting.draft_commentary(
        load_current_facts(warehouse), model, warehouse.drafts
    ).select(*_OUTCOME_COLUMNS)


def recorded_drafting(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current run's outcome from the recorded model responses: draft, refusal, failure or no response."""
    inputs = Inputs(spark, folder)
    warehouse = _build_replayed_warehouse(inputs)
    responses = inputs.table("model_replies")
    return drafting.draft_from_recorded_responses(
        load_current_facts(warehouse), responses, warehouse.drafts
    ).select(*_OUTCOME_COLUMNS)


def draft_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each model response: stored as a draft with its text, or rejected."""
    outcomes = _build_warehouse_with_drafts(Inputs(spark, folder)).drafts.outcomes()
    return outcomes.select(
        "draft_id",
        "run_id",
        PERIOD,
        "outcome",
        "draft_type",
        "review_status",
        "draft_text",
    )


def draft_review(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all review requests and return each draft's review state, as set by its latest valid request."""
    inputs = Inputs(spark, folder)
    store = _build_warehouse_with_drafts(inputs).drafts
    store.apply_reviews(inputs.table("draft_reviews"))
    return drafting.write_review_states(store, scratch_path(spark, "published"))


def refused_review_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected review requests with their reasons, so that the requesters can be notified."""
    inputs = Inputs(spark, folder)
    store = _build_warehouse_with_drafts(inputs).drafts
    store.apply_reviews(inputs.table("draft_reviews"))
    return store.refused_reviews.read()


def mart_draft_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review state view for all drafts of successful runs, flagging the draft displayed for each run."""
    inputs = Inputs(spark, folder)
    warehouse = _build_warehouse_with_drafts(inputs)
    warehouse.drafts.apply_reviews(inputs.table("draft_reviews"))
    warehouse.ledger.adopt(inputs.table("refresh_runs"))
    return create_view(warehouse, "mart_draft_reviews")


def _build_replayed_warehouse(inputs: Inputs) -> Warehouse:
    warehouse = empty_warehouse(inputs.spark)
    replay_runs(
        warehouse, inputs.table("refresh_runs"), inputs.staged, inputs.reference
    )
    return warehouse


def _build_warehouse_with_drafts(inputs: Inputs) -> Warehouse:
    warehouse = empty_warehouse(inputs.spark)
    warehouse.drafts.add_responses(
        inputs.table("draft_responses"), inputs.table("refresh_runs")
    )
    return warehouse
