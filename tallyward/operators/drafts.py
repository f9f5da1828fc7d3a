"""Validate LLM-generated commentary drafts and track their required human review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql import Sql, is_in_null_safe
from tallyward.keys import PERIOD
from tallyward.operators.joins import lookup_join
from tallyward.operators.runs import filter_by_runs, successful_runs

DRAFT_TYPE = "monthly_ops_commentary"
PENDING = "pending_review"
REVIEW_DECISIONS = ("approved", "rejected")
REVIEW_STATE_COLUMNS = ("review_status", "reviewer_name", "review_notes", "reviewed_at")
# Maps each optional array field of a response to its heading in the draft text.
SECTION_TITLES = {
    "positive_callouts": "Positive callouts:",
    "risks": "Risks:",
    "actions": "Actions:",
    "review_cautions": "Review cautions:",
}


def validate_responses(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each response, and convert valid (``stored``) responses to drafts pending review.

    A response must be a single JSON object with a string ``executive_summary``, and each field in
    ``SECTION_TITLES`` must be absent or an array of strings. Otherwise the outcome is ``invalid_response``.
    A response with no matching run is ``unknown_run``, regardless of its content.
    """
    section_checks = [
        f"(reply.{name} IS NULL OR {_is_string_array(f'reply.{name}')})"
        for name in SECTION_TITLES
    ]
    is_valid = " AND ".join([_is_string("reply.executive_summary"), *section_checks])
    text_exprs = ", ".join(
        [
            "CAST(reply.executive_summary AS STRING)",
            *(_format_bullets(*entry) for entry in SECTION_TITLES.items()),
        ]
    )
    outcome_expr = f"CASE WHEN {PERIOD} IS NULL THEN 'unknown_run' WHEN {is_valid} THEN 'stored' ELSE 'invalid_response' END"
    return (
        _with_parsed_response(
            lookup_join(
                responses,
                runs.select("run_id", PERIOD),
                ["run_id"],
                spread_by=["draft_id"],
            )
        )
        .selectExpr("*", f"{outcome_expr} AS outcome")
        .selectExpr(
            *responses.columns,
            PERIOD,
            "outcome",
            f"IF(outcome = 'stored', '{DRAFT_TYPE}', NULL) AS draft_type",
            f"IF(outcome = 'stored', '{PENDING}', NULL) AS review_status",
            f"IF(outcome = 'stored', concat_ws('\\n\\n', {text_exprs}), NULL) AS draft_text",
        )
    )


def with_refusals(requests: DataFrame, drafts: DataFrame) -> DataFrame:
    """Deduplicate review requests and add a validation failure ``reason``, which is null for valid requests."""
    known_drafts = drafts.selectExpr("draft_id", "true AS known").distinct()
    reason_expr = f"""CASE
        WHEN NOT {is_in_null_safe("review_status", REVIEW_DECISIONS)} THEN 'bad_status'
        WHEN known IS NULL THEN 'unknown_draft'
    END"""
    joined = lookup_join(
        requests.distinct(), known_drafts, ["draft_id"], spread_by=["review_id"]
    )
    return joined.selectExpr(*requests.columns, f"{reason_expr} AS reason")


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return each draft's latest review, by time then id, and its ``review_count``. Reviews must be valid and distinct."""
    latest_review = "max(struct(reviewed_at, review_id, review_status, reviewer_name, review_notes))"
    return reviews.groupBy("draft_id").agg(
        *(F.expr(f"{latest_review}.{name} AS {name}") for name in REVIEW_STATE_COLUMNS),
        F.expr("count(*) AS review_count"),
    )


def build_review_overview(drafts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the drafts of successful runs with their review state, flagging each run's latest draft for display."""
    latest_ids = filter_by_runs(
        drafts.groupBy("run_id").agg(F.expr("max(draft_id) AS newest_draft_id")),
        successful_runs(runs),
    )
    return lookup_join(
        drafts, latest_ids, ["run_id"], spread_by=["draft_id"], how="inner"
    ).selectExpr(
        "draft_id",
        "run_id",
        PERIOD,
        "draft_type",
        "model_provider",
        "model_name",
        "review_status",
        "reviewer_name",
        "review_notes",
        "created_at",
        "reviewed_at",
        "draft_id = newest_draft_id AS is_newest",
    )


def _with_parsed_response(responses: DataFrame) -> DataFrame:
    """Parse each response into a ``reply`` struct, which is null unless the response is exactly one JSON object.

    Fields are parsed as variants to preserve their JSON types. Spark stops parsing after the first JSON
    value, so the text is parsed both inside an array and inside an object to reject any trailing content.
    """
    fields = ", ".join(
        f"{name}: variant" for name in ("executive_summary", *SECTION_TITLES)
    )
    strict_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "malformed",
    }
    wrapped_json = F.expr("""concat('{"reply":', response_json, '}')""")
    is_single_value = "json_array_length(concat('[', response_json, ']')) = 1"
    parsed = responses.withColumn(
        "parsed",
        F.from_json(
            wrapped_json, f"reply struct<{fields}>, malformed string", strict_options
        ),
    )
    return parsed.selectExpr(
        "*",
        f"IF(parsed.malformed IS NULL AND {is_single_value}, parsed.reply, NULL) AS reply",
    )


def _is_string(value: Sql) -> Sql:
    return f"schema_of_variant({value}) <=> 'STRING'"


def _is_string_array(value: Sql) -> Sql:
    return f"forall(try_cast({value} AS ARRAY<VARIANT>), item -> {_is_string('item')})"


def _format_bullets(section: str, title: str) -> Sql:
    items = f"try_cast(reply.{section} AS ARRAY<STRING>)"
    return f"IF(size({items}) > 0, concat_ws('\\n- ', '{title}', {items}), NULL)"
