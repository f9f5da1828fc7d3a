"""Generate draft commentary with a text model, and publish the drafts and their review state.

Drafting runs as a separate job after the refresh, and model failures are recorded rather than
raised, so they never block a period's reporting.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyward.functions.sql import literal, string_array
from tallyward.keys import PERIOD, collect_periods
from tallyward.models.text import TextModel
from tallyward.operators.commentary import commentary_payloads
from tallyward.operators.issue_reports import count_issues_by_type
from tallyward.operators.ranking import top_n_per_group
from tallyward.plans.publish import PeriodFacts
from tallyward.runtime import map_batches, utc_now
from tallyward.sinks.formats import json_format, text_format
from tallyward.sinks.parts import OutputSpec, hash_bucket_expr, count_rows_by_period
from tallyward.sinks.published import PublishedFolder
from tallyward.store.drafts import REVIEW_SUMMARY_COLUMNS, DraftStore

INSTRUCTIONS = """Write commentary for a monthly provider-operations review from the JSON document you are given.
Use only figures that it contains, keep it short, and say where a person should check before relying on it.
Answer with one JSON object: the string executive_summary and the string arrays positive_callouts, risks,
actions and review_cautions."""


def draft_commentary(
    facts: PeriodFacts, model: TextModel, store: DraftStore
) -> DataFrame:
    """Call ``model`` once per run, store its responses for review and return their outcomes."""
    last_draft_id = store.last_draft_id()
    raw_responses = map_batches(
        _build_prompts(facts, last_draft_id).repartition(
            store.spark.sparkContext.defaultParallelism, "draft_id"
        ),
        partial(_call_model, model.complete),
        "draft_id bigint, run_id bigint, prompt_payload_json string, response_json string, error_message string",
    )
    responses = raw_responses.selectExpr(
        "*",
        f"{literal(model.provider)} AS model_provider",
        f"{literal(model.name)} AS model_name",
        f"{literal(utc_now())} AS created_at",
    )
    store.add_responses(responses, facts.runs)
    return store.outcomes().filter(f"draft_id > {last_draft_id}")


def draft_from_recorded_responses(
    facts: PeriodFacts, recorded_responses: DataFrame, store: DraftStore
) -> DataFrame:
    """Like ``draft_commentary``, but use per-run ``recorded_responses`` from a batch service or an earlier session.

    A call with an error counts as failed even if it returned a response. A run with no recorded response is unanswered.
    """
    last_draft_id = store.last_draft_id()
    responses = recorded_responses.withColumnsRenamed(
        {"call_error": "error_message", "replied_at": "created_at"}
    )
    store.add_responses(
        _build_prompts(facts, last_draft_id).join(responses, "run_id", "left"),
        facts.runs,
    )
    return store.outcomes().filter(f"draft_id > {last_draft_id}")


def write_review_states(store: DraftStore, output_dir: str) -> DataFrame:
    """Write the review state of all drafts as JSON, partitioned by period, and return it."""
    states = store.current(with_texts=False).select(*REVIEW_SUMMARY_COLUMNS)
    row_counts = count_rows_by_period(store.drafts.read().filter("review_count = 0"))
    output = OutputSpec(
        "commentary_review.json",
        states,
        json_format(REVIEW_SUMMARY_COLUMNS),
        hash_bucket_expr(row_counts),
    )
    PublishedFolder(store.spark, f"{output_dir}/reviews").publish(
        [output], list(row_counts)
    )
    return states


def write_latest_drafts(store: DraftStore, output_dir: str) -> None:
    """Write each period's latest draft as text, and as JSON with its payload and response."""
    drafts = store.drafts.read().filter("review_count = 0")
    latest_drafts = top_n_per_group(drafts, [PERIOD], "draft_id DESC", 1, "recency")
    exchange_format = json_format(
        ["draft_id", "run_id", PERIOD, "prompt_payload_json", "response_json"]
    )
    formats = {
        "commentary_draft.txt": text_format("draft_text"),
        "commentary_exchange.json": exchange_format,
    }
    outputs = [
        OutputSpec(name, latest_drafts, file_format)
        for name, file_format in formats.items()
    ]
    PublishedFolder(store.spark, f"{output_dir}/drafts").publish(
        outputs, collect_periods(drafts)
    )


def _build_prompts(facts: PeriodFacts, last_draft_id: int) -> DataFrame:
    payloads = commentary_payloads(
        facts.snapshots, facts.forecasts, count_issues_by_type(facts.issues)
    )
    return (
        payloads.selectExpr(
            PERIOD,
            f"{last_draft_id} + array_position({string_array(facts.periods)}, {PERIOD}) AS draft_id",
            "to_json(struct(*), map('ignoreNullFields', 'false')) AS prompt_payload_json",
        )
        .join(facts.runs.select("run_id", PERIOD), PERIOD)
        .select("draft_id", "run_id", "prompt_payload_json")
    )


def _call_model(
    complete: Callable[[str, str], str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        responses, errors = [], []
        for payload in batch["prompt_payload_json"].to_pylist():
            try:
                response, error = (
                    pa.scalar(complete(INSTRUCTIONS, payload), pa.string()).as_py(),
                    None,
                )
            except Exception as exc:
                response, error = None, f"{type(exc).__name__}: {exc}"
            responses.append(response)
            errors.append(error)
        with_responses = batch.append_column(
            "response_json", pa.array(responses, pa.string())
        )
        yield with_responses.append_column(
            "error_message", pa.array(errors, pa.string())
        )
