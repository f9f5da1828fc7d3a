"""Storage for commentary drafts and their reviews. All writes are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.keys import PERIOD
from tallyward.operators.drafts import (
    REVIEW_STATE_COLUMNS,
    validate_responses,
    get_latest_reviews,
    with_refusals,
)
from tallyward.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    spread,
    utc_now,
)
from tallyward.store import schemas
from tallyward.store.sorted_table import SortedKeyedTable, SortedTable

REVIEW_SUMMARY_COLUMNS = (
    "draft_id",
    "run_id",
    PERIOD,
    *REVIEW_STATE_COLUMNS,
    "review_count",
)
_TEXT_COLUMNS = ("prompt_payload_json", "response_json", "draft_text")
_BY_DRAFT = ("draft_id",)
_BY_REVIEW = ("draft_id", "review_id")


class DraftStore:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.drafts = SortedKeyedTable(
            spark,
            f"{root}/fact_commentary_draft",
            schemas.DRAFT,
            key=_BY_DRAFT,
            order=_BY_DRAFT,
            version="review_count",
        )
        self.refused_responses = SortedTable(
            spark, f"{root}/refused_response", schemas.REFUSED_RESPONSE, order=_BY_DRAFT
        )
        self.reviews = SortedTable(
            spark, f"{root}/draft_review", schemas.REVIEW_REQUEST, order=_BY_REVIEW
        )
        self.refused_reviews = SortedTable(
            spark,
            f"{root}/refused_review",
            f"{schemas.REVIEW_REQUEST}, reason string",
            order=_BY_REVIEW,
        )

    def current(self, with_texts: bool = True) -> DataFrame:
        """Return each draft with its latest review state. Excluding the large text columns avoids shuffling them."""
        return self.drafts.current(without=() if with_texts else _TEXT_COLUMNS)

    def outcomes(self) -> DataFrame:
        """Return the outcome of every response: the initial version of its draft, or the reason it was refused."""
        stored_df = (
            self.drafts.read()
            .filter("review_count = 0")
            .selectExpr("*", "'stored' AS outcome")
        )
        return stored_df.unionByName(
            self.refused_responses.read(), allowMissingColumns=True
        )

    def last_draft_id(self) -> int:
        return max(
            table.highest_id() or 0 for table in (self.drafts, self.refused_responses)
        )

    def add_responses(self, responses_df: DataFrame, runs_df: DataFrame) -> None:
        """Store valid responses as drafts pending review, and quarantine the rest in ``refused_responses``.

        Responses may include the originating ``prompt_payload_json``, and an ``error_message`` if the
        model call failed. A row with neither a model name nor a response represents an unanswered call.
        """
        outcome_expr = """CASE
            WHEN error_message IS NOT NULL THEN 'model_failed'
            WHEN model_name IS NULL AND response_json IS NULL THEN 'unanswered'
            ELSE outcome
        END"""
        validated_df = self.refused_responses.padded(
            materialize(validate_responses(spread(responses_df, "draft_id"), runs_df))
        )
        validated_df = validated_df.withColumn("outcome", F.expr(outcome_expr))
        refused_df = validated_df.filter("outcome != 'stored'")
        drafts_df = self.drafts.padded(
            validated_df.filter("outcome = 'stored'").selectExpr(
                "*", "0 AS review_count"
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.drafts.append_unseen(drafts_df, "draft_id"),
            lambda: self.refused_responses.append_unseen(refused_df, "draft_id"),
        )

    def apply_reviews(self, requests_df: DataFrame) -> None:
        """Log review requests and upsert the drafts they reference. Refused requests are stored with the reason.

        A draft's state is derived from its full review log, so it stays correct after duplicate or late-arriving
        requests, or a job failure between the two writes. Every scan is filtered to the requested draft ID ranges,
        so Parquet predicate pushdown skips the rest of the history regardless of how the IDs are distributed.
        """
        id_ranges = self.drafts.spans_of(requests_df)
        stored_df = self.drafts.read(id_ranges)
        validated_df = materialize(with_refusals(requests_df, stored_df))
        valid_df = validated_df.filter("reason IS NULL")
        run_concurrently(
            self.spark,
            lambda: self.reviews.append_unseen(valid_df, "review_id", id_ranges),
            lambda: self.refused_reviews.append_unseen(
                validated_df.filter("reason IS NOT NULL"), "review_id", id_ranges
            ),
        )
        affected_ids_df = valid_df.select("draft_id").distinct()
        states_df = get_latest_reviews(self.reviews.read(id_ranges)).join(
            affected_ids_df, "draft_id", "left_semi"
        )
        changed_df = states_df.join(
            stored_df.select("draft_id", "review_count"),
            ["draft_id", "review_count"],
            "left_anti",
        )
        original_drafts_df = stored_df.filter("review_count = 0").drop(
            *REVIEW_STATE_COLUMNS, "review_count"
        )
        self.drafts.upsert(original_drafts_df.join(changed_df, "draft_id"))

    def review(
        self,
        draft_id: int,
        reviewer_name: str,
        review_status: str,
        review_notes: str | None = None,
    ) -> None:
        """Approve or reject one draft now. Raises ``ValueError`` for another status or an unknown draft."""
        review_ids_df = (
            self.reviews.read()
            .select("review_id")
            .union(self.refused_reviews.read().select("review_id"))
        )
        request = {
            "review_id": (review_ids_df.agg(F.max("review_id")).first()[0] or 0) + 1,
            "draft_id": draft_id,
            "reviewer_name": reviewer_name,
            "review_status": review_status,
            "review_notes": review_notes,
            "reviewed_at": utc_now(),
        }
        requests_df = create_local_df(self.spark, [request], schemas.REVIEW_REQUEST)
        if (
            reason := with_refusals(
                requests_df, self.drafts.read([(draft_id, draft_id)])
            )
            .first()
            .reason
        ):
            raise ValueError(
                f"Cannot set draft {draft_id} to {review_status!r}: {reason.replace('_', ' ')}."
            )
        self.apply_reviews(requests_df)
