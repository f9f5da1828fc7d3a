"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in the input folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.config import STANDARD_FEEDS
from tallyward.rules import ReferenceData

# Limit the micro-batch size when a stream has a backlog, so a failure reprocesses at most one batch of this size.
BYTES_PER_BATCH = 2**38

_LINEAGE_SCHEMA = "reporting_period string, source_file_name string, source_row_num bigint, landed_at timestamp_ntz"

SCHEMAS = {
    **{
        feed.name: ", ".join(
            [_LINEAGE_SCHEMA, *(f"{field} string" for field in feed.aliases)]
        )
        for feed in STANDARD_FEEDS
    },
    "feed_files": """file_id bigint, reporting_period string, source_file_name string, landed_at timestamp_ntz,
        content binary""",
    "ref_markets": "market_name string, state_code string, region_name string, allowed_teams array<string>",
    "ref_teams": "team_code string, team_name string, manager_name string",
    "ref_providers": """provider_npi string, provider_name string, market_name string, team_code string,
        specialty_name string""",
    "refresh_runs": """run_id bigint, reporting_period string, run_started_at timestamp_ntz,
        run_finished_at timestamp_ntz, run_status string, operator_name string, notes string""",
    "kpi_targets": """target_id bigint, kpi_code string, cut_type string, cut_name string, from_period string,
        target_value double""",
    "draft_responses": """draft_id bigint, run_id bigint, model_provider string, model_name string,
        response_json string, created_at timestamp_ntz""",
    "draft_reviews": """review_id bigint, draft_id bigint, reviewer_name string, review_status string,
        review_notes string, reviewed_at timestamp_ntz""",
    "model_replies": """run_id bigint, model_provider string, model_name string, response_json string,
        call_error string, replied_at timestamp_ntz""",
}


def read_table(
    spark: SparkSession, input_dir: str, name: str, streaming: bool = False
) -> DataFrame:
    """Read an input table as a batch or streaming DataFrame. The explicit schema avoids a schema inference job."""
    reader = (
        spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        if streaming
        else spark.read
    )
    return reader.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def read_feeds(
    spark: SparkSession, input_dir: str, streaming: bool = False
) -> dict[str, DataFrame]:
    """Return the raw DataFrame for each feed, keyed by feed name."""
    return {
        feed.name: read_table(spark, input_dir, feed.name, streaming)
        for feed in STANDARD_FEEDS
    }


def read_reference_data(spark: SparkSession, input_dir: str) -> ReferenceData:
    """Read the market, team and provider reference tables."""
    return ReferenceData(
        *(
            read_table(spark, input_dir, name)
            for name in ("ref_markets", "ref_teams", "ref_providers")
        )
    )
