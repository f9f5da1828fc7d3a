"""Reports that replay the full input through the streaming jobs in three batches, stopping and restarting after each."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.keys import PERIOD, SERIES_KEY
from tallyward.operators.series import VARIANCE_COLUMNS
from tallyward.operators.staging import stage_feeds
from tallyward.runtime import limit_split_size, scratch_path, enable_concurrent_writers
from tallyward.sources.tables import read_feeds, read_reference_data, read_table
from tallyward.store.drafts import REVIEW_SUMMARY_COLUMNS
from tallyward.streaming.arrivals import ArrivalMonitor
from tallyward.streaming.events import EventUpsert
from tallyward.streaming.files import FileIngest
from tallyward.streaming.job import StreamJob
from tallyward.streaming.kpis import KpiMaintenance
from tallyward.streaming.replay import replay
from tallyward.streaming.reviews import ReviewStream
from tallyward.streaming.validation import RowValidation


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all source files as a stream and return the staging table."""
    job = FileIngest(spark, scratch_path(spark, "stream"))
    replay(job, {"feed_files": read_table(spark, folder, "feed_files")}, "landed_at")
    return job.staged.read().drop("raw_payload_json", "batch_id")


def stream_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate streamed feed rows and return the logged issues, including duplicates across batches."""
    job = RowValidation(
        spark, scratch_path(spark, "stream"), read_reference_data(spark, folder)
    )
    _replay_feeds(job, folder)
    return job.issues.read().drop("batch_id")


def stream_event_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed feed rows into the event table and return its final state."""
    job = EventUpsert(spark, scratch_path(spark, "stream"))
    _replay_feeds(job, folder)
    return job.events()


def stream_kpi_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return KPIs and variances updated incrementally from streamed feed rows. Late rows restate their months."""
    job = KpiMaintenance(spark, scratch_path(spark, "stream"))
    _replay_feeds(job, folder)
    return job.snapshots().select(
        PERIOD, *SERIES_KEY, "actual_value", *VARIANCE_COLUMNS
    )


def stream_arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count files and rows by landing date, feed and month, including late and incomplete counts."""
    job = ArrivalMonitor(spark, scratch_path(spark, "stream"))
    _replay_feeds(job, folder)
    return job.counts()


def stream_draft_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Process all review requests as a stream and return each draft's final review state."""
    job = ReviewStream(spark, scratch_path(spark, "stream"))
    job.store.add_responses(
        read_table(spark, folder, "draft_responses"),
        read_table(spark, folder, "refresh_runs"),
    )
    replay(
        job, {"draft_reviews": read_table(spark, folder, "draft_reviews")}, "review_id"
    )
    return job.store.current(with_texts=False).select(*REVIEW_SUMMARY_COLUMNS)


def _replay_feeds(job: StreamJob, folder: str) -> None:
    limit_split_size(job.spark)
    enable_concurrent_writers(job.spark)
    replay(job, read_feeds(job.spark, folder), "landed_at", stage_feeds)
