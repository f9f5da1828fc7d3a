"""Ingest feed files into staging exactly once as they land."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyward.config import DEFAULTS, Settings
from tallyward.functions.sql import is_in, literal
from tallyward.keys import PERIOD
from tallyward.runtime import (
    run_concurrently,
    materialize,
    scratch_folder,
    utc_now,
    written,
)
from tallyward.sources.drops import list_landing_files
from tallyward.sources.feed_files import build_file_manifest, stage_files
from tallyward.sources.large_csv import (
    LARGE_FILE_BYTES,
    decode_files_of_any_size,
    exclude_large_file_contents,
)
from tallyward.store import schemas
from tallyward.store.table import Table
from tallyward.streaming.job import StreamJob, with_batch_id


class FileIngest(StreamJob):
    """Ingests a stream of files, such as ``read_landing_files(spark, root, streaming=True)``.

    Each micro-batch writes its own partitions, which a retry overwrites. Files are decoded as in a batch refresh,
    and those larger than ``large_file_bytes`` are split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = DEFAULTS,
        large_file_bytes: int = LARGE_FILE_BYTES,
    ) -> None:
        super().__init__(spark, root, settings)
        self.large_file_bytes = large_file_bytes
        self.staged = Table(
            spark,
            f"{root}/staged",
            f"{schemas.STAGED}, batch_id bigint",
            [PERIOD, "batch_id"],
            rebalance=False,
        )
        self.manifest = Table(
            spark,
            f"{root}/manifest",
            f"{schemas.MANIFEST}, batch_id bigint",
            ["batch_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return exclude_large_file_contents(stream, self.settings, self.large_file_bytes)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark, "ingest") as temp_dir:
            chunks_df = materialize(
                decode_files_of_any_size(
                    batch_df, temp_dir, self.settings, self.large_file_bytes
                )
            )
        manifest_df = build_file_manifest(chunks_df).selectExpr(
            "*", f"{literal(utc_now())} AS loaded_at"
        )
        run_concurrently(
            self.spark,
            lambda: self.staged.replace_partitions(
                with_batch_id(stage_files(chunks_df, self.settings), batch_id)
            ),
            lambda: self.manifest.replace_partitions(
                with_batch_id(manifest_df, batch_id)
            ),
        )


class LandingFolderIngest(FileIngest):
    """Polls the landing folders under ``drops`` for ``periods`` (default: all). Start it with its ``ticks`` stream.

    On each trigger, executors list the folders, and files missing from the manifest form the batch. Unlike Spark's file
    source, this keeps no file list on the driver and accounts for empty and hidden files. A file that was empty when
    first seen is ingested again once it has content.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        drops: str,
        periods: Sequence[str] | None = None,
        settings: Settings = DEFAULTS,
        large_file_bytes: int = LARGE_FILE_BYTES,
    ) -> None:
        super().__init__(spark, root, settings, large_file_bytes)
        self.drops = drops
        self.periods = periods

    def ticks(self) -> DataFrame:
        return self.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        join_key_exprs = (PERIOD, "source_file_name", "byte_count > 0 AS is_filled")
        period_filter = "true" if self.periods is None else is_in(PERIOD, self.periods)
        ingested_df = (
            self.manifest.read()
            .filter(f"batch_id != {batch_id} AND {period_filter}")
            .selectExpr(*join_key_exprs)
        )
        listing_df = list_landing_files(
            self.spark, self.drops, self.periods
        ).selectExpr("*", join_key_exprs[-1])
        with scratch_folder(self.spark, "listing") as temp_dir:
            new_files_df = written(
                listing_df.join(ingested_df, ingested_df.columns, "left_anti").drop(
                    "is_filled"
                ),
                f"{temp_dir}/new",
            )
            if not new_files_df.isEmpty():
                super().process(new_files_df, batch_id)
