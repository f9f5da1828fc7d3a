"""Base class and shared utilities for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyward.config import DEFAULTS, Settings
from tallyward.runtime import get_hadoop_fs_and_path, move, path_exists, scratch_folder
from tallyward.store.table import Table


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under its own ``root`` and resumes from there on restart.

    Rows may arrive months late and must still be processed, so no job sets a watermark. Spark may replay
    the last micro-batch after a failure, so ``process`` must be idempotent.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.root = root
        self.settings = settings

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query, where column pruning reaches the source."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch to the job's tables."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="5 minutes"``. Defaults to ``availableNow``."""
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.root}/_progress/{type(self).__name__}"
            )
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self.process)
            .start()
        )


@dataclass(frozen=True)
class BatchLog:
    """An append-only log that passes rows between streaming jobs. Batch writes are atomic and idempotent."""

    spark: SparkSession
    path: str
    ddl: str

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless already logged. A replayed batch is still computed so that its state is committed."""
        with scratch_folder(self.spark, "_unlogged", self.path) as temp_dir:
            Table(self.spark, f"{temp_dir}/rows", self.ddl).append(df)
            if not path_exists(
                self.spark, batch_path := f"{self.path}/batch-{batch_id:012}"
            ):
                move(self.spark, f"{temp_dir}/rows", batch_path)

    def stream(self) -> DataFrame:
        fs, hadoop_path = get_hadoop_fs_and_path(self.spark, self.path)
        fs.mkdirs(hadoop_path)
        return self.spark.readStream.schema(self.ddl).parquet(
            self.path, recursiveFileLookup=True
        )


class QueryChain:
    """A streaming query and its ``downstream`` jobs, each of which reads the log written by the previous stage.

    With a ``processingTime`` trigger, all queries run concurrently. Otherwise, each finishes before the next starts.
    """

    def __init__(
        self,
        first: StreamingQuery,
        downstream: Sequence[tuple[StreamJob, BatchLog]],
        trigger: Mapping[str, Any],
    ) -> None:
        self.queries = [first]
        try:
            for job, log in downstream:
                if "processingTime" not in trigger:
                    self.queries[-1].awaitTermination()
                self.queries.append(job.start(log.stream(), **trigger))
        except BaseException:
            self.stop()
            raise

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Wait for the last query to terminate. If any query fails, stop the others and raise its exception."""
        try:
            while not self.queries[-1].awaitTermination(1):
                for error in filter(
                    None, (query.exception() for query in self.queries)
                ):
                    raise error
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column identifying the micro-batch that wrote each row."""
    return df.selectExpr("*", f"{batch_id}L AS batch_id")
