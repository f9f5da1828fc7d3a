"""Spark session setup, shared scratch storage and other runtime utilities used by all jobs."""

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"
BATCH_BYTES = 4 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_MAX_OPEN_FILES = 48
_MAX_CONCURRENT_ACTIONS = 8
_MAX_SPLIT_BYTES = 32 * 2**20


def build_session(
    master: str | None = None, conf: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    default_conf = {
        "spark.ui.enabled": "false",
        # AQE renders the plan for the Spark UI after every stage, and the verbose format delays the next stage.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "UTC",
        # A refresh generates more classes than the default codegen cache holds, causing repeated recompilation.
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A Python UDF holds several copies of its batch off-heap, where Spark cannot spill them.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
        _CONCURRENT_WRITERS_CONF: str(_MAX_OPEN_FILES),
        _MAX_PARTITION_BYTES_CONF: str(_MAX_SPLIT_BYTES),
    }
    builder = SparkSession.builder.appName("tallyward").config(
        map={**default_conf, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task keep one file open per output partition, avoiding a sort and spill before the write.

    Beyond ``_MAX_OPEN_FILES`` partitions, the task sorts the remaining rows. Spark reads the setting at both planning
    and execution time, so it must stay set: call this from jobs, never from operators. An existing limit is preserved.
    """
    if int(spark.conf.get(_CONCURRENT_WRITERS_CONF)) == 0:
        spark.conf.set(_CONCURRENT_WRITERS_CONF, _MAX_OPEN_FILES)


def limit_split_size(spark: SparkSession) -> None:
    """Cap the session's input split size. A lower existing limit is preserved, and results are unaffected.

    Feed rows are over ten times larger in memory than in Parquet. A task buffers all its output for a shuffle with many
    partitions, so Spark's default split size would cause spills. Like ``enable_concurrent_writers``, call this only
    from jobs. Sessions created by ``build_session`` already have this limit.
    """
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        > _MAX_SPLIT_BYTES
    ):
        spark.conf.set(_MAX_PARTITION_BYTES_CONF, _MAX_SPLIT_BYTES)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must be accessible to all executors.

    Uses ``spark.checkpoint.dir``, then the context's checkpoint directory, then a directory in the SQL warehouse.
    On a cluster, the warehouse fallback raises an error if it is on the local file system.
    """
    if (
        configured_dir := spark.conf.get(CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return configured_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if not is_local(spark) and urlsplit(warehouse_dir).scheme in ("", "file"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    return f"{warehouse_dir.rstrip('/')}/tallyward-scratch"


def scratch_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the checkpoint directory."""
    return f"{parent or get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Create a temporary directory for intermediate tables, and delete only that directory on exit."""
    temp_dir = scratch_path(spark, label, parent)
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if f"{urlsplit(checkpoint_dir).path}/" not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def written(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` as Parquet at a new ``path``. Use for large results that benefit from column pruning."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist them on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily clean up shuffle files as soon as each query ends, rather than at the next garbage collection.

    This affects all threads using the session, so use it only in jobs that own the session, not in operators.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern has any match on the file system given by its URI scheme."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating parent directories as needed. ``target`` must not exist."""
    file_system, target_path = get_hadoop_fs_and_path(spark, target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(get_hadoop_fs_and_path(spark, source)[1], target_path)
    ):
        raise OSError(f"Could not move {source} to {target}.")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(rows: DataFrame, *by: str, split_bytes: int = _MAX_SPLIT_BYTES) -> DataFrame:
    """Repartition a small input to use all cores before an expensive step. Large inputs are returned unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *by)
        if estimate_size_bytes(rows) < parallelism * split_bytes
        else rows
    )


def repartition_by(
    rows: DataFrame, by: Iterable[str], num_partitions: int | None
) -> DataFrame:
    """Repartition ``rows`` on the ``by`` columns. Spark chooses the partition count if ``num_partitions`` is unset."""
    return (
        rows.repartition(num_partitions, *by)
        if num_partitions
        else rows.repartition(*by)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of known size from driver-side control records. Missing fields become null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def limit_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size at ``BATCH_BYTES``. A lower existing limit is preserved, and results are unaffected.

    A task holds several copies of each batch it sends. Spark reads the limit at execution time, so it must stay set:
    call this from jobs, never from operators. Sessions created by ``build_session`` already have this limit.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def register_pickle_by_value() -> None:
    """Pickle this package's code by value, so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, pickling this package's code by value."""
    register_pickle_by_value()
    return rows.mapInArrow(func, schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the store's timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. Works with any storage that Spark can access."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
