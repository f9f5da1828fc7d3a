"""A versioned output directory that publishes multiple periods atomically.

```text
versions/VERSION/PERIOD/OUTPUT/part-*    immutable data files
_manifests/00000002.json                 the latest manifest maps every period to its current version
_pending/VERSION.json                    a fully written version waiting for its runs to be marked successful
```

A version is invisible to readers until its manifest is committed. If a job is interrupted, readers see either all old
or all new files across its periods, so a month is never compared with an unpublished prior month. No rollback is
needed. On a mounted file system, files unchanged since the previous version are hard-linked to it.
"""

import hashlib
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyward.functions.sql import literal, switch
from tallyward.keys import PERIOD, PERIOD_PATTERN, checked_period
from tallyward.runtime import (
    create_local_df,
    get_hadoop_fs_and_path,
    map_batches,
    path_exists,
    get_shuffle_partitions,
    utc_now,
)
from tallyward.sinks.formats import CSV_OPTIONS, json_format
from tallyward.sinks.parts import PART_BYTES, RECEIPT, OutputSpec, write_part_files
from tallyward.sources.drops import BINARY_FILE_SCHEMA
from tallyward.storage import (
    Record,
    TaskFileSystem,
    create_record,
    list_file_names,
    qualify_path,
    read_json_record,
    is_accessible_from_tasks,
)
from tallyward.store.journal import CommitLog

# The output that lists the files and checksums of all other outputs in its period.
CHECKSUMS_FILE = "checksums.json"


@dataclass(frozen=True)
class PublishedVersion:
    """One version of a set of ``outputs``. ``run_ids`` maps each of its periods to the store run that produced it."""

    name: str
    outputs: Sequence[str]
    run_ids: Mapping[str, int | None]
    store_id: str | None

    def entry(self, period: str) -> Record:
        """Build the manifest entry that points ``period`` to this version."""
        return {
            "version": self.name,
            "folder": f"versions/{self.name}/{period}",
            "outputs": self.outputs,
            "run_id": self.run_ids[period],
            "store_id": self.store_id,
            "published_at": utc_now().isoformat(),
        }

    def replaces(self, entry: Record | None, period: str) -> bool:
        """Return True unless ``entry`` refers to this version or to a later run from the same store."""
        if entry is None:
            return True
        is_comparable = entry["store_id"] == self.store_id and None not in (
            entry["run_id"],
            self.run_ids[period],
        )
        return entry["version"] != self.name and not (
            is_comparable and entry["run_id"] > self.run_ids[period]
        )


@dataclass(frozen=True)
class PublishedSnapshot:
    """A point-in-time view of the published ``folders`` by period. Later versions never modify these directories."""

    spark: SparkSession
    folders: Mapping[str, str]

    def read(
        self, output: str, file_format: str, schema: StructType | str, **options: Any
    ) -> DataFrame:
        """Read one output across the snapshot's periods, skipping periods where it does not exist."""
        paths = [
            path
            for folder in self.folders.values()
            if path_exists(self.spark, path := f"{folder}/{output}")
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.load(paths, file_format, schema, **options)

    def read_csv(self, output: str, columns: Sequence[str]) -> DataFrame:
        """Read a CSV output with all columns as strings."""
        return self.read(
            output,
            "csv",
            ", ".join(f"{name} string" for name in columns),
            **CSV_OPTIONS,
        )

    def contents(self, output: str) -> DataFrame:
        """Return each output file's period, ``path`` and ``content``. File size is capped, so each fits in one value."""
        files_df = self.read(output, "binaryFile", BINARY_FILE_SCHEMA)
        return files_df.selectExpr(
            f"regexp_extract(path, '.*/({PERIOD_PATTERN})/') AS {PERIOD}",
            "path",
            "content",
        )

    def files(self) -> DataFrame:
        """Return each file's write-time metadata (``RECEIPT``) and full ``path``, without opening any data files."""
        folder_expr = switch(
            PERIOD, {period: literal(folder) for period, folder in self.folders.items()}
        )
        return self.read(CHECKSUMS_FILE, "json", RECEIPT).selectExpr(
            "*", f"concat({folder_expr}, substr(file, 8)) AS path"
        )

    def damaged_files(self) -> DataFrame:
        """Verify checksums and return the ``missing`` or ``altered`` files. Tasks stream each file to hash it."""
        checksums_df = self.files().select(PERIOD, "file", "path", "sha256")
        repartitioned_df = checksums_df.repartition(
            get_shuffle_partitions(self.spark), "file"
        )
        return map_batches(
            repartitioned_df,
            _find_corrupt_files,
            f"{PERIOD} string, file string, problem string",
        )


class PublishedFolder:
    """An output directory that supports concurrent publishers. Old versions are retained for readers and auditing."""

    def __init__(
        self, spark: SparkSession, root: str, part_bytes: int = PART_BYTES
    ) -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.part_bytes = part_bytes
        self._manifests = CommitLog(spark, f"{self.root}/_manifests")

    def manifest(self, period: str) -> Record | None:
        """Return the period's current manifest entry, with its ``version``, ``folder``, ``outputs`` and ``run_id``."""
        return self._entries().get(checked_period(period))

    def current(self, periods: Sequence[str] | None = None) -> PublishedSnapshot:
        """Return a snapshot of the current versions of ``periods`` (default: all), skipping unpublished ones."""
        entries = self._entries()
        selected_periods = (
            entries
            if periods is None
            else filter(entries.get, map(checked_period, periods))
        )
        return PublishedSnapshot(
            self.spark,
            {
                period: self._folder(period, entries[period])
                for period in selected_periods
            },
        )

    def periods(self) -> list[str]:
        return list(self._entries())

    def publish(
        self, outputs: Sequence[OutputSpec], periods: Sequence[str]
    ) -> PublishedSnapshot:
        """Replace the full contents of ``periods`` with ``outputs``, without associating them with a run."""
        self._commit(self._write(outputs, dict.fromkeys(periods), None), periods)
        return self.current(periods)

    @contextmanager
    def publishing(
        self,
        outputs: Sequence[OutputSpec],
        run_ids: Mapping[str, int],
        store_id: str | None,
    ) -> Iterator[dict[str, list[str]]]:
        """Write the runs' outputs, yield their paths by period, and commit them if the block succeeds.

        Mark the runs as successful inside the block. If the job is interrupted after that, ``complete`` finishes the
        commit. Periods already published from a later run of the same store are skipped.
        """
        version = self._write(outputs, run_ids, store_id)
        marker_path = f"{self.root}/_pending/{version.name}.json"
        create_record(self.spark, marker_path, asdict(version))
        version_dir = f"{self.root}/versions/{version.name}"
        yield {
            period: [f"{version_dir}/{period}/{output}" for output in version.outputs]
            for period in run_ids
        }
        self._commit(version, run_ids)
        self._remove_own(marker_path)

    def pending(self) -> list[PublishedVersion]:
        """Return the fully written versions whose jobs are still running or did not finish successfully."""
        pending_dir = f"{self.root}/_pending"
        markers = (
            read_json_record(self.spark, f"{pending_dir}/{name}")
            for name in list_file_names(self.spark, pending_dir, "[0-9]*.json")
        )
        return [PublishedVersion(**marker) for marker in markers if marker]

    def complete(
        self, version: PublishedVersion, current_run_ids: Collection[int]
    ) -> None:
        """Commit a pending ``version`` for the periods whose run is in ``current_run_ids`` and not yet published."""
        published_runs = {
            period: (entry["store_id"], entry["run_id"])
            for period, entry in self._entries().items()
        }
        periods_to_commit = [
            period
            for period, run_id in version.run_ids.items()
            if run_id in current_run_ids
            and published_runs.get(period) != (version.store_id, run_id)
        ]
        self._commit(version, periods_to_commit)

    def _write(
        self,
        outputs: Sequence[OutputSpec],
        run_ids: Mapping[str, int | None],
        store_id: str | None,
    ) -> PublishedVersion:
        """Write all outputs and their checksums to a new, uncommitted version directory in a single query."""
        if not is_accessible_from_tasks(self.spark, self.root):
            raise OSError(
                f"Tasks cannot write to {self.root}, since Arrow does not know its file system."
            )
        version_name = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:16]}"
        periods = sorted(run_ids)
        version_dir = f"{self.root}/versions/{version_name}"
        file_metadata_df = write_part_files(
            outputs,
            periods,
            version_dir,
            self.part_bytes,
            self.current(periods).folders,
        )
        checksums_output = OutputSpec(
            CHECKSUMS_FILE,
            file_metadata_df,
            json_format(file_metadata_df.columns),
            order="file",
        )
        try:
            write_part_files([checksums_output], periods, version_dir).write.format(
                "noop"
            ).mode("append").save()
        except BaseException:
            self._remove_own(version_dir)
            raise
        return PublishedVersion(
            version_name, [output.name for output in outputs], dict(run_ids), store_id
        )

    def _commit(self, version: PublishedVersion, periods: Collection[str]) -> None:
        """Append one manifest that points ``periods`` to ``version`` and carries forward all other entries."""

        def build_next_manifest(latest_manifest: Record | None) -> Record | None:
            entries = latest_manifest or {}
            updates = {
                period: version.entry(period)
                for period in periods
                if version.replaces(entries.get(period), period)
            }
            return dict(sorted((entries | updates).items())) if updates else None

        self._manifests.append(build_next_manifest)

    def _entries(self) -> dict[str, Record]:
        """Return the latest manifest: one entry per published period regardless of file count, oldest first."""
        return self._manifests.last() or {}

    def _folder(self, period: str, entry: Record) -> str:
        return f"{self.root}/{entry['folder']}"

    def _remove_own(self, path: str) -> None:
        file_system, hadoop_path = get_hadoop_fs_and_path(self.spark, path)
        file_system.delete(hadoop_path, True)


def _find_corrupt_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system = TaskFileSystem()
    for file_metadata in (row for batch in batches for row in batch.to_pylist()):
        path = file_metadata.pop("path")
        expected_checksum = file_metadata.pop("sha256")
        try:
            with file_system.open(path) as stream:
                problem = (
                    None
                    if hashlib.file_digest(stream, "sha256").hexdigest()
                    == expected_checksum
                    else "altered"
                )
        except FileNotFoundError:
            problem = "missing"
        if problem:
            yield pa.RecordBatch.from_pylist([file_metadata | {"problem": problem}])
