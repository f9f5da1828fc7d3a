"""Optimistic concurrency control for writers that share only a directory.

A commit log is a gapless sequence of numbered records. A writer reads the latest commit, builds the next and tries to
create it, retrying if another writer commits first. No locks are held, so a crashed writer never blocks the others.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.sql import literal
from tallyward.keys import PERIOD
from tallyward.runtime import create_local_df, get_hadoop_fs_and_path, path_exists
from tallyward.storage import Record, create_record, read_json_record
from tallyward.store.table import Table

# Beyond this many directories, Spark would launch a job just to list them.
_MAX_SEGMENTS = 32


@dataclass(frozen=True)
class CommitLog:
    spark: SparkSession
    folder: str

    def last(self) -> Record | None:
        return self._read(self._length())

    def append(
        self, build_commit: Callable[[Record | None], Record | None]
    ) -> Record | None:
        """Append and return the record that ``build_commit`` derives from the latest one, retrying on conflict.

        Nothing is committed if ``build_commit`` returns None.
        """
        while True:
            version = self._length()
            record = build_commit(self._read(version))
            if record is None or create_record(
                self.spark, self.folder + _commit_file_name(version + 1), record
            ):
                return record

    def _read(self, version: int) -> Record | None:
        return (
            read_json_record(self.spark, self.folder + _commit_file_name(version))
            if version
            else None
        )

    def _length(self) -> int:
        """Return the number of commits, using exponential search to avoid listing a long log."""
        file_system, log_dir = get_hadoop_fs_and_path(self.spark, self.folder)

        def is_missing(version: int) -> bool:
            return not file_system.exists(log_dir.suffix(_commit_file_name(version)))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


@dataclass(frozen=True)
class MultiWriterTable(Table):
    """A small table that supports concurrent appends, used for the ledger and the dimensions.

    Each append writes a segment directory, which becomes visible once a commit lists it. At ``_MAX_SEGMENTS``, the next
    append compacts all existing rows into its segment. Old segments are retained for readers that still use them.
    """

    def table_id(self) -> str | None:
        """Return the path-independent ID that distinguishes this table from a rebuilt one."""
        return (self._journal.last() or {}).get("table_id")

    def read(self) -> DataFrame:
        return self._rows(self._segments(self._journal.last()))

    def append(self, df: DataFrame) -> None:
        self._add(df, None)

    def append_unseen(self, df: DataFrame, key: str) -> None:
        """Append the rows whose ``key`` is not already stored, including by a concurrent writer."""
        self._add(df, key)

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_journal")

    def _add(self, df: DataFrame, key: str | None) -> None:
        def prepare_commit(last_commit: Record | None) -> Record | None:
            segments = self._segments(last_commit)
            segment_df = self._typed(df)
            observation = Observation()
            if key is not None and segments:
                segment_df = segment_df.join(
                    self._rows(segments).select(key), key, "left_anti"
                )
            if len(segments) >= _MAX_SEGMENTS:
                segments, segment_df = [], self._rows(segments).unionByName(
                    segment_df
                ).hint("rebalance")
            staged_segments.append(f"segment-{uuid.uuid4().hex}")
            segment_df.observe(observation, F.count("*").alias("rows")).write.parquet(
                f"{self.path}/{staged_segments[-1]}"
            )
            table_id = last_commit["table_id"] if last_commit else uuid.uuid4().hex
            return (
                {"table_id": table_id, "segments": [*segments, staged_segments[-1]]}
                if observation.get["rows"]
                else None
            )

        staged_segments: list[str] = []
        orphaned_segments = (
            staged_segments[:-1]
            if self._journal.append(prepare_commit)
            else staged_segments
        )
        for segment in orphaned_segments:
            file_system, location = get_hadoop_fs_and_path(
                self.spark, f"{self.path}/{segment}"
            )
            file_system.delete(location, True)

    def _segments(self, last_commit: Record | None) -> list[str]:
        """Return the active segments. Part files in the table root, as in a plain table, form the first segment."""
        return (
            last_commit["segments"]
            if last_commit
            else ["part-*"] * path_exists(self.spark, f"{self.path}/part-*")
        )

    def _rows(self, segments: list[str]) -> DataFrame:
        if not segments:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.ddl).parquet(
            *(f"{self.path}/{segment}" for segment in segments)
        )


@dataclass(frozen=True)
class RestatedTable:
    """A monthly table that a single writer restates in numbered steps, each from a given month onwards.

    Each step writes a new segment, which becomes visible once a commit lists it. Steps are therefore atomic, and
    readers get snapshot isolation. A segment is dropped from the list once all its months have been restated,
    so the list never has more segments than there are months.
    """

    spark: SparkSession
    path: str
    ddl: str

    def read(self) -> DataFrame:
        segments = (self._journal.last() or {}).get("segments")
        if not segments:
            return create_local_df(self.spark, [], self.ddl)
        when_clauses = (
            f"WHEN {PERIOD} >= {literal(segment['since'])} THEN {segment['step']}"
            for segment in reversed(segments)
        )
        stored_df = self.spark.read.schema(self._stored).parquet(
            *(f"{self.path}/{segment['name']}" for segment in segments)
        )
        return stored_df.filter(f"step = CASE {' '.join(when_clauses)} END").drop(
            "step"
        )

    def restate(self, df: DataFrame, start_period: str, step: int) -> None:
        """Overwrite all months from ``start_period`` onwards with ``df``. No-op if ``step`` is already committed."""

        def prepare_commit(last_commit: Record | None) -> Record | None:
            segments = last_commit["segments"] if last_commit else []
            segment_name = f"segment-{uuid.uuid4().hex}"
            if segments and segments[-1]["step"] >= step:
                return None
            segment_df = df.filter(F.col(PERIOD) >= start_period).withColumn(
                "step", F.lit(step)
            )
            Table(self.spark, f"{self.path}/{segment_name}", self._stored).append(
                segment_df
            )
            retained_segments = [
                segment for segment in segments if segment["since"] < start_period
            ]
            return {
                "segments": [
                    *retained_segments,
                    {"name": segment_name, "since": start_period, "step": step},
                ]
            }

        self._journal.append(prepare_commit)

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_journal")

    @property
    def _stored(self) -> str:
        return f"{self.ddl}, step bigint"


def _commit_file_name(version: int) -> str:
    return f"/{version:08}.json"
