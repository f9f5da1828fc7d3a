"""Sorted tables for frequent small appends and id lookups whose cost scales with the number of ids requested.

Each append writes a segment: a folder of Parquet files sorted by id, with small pages. Filtering on narrow id ranges
then reads only the matching pages. Small segments are compacted, so a lookup has few folders to scan.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyward.runtime import create_local_df, get_hadoop_fs_and_path, path_exists
from tallyward.storage import Record
from tallyward.store.journal import CommitLog
from tallyward.store.table import KeyedTable, Table

IdRange = tuple[int, int]

_LEAST_SPANS, _MOST_SPANS = 64, 2048
# A longer predicate would exceed Spark's code generation limit for a single scan.
_MAX_RANGES_PER_SCAN = 128
_SEGMENTS_PER_MERGE = 6


@dataclass(frozen=True, kw_only=True)
class SortedTable(Table):
    """A table sorted by the ``order`` columns. The first is the integer id; any others split up skewed ids.

    Appends and compactions become visible only once recorded in the commit log, so a job can fail at any point and
    concurrent writers are safe. Compacted segments are retained for in-flight readers.
    """

    order: Sequence[str]
    page_rows: int = 1024

    def read(self, id_ranges: Sequence[IdRange] | None = None) -> DataFrame:
        """Read the committed rows. If ``id_ranges`` is given, return only rows whose id is in a range or is null."""
        return self._rows(self._segments(self._journal.last()), id_ranges)

    def spans_of(self, df: DataFrame) -> list[IdRange]:
        """Return ascending id ranges that cover every id in ``df``.

        Up to 2,048 distinct ids get one range each; beyond that, ids are grouped into 2,048 equal-width buckets with
        one range each. If the table has too few pages for that many ranges to skip any, the closest are coalesced.
        """
        ids_df = df.selectExpr(f"bigint({self.order[0]}) AS id").dropna()
        id_ranges = [
            (row.id, row.id)
            for row in ids_df.distinct().limit(_MOST_SPANS + 1).collect()
        ]
        if len(id_ranges) > _MOST_SPANS:
            min_id, max_id = ids_df.agg(F.min("id"), F.max("id")).first()
            buckets = ids_df.groupBy(
                F.expr(f"id div {(max_id - min_id) // _MOST_SPANS + 1}")
            )
            id_ranges = [
                row[1:] for row in buckets.agg(F.min("id"), F.max("id")).collect()
            ]
        page_count = (
            sum(segment["rows"] for segment in self._segments(self._journal.last()))
            // self.page_rows
        )
        return _coalesce_ranges(sorted(id_ranges), max(_LEAST_SPANS, page_count // 2))

    def highest_id(self) -> int | None:
        """Return the maximum stored id from segment statistics, without scanning rows."""
        max_ids = (
            segment["highest"] for segment in self._segments(self._journal.last())
        )
        return max((max_id for max_id in max_ids if max_id is not None), default=None)

    def append(self, df: DataFrame) -> None:
        self._add(df, None, None)

    def append_unseen(
        self, df: DataFrame, key: str, id_ranges: Sequence[IdRange] | None = None
    ) -> None:
        """Append rows whose ``key`` is not already stored. Pass their ``id_ranges`` to scan only those ranges."""
        self._add(df, key, id_ranges)

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_journal")

    def _add(
        self, df: DataFrame, key: str | None, id_ranges: Sequence[IdRange] | None
    ) -> None:
        def write_segment(segment_df: DataFrame) -> Record:
            written_names.append(f"segment-{uuid.uuid4().hex}")
            return self._write(segment_df, written_names[-1])

        def prepare_commit(last_commit: Record | None) -> Record | None:
            segments = self._segments(last_commit)
            new_df = self._typed(df)
            if key is not None and segments:
                new_df = new_df.join(
                    self._rows(segments, id_ranges).select(key), key, "left_anti"
                )
            segments = [
                *segments,
                write_segment(new_df.repartitionByRange(*self.order)),
            ]
            if not segments[-1]["rows"]:
                return None
            if to_merge := _select_segments_to_merge(segments):
                segments[-len(to_merge) :] = [
                    write_segment(
                        self._still_needed(
                            self._rows(to_merge).repartitionByRange(*self.order)
                        )
                    )
                ]
            return {"segments": segments}

        written_names: list[str] = []
        commit = self._journal.append(prepare_commit) or {"segments": []}
        for orphan_name in set(written_names) - {
            segment["name"] for segment in commit["segments"]
        }:
            fs, hadoop_path = get_hadoop_fs_and_path(
                self.spark, f"{self.path}/{orphan_name}"
            )
            fs.delete(hadoop_path, True)

    def _still_needed(self, merged_df: DataFrame) -> DataFrame:
        return merged_df

    def _write(self, partitioned_df: DataFrame, name: str) -> Record:
        stats = Observation()
        sorted_df = partitioned_df.sortWithinPartitions(*self.order).observe(
            stats, *map(F.expr, self._extent)
        )
        sorted_df.write.option("parquet.page.row.count.limit", self.page_rows).parquet(
            f"{self.path}/{name}"
        )
        return {"name": name, **stats.get}

    @property
    def _extent(self) -> list[str]:
        return [
            "count(*) AS rows",
            f"min({self.order[0]}) AS lowest",
            f"max({self.order[0]}) AS highest",
        ]

    def _segments(self, last_commit: Record | None) -> list[Record]:
        """Return the segments. Files in the table root, as written by a plain table, form the first segment."""
        if last_commit or not path_exists(self.spark, f"{self.path}/part-*"):
            return last_commit["segments"] if last_commit else []
        root_segment = {"name": "part-*"}
        return [
            root_segment
            | self._rows([root_segment]).selectExpr(*self._extent).first().asDict()
        ]

    def _rows(
        self, segments: Sequence[Record], id_ranges: Sequence[IdRange] | None = None
    ) -> DataFrame:
        if not segments:
            return create_local_df(self.spark, [], self.schema)
        df = self.spark.read.schema(self.ddl).parquet(
            *(f"{self.path}/{segment['name']}" for segment in segments)
        )
        if id_ranges is None:
            return df
        id_col = self.order[0]
        predicates = [f"{id_col} IS NULL"]
        for low, high in id_ranges:
            predicates.append(
                f"{id_col} = {low}"
                if low == high
                else f"{id_col} >= {low} AND {id_col} <= {high}"
            )
        return reduce(
            DataFrame.union,
            (
                df.filter(" OR ".join(chunk))
                for chunk in batched(predicates, _MAX_RANGES_PER_SCAN)
            ),
        )


@dataclass(frozen=True, kw_only=True)
class SortedKeyedTable(SortedTable, KeyedTable):
    """A sorted, versioned table whose compaction keeps only the earliest and latest version of each key."""

    def _still_needed(self, merged_df: DataFrame) -> DataFrame:
        bounds = ", ".join(
            f"{agg}({self.version}) OVER (PARTITION BY {', '.join(self.key)})"
            for agg in ("min", "max")
        )
        return (
            merged_df.selectExpr("*", f"{self.version} IN ({bounds}) AS _is_end")
            .filter("_is_end")
            .drop("_is_end")
        )


def _select_segments_to_merge(segments: Sequence[Record]) -> Sequence[Record]:
    """Return the longest suffix of at least ``_SEGMENTS_PER_MERGE`` segments that qualifies for compaction.

    A suffix qualifies if its first segment has no more rows than the rest combined. Unmerged segments therefore halve
    in size from one to the next, so both segment count and write amplification are logarithmic in the row count.
    """
    row_counts = [segment["rows"] for segment in segments]
    starts = range(len(row_counts) - _SEGMENTS_PER_MERGE + 1)
    return next(
        (
            segments[start:]
            for start in starts
            if row_counts[start] <= sum(row_counts[start + 1 :])
        ),
        [],
    )


def _coalesce_ranges(id_ranges: list[IdRange], max_ranges: int) -> list[IdRange]:
    """Coalesce ascending ``id_ranges`` into at most ``max_ranges`` ranges, splitting at the widest gaps."""
    if len(id_ranges) <= max_ranges:
        return id_ranges
    splits = sorted(
        range(1, len(id_ranges)), key=lambda i: id_ranges[i - 1][1] - id_ranges[i][0]
    )[: max_ranges - 1]
    return [
        (id_ranges[start][0], id_ranges[end - 1][1])
        for start, end in pairwise([0, *sorted(splits), len(id_ranges)])
    ]
