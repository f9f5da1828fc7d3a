import math

import pytest
from pyspark.sql import DataFrame

from tallyward.runtime import run_concurrently
from tallyward.store.sorted_table import (
    SortedKeyedTable,
    SortedTable,
    _select_segments_to_merge,
)
from tallyward.store.table import Table
from tests.builders import session_settings, values

DDL = "id bigint, version bigint"


@pytest.fixture
def stored(spark, tmp_path):
    return SortedTable(spark, str(tmp_path), DDL, order=["id"], page_rows=100)


def rows(spark, *range_args, version=0):
    return spark.range(*range_args).selectExpr("id", f"{version}L AS version")


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows decoded by an executed query's Parquet scans, before filtering."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@pytest.mark.parametrize("history", [500_000, 4_000_000])
def test_sparse_lookup_scans_one_page_per_id_regardless_of_table_size(
    spark, stored, history
):
    stored.append(
        rows(spark, history).selectExpr(f"id * 7919 % {history} AS id", "version")
    )
    lookup_ids = range(17, history, history // 1000)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = stored.read(
            stored.spans_of(
                rows(spark, lookup_ids.start, lookup_ids.stop, lookup_ids.step)
            )
        )
        assert sorted(row.id for row in result_df.collect()) == list(lookup_ids)
        assert count_scanned_rows(result_df) <= len(lookup_ids) * stored.page_rows


def test_id_ranges_cover_large_batch_including_boundary_and_null_ids(spark, stored):
    edge_cases_df = spark.createDataFrame(
        [(None, 0), (-(2**63), 0), (2**63 - 1, 0)], DDL
    )
    lookup_df = rows(spark, -9000, 9000, 3).union(edge_cases_df)
    stored.append(lookup_df)
    assert stored.read(stored.spans_of(lookup_df)).count() == 6003
    assert stored.highest_id() == 2**63 - 1


def test_compaction_keeps_first_and_latest_versions_without_affecting_existing_readers(
    spark, tmp_path
):
    table = SortedKeyedTable(
        spark, str(tmp_path), DDL, order=["id"], key=["id"], version="version"
    )
    for version in range(6):
        previous_df = table.read()
        table.upsert(rows(spark, 2, version=version))
    assert values(table.read(), "id", "version") == [(0, 0), (0, 5), (1, 0), (1, 5)]
    assert values(table.current(), "version") == [5, 5]
    assert previous_df.count() == 10


def test_segment_count_and_write_amplification_are_logarithmic():
    segments = []
    rewritten_rows = 0
    num_appends = 10_000
    for _ in range(num_appends):
        segments.append({"rows": 1})
        if to_merge := _select_segments_to_merge(segments):
            segments[-len(to_merge) :] = [
                {"rows": sum(segment["rows"] for segment in to_merge)}
            ]
            rewritten_rows += segments[-1]["rows"]
        assert len(segments) < 6 + math.log2(num_appends)
    assert rewritten_rows < num_appends * math.log2(num_appends)


def test_concurrent_writers_insert_each_key_once_into_existing_plain_table(
    spark, stored
):
    Table(spark, stored.path, DDL).append(rows(spark, 3))
    run_concurrently(
        spark,
        *(
            lambda end=end: stored.append_unseen(rows(spark, end), "id")
            for end in (2, 5, 7)
        ),
    )
    assert values(stored.read(), "id") == list(range(7))


def test_append_that_fails_before_commit_is_not_visible(spark, stored, monkeypatch):
    def fail(*_):
        raise OSError("stopped")

    monkeypatch.setattr("tallyward.store.journal.create_record", fail)
    with pytest.raises(OSError, match="stopped"):
        stored.append(rows(spark, 3))
    assert stored.read().isEmpty() and stored.highest_id() is None
