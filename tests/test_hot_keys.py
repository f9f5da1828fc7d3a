"""Tests for hot key detection and the duplicate check that relies on it."""

import pytest
from pyspark.sql import functions as F

from tallyward.operators.hot_keys import summarize_keys, with_duplicate_flag
from tallyward.operators.joins import lookup_join
from tallyward.operators.validation import issue_log
from tallyward.queries.validation import validation_issue_log
from tests.builders import NPI, frame, make_reference_data, roster, stage, values
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_merged_summaries_detect_hot_keys_in_high_cardinality_data(spark, monkeypatch):
    monkeypatch.setattr("tallyward.operators.hot_keys._SUMMARIES_PER_MERGE", 3)
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 60 = 1 THEN -1 WHEN id >= 594000 THEN -2 ELSE id END AS key"
    df = spark.range(600_000, numPartitions=10).selectExpr("id", key_expr)
    summary = summarize_keys(df, [["key"], ["id"]], note="id % 3")
    assert summary.noted == [0, 1, 2] and summary.hot["id",].pieces == {}
    salted_df = summary.hot["key",].split(df, ["id"]).filter("_piece > 0")
    salt_counts_df = salted_df.groupBy("key").agg(
        F.count_distinct("_piece").alias("pieces")
    )
    assert values(salt_counts_df, "key", "pieces") == [
        (None, 32),
        (-2, 2),
        (-1, pytest.approx(5, abs=1)),
    ]
    assert summarize_keys(df.limit(0), [["key"]], note="id").noted == []


def test_flags_only_duplicate_keys(spark):
    duplicate_keys = [(None, ""), ("a,", "b"), ("x" * 999, "y")] * 30 + [
        ("pair", "pair")
    ] * 2
    unique_keys = [("", None), (None, None), ("a", ",b"), ("-", ""), ("x" * 999, "z")]
    df = frame(
        spark,
        "id int, one string, other string",
        [(0, *key) for key in duplicate_keys + unique_keys] + [(1, None, "")],
    )
    hot_keys = summarize_keys(df, [["one", "other"]], rows_per_piece=1).hot[
        "one", "other"
    ]
    flagged_df = with_duplicate_flag(df, hot_keys, ["id"], "repeats")
    assert len(hot_keys.pieces) == 3 and flagged_df.count() == df.count()
    assert set(values(flagged_df.filter("NOT repeats"), "one", "other")) == set(
        unique_keys
    )


def test_lookup_join_matches_hot_key_when_join_key_types_differ(spark):
    df = spark.range(50).selectExpr("id", "1 AS key")
    lookup_df = frame(spark, "key double, value int", [(1.0, 7)])
    assert (
        values(
            lookup_join(df, lookup_df, ["key"], spread_by=["id"], rows_per_piece=5),
            "value",
        )
        == [7] * 50
    )


def test_issue_log_spreads_hot_key_across_partitions(spark):
    npi = F.expr(f"IF(source_row_num % 3 = 0, string(source_row_num), '{NPI}')")
    staged_df = stage(spark, roster()).withColumn(
        "source_row_num", F.expr("explode(sequence(1L, 90000L))")
    )
    issues_df = issue_log(
        staged_df.withColumn("provider_npi", npi),
        None,
        make_reference_data(spark, [{"provider_npi": NPI}]),
    )
    duplicates_df = issues_df.withColumn("task", F.spark_partition_id()).filter(
        "issue_type = 'duplicate_provider_market'"
    )
    partition_sizes = values(duplicates_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 20_000


def test_issue_log_is_unchanged_when_most_keys_are_hot(
    spark, odd_tables, odd_expected, monkeypatch
):
    def summarize_with_low_threshold(df, key_sets, note):
        return summarize_keys(df, key_sets, 1, note)

    monkeypatch.setattr(
        "tallyward.operators.validation.summarize_keys", summarize_with_low_threshold
    )
    assert_same_rows(
        validation_issue_log(spark, odd_tables).toArrow(),
        odd_expected.result("validation_issue_log"),
    )
