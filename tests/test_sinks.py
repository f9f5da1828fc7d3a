"""Tests for the file and JDBC sinks."""

import pytest
from py4j.protocol import Py4JJavaError
from tallyward.sinks.database import JdbcDatabase
from tallyward.sinks.formats import csv_format, parquet_format
from tallyward.sinks.parts import OutputSpec
from tallyward.sinks.published import PublishedFolder
from tests.builders import frame, values

ISSUE_SCHEMA = """reporting_period string, row_identifier string, issue_type string, severity string, issue_message string,
    status string"""
HEADER = b"reporting_period,row_identifier,issue_type,severity,issue_message,status\n"
NOTE_SCHEMA = "reporting_period string, note string"


def issues(spark, period, identifiers, message="m"):
    return frame(
        spark,
        ISSUE_SCHEMA,
        [
            (period, identifier, "rule", "error", message, "open")
            for identifier in identifiers
        ],
    )


def test_csv_round_trips_special_characters(spark, tmp_path):
    notes = [
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "cr\rand\r\ncrlf",
        " padded ",
        'back\\"slash\\',
        "#1",
        "Łódź 診",
    ]
    df = frame(spark, NOTE_SCHEMA, [("2025-01", note) for note in notes * 2])
    output = OutputSpec("notes", df, csv_format(df.schema))
    snapshot = PublishedFolder(spark, str(tmp_path)).publish([output], ["2025-01"])
    assert values(snapshot.read_csv("notes", df.columns), "note") == sorted(notes * 2)


def test_publish_overwrites_only_requested_periods_even_with_no_rows(spark, tmp_path):
    def make_outputs(text, populated_periods):
        df = frame(spark, NOTE_SCHEMA, [(period, text) for period in populated_periods])
        return [OutputSpec("notes", df, parquet_format(df.columns))]

    periods = ["2025-01", "2025-02", "2025-03"]
    folder = PublishedFolder(spark, str(tmp_path))
    folder.publish(make_outputs("old", periods), periods)
    folder.publish(make_outputs("new", periods[:2]), periods[1:])
    remaining = values(
        folder.current().read("notes", "parquet", NOTE_SCHEMA),
        "reporting_period",
        "note",
    )
    assert remaining == [("2025-01", "old"), ("2025-02", "new")]
    assert spark.read.parquet(
        f"{folder.current().folders['2025-03']}/notes"
    ).columns == ["reporting_period", "note"]


@pytest.fixture
def database(spark):
    return JdbcDatabase.in_memory(spark)


def publish(spark, database, rows):
    database.publish_runs(
        frame(spark, "run_id bigint, cut_name string, amount double", rows), "mart"
    )


def test_republishing_run_replaces_rows_without_duplicates(spark, database):
    first_row = (1, "Étang " * 20_000, 1 / 3)
    second_row = (2, "étang", None)
    publish(spark, database, [first_row, (2, "half done", 0.0)])
    publish(spark, database, [second_row, second_row])
    assert values(database.read(spark, "mart"), "run_id", "cut_name", "amount") == [
        first_row,
        second_row,
    ]


def test_publish_deduplicates_rows_from_retried_task(spark, database, monkeypatch):
    def append_with_one_retry(self, df, table):
        for _ in range(
            attempt_counts.pop() if attempt_counts and not df.isEmpty() else 1
        ):
            original_append(self, df, table)

    original_append = JdbcDatabase._append
    attempt_counts = [2]
    monkeypatch.setattr(JdbcDatabase, "_append", append_with_one_retry)
    publish(spark, database, [(1, None, 1.0)])
    assert (
        values(database.read(spark, "mart"), "run_id", "cut_name") == [(1, None)]
        and not attempt_counts
    )


def test_failed_write_leaves_published_run_intact(spark, database):
    short_varchar_db = JdbcDatabase(database.url, text_type="VARCHAR(5)")
    publish(spark, short_varchar_db, [(1, "short", 1.0)])
    with pytest.raises(Py4JJavaError, match="truncation"):
        publish(spark, database, [(1, "fits", 2.0), (1, "far too long", 3.0)])
    assert values(database.read(spark, "mart"), "cut_name") == ["short"]
