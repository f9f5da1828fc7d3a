"""Tests for streaming jobs under out-of-order data, restarts and replayed micro-batches."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyward.operators.events import build_events
from tallyward.operators.kpis import compute_kpi_snapshots
from tallyward.operators.series import with_variance
from tallyward.operators.staging import stage_feeds
from tallyward.sources.drops import read_landing_files
from tallyward.store.journal import RestatedTable
from tallyward.store.table import CompactedTable, Table
from tallyward.streaming.arrivals import ArrivalMonitor
from tallyward.streaming.events import EventUpsert
from tallyward.streaming.files import LandingFolderIngest, FileIngest
from tallyward.streaming.kpis import KpiMaintenance
from tallyward.streaming.validation import RowValidation
from tests.builders import (
    make_feed_tables,
    frame,
    onboarding,
    make_reference_data,
    roster,
    values,
)
from tests.comparison import assert_same_rows


def catch_up(job, stream_df, crash=False):
    """Process all available input. With ``crash``, first fail between writing and committing a batch, then restart."""
    if crash:
        original_process = job.process

        def process_then_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise OSError("lost the cluster")

        with pytest.MonkeyPatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="lost the cluster"
        ):
            patcher.setattr(job, "process", process_then_fail)
            job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()


@pytest.fixture
def deliver(spark, tmp_path):
    def deliver_file(job, file_name, *rows, crash=False):
        streams = {}
        for feed, feed_df in make_feed_tables(
            spark, [row | {"source_file_name": file_name} for row in rows]
        ).items():
            feed_df.write.mode("append").parquet(str(tmp_path / feed))
            streams[feed] = spark.readStream.schema(feed_df.schema).parquet(
                str(tmp_path / feed)
            )
        catch_up(job, stage_feeds(streams), crash)

    return deliver_file


def test_landing_files_are_staged_exactly_once(spark, tmp_path):
    def write_landing_file(period, file_name, content):
        (tmp_path / "drops" / period).mkdir(parents=True, exist_ok=True)
        (tmp_path / "drops" / period / file_name).write_bytes(content)

    job = FileIngest(spark, str(tmp_path / "job"))
    write_landing_file("2025-02", "provider_roster_a.csv", b"NPI\n1\n2\n")
    stream_df = read_landing_files(spark, str(tmp_path / "drops"), streaming=True)
    catch_up(job, stream_df)
    write_landing_file("2024-07", "directory_audit_late.csv", b"Market,NPI\nNorth,3\n")
    # Intentionally corrupt file.
    write_landing_file("2025-02", "provider_roster_b.csv", b"\xff")
    catch_up(job, stream_df, crash=True)
    staged_rows = values(job.staged.read(), "provider_npi", "reporting_period")
    assert staged_rows == [("1", "2025-02"), ("2", "2025-02"), ("3", "2024-07")]
    assert values(job.manifest.read(), "file_state") == [
        "loaded",
        "loaded",
        "unreadable",
    ]


def test_landing_folder_manifest_includes_empty_and_hidden_files(spark, tmp_path):
    def write_landing_file(period, file_name, content):
        (tmp_path / "drops" / period).mkdir(parents=True, exist_ok=True)
        (tmp_path / "drops" / period / file_name).write_bytes(content)

    job = LandingFolderIngest(
        spark, str(tmp_path / "job"), str(tmp_path / "drops"), ["2025-01", "2025-02"]
    )
    write_landing_file("2025-01", "provider_roster_a.csv", b"")
    write_landing_file("2025-01", ".lock", b"x")
    write_landing_file("2024-12", "provider_roster_unwatched.csv", b"NPI\n9\n")
    catch_up(job, job.ticks(), crash=True)
    write_landing_file("2025-01", "provider_roster_a.csv", b"NPI\n1\n")
    write_landing_file("2025-02", "provider_roster_a.csv", b"NPI\n2\n")
    catch_up(job, job.ticks(), crash=True)
    catch_up(job, job.ticks())
    assert values(job.staged.read(), "provider_npi") == ["1", "2"]
    assert values(job.manifest.read(), "source_file_name", "file_state") == [
        (".lock", "ignored"),
        ("provider_roster_a.csv", "ignored"),
        *[("provider_roster_a.csv", "loaded")] * 2,
    ]


def test_first_occurrence_is_flagged_once_when_duplicates_arrive(
    spark, tmp_path, deliver
):
    job = RowValidation(spark, str(tmp_path / "job"), make_reference_data(spark))
    deliver(job, "b", roster(market_name=None), roster())
    deliver(job, "c", roster(market_name=None), crash=True)
    deliver(
        job, "a", roster(market_name=None), roster(market_name=" "), roster("2025-02")
    )
    issues_df = job.issues.read()
    duplicates_df = issues_df.filter("issue_type = 'duplicate_provider_market'")
    assert values(duplicates_df, "source_file_name", "source_row_num") == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]
    assert issues_df.filter("issue_type = 'missing_required_field'").count() == 4


@pytest.mark.parametrize("compacting", [False, True])
def test_events_and_kpis_follow_merge_rules_regardless_of_arrival_order(
    spark, tmp_path, deliver, compacting
):
    def get_team_totals():
        totals_df = job.snapshots().filter(
            "cut_type = 'team' AND kpi_code = 'total_records_received'"
        )
        return values(totals_df, "reporting_period", "cut_name", "prior_period_value")

    job = KpiMaintenance(spark, str(tmp_path / "job"))
    if compacting:
        job._events = replace(job._events, least_cost=0)
    deliver(job, "m", onboarding(workflow_status="pending"))
    assert job.events().isEmpty()
    deliver(job, "m", roster(), roster("2025-02"))
    assert get_team_totals() == [("2025-01", "T1", None), ("2025-02", "T1", 1)]
    deliver(job, "z", roster(team_code="T2"), crash=True)
    deliver(job, "a", roster(team_code="T3"))
    assert values(job.events(), "reporting_period", "team_code", "event_status") == [
        ("2025-01", "T2", "pending"),
        ("2025-02", "T1", "completed"),
    ]
    assert get_team_totals() == [("2025-01", "T2", None), ("2025-02", "T1", None)]


def test_late_row_is_written_incrementally_without_reading_stored_tables(
    spark, tmp_path, deliver, monkeypatch
):
    jobs = {
        "events": EventUpsert(spark, str(tmp_path / "job")),
        "issues": RowValidation(
            spark, str(tmp_path / "job"), make_reference_data(spark)
        ),
    }
    monkeypatch.setattr(Table, "read", None)
    initial_rows = [roster(market_name=f"M{i}") for i in range(100)]
    for file_name, rows in (("a", initial_rows), ("late", initial_rows[:1])):
        deliver(jobs["events"], file_name, *rows)
        deliver(jobs["issues"], file_name)
    # Every row has an unknown-market issue, and the late row also triggers two duplicate issues.
    row_counts = {
        table: spark.read.parquet(str(tmp_path / "job" / table)).count()
        for table in jobs
    }
    assert row_counts == {"events": 101, "issues": 103}


def test_late_batch_updates_only_affected_keys(spark, tmp_path, monkeypatch):
    def write_landing_file(file_name, rows):
        roster_df = make_feed_tables(
            spark, [row | {"source_file_name": file_name} for row in rows]
        )["provider_roster"]
        roster_df.coalesce(1).write.mode("append").parquet(landing_dir)

    def make_row(i, **overrides):
        return roster(
            f"2025-0{1 + i % 2}",
            provider_npi=str(i // 6),
            market_name=f"M{i % 3}",
            **overrides,
        )

    job = KpiMaintenance(spark, str(tmp_path / "job"))
    landing_dir = str(tmp_path / "landing")
    write_landing_file("a", [make_row(i) for i in range(20_000)])
    monkeypatch.setattr(CompactedTable, "read", None)
    stream_df = spark.readStream.schema(spark.read.parquet(landing_dir).schema).parquet(
        landing_dir
    )
    query_chain = job.start(
        stage_feeds({"provider_roster": stream_df}), processingTime="0 seconds"
    )
    try:
        query_chain.processAllAvailable()
        updated_rows = [
            make_row(i, team_code="T2", workflow_status="pending")
            for i in range(0, 1_600, 2)
        ]
        write_landing_file(
            "b", updated_rows + [make_row(i) for i in range(19_900, 20_100)]
        )
        query_chain.processAllAvailable()
    finally:
        query_chain.stop()

    last_batches = [
        [batch for batch in query.recentProgress if batch.numInputRows][-1]
        for query in query_chain.queries
    ]
    # 800 keys are updated (one retraction and one insertion each), 100 are new and 100 leave the KPIs unchanged.
    # The last query reads those rows twice: once for the sums and once for the reference counts.
    assert [batch.numInputRows for batch in last_batches] == [1_000, 1_000, 2 * 1_700]
    assert all(
        batch.stateOperators[0].numRowsUpdated <= 1_000 for batch in last_batches
    )
    expected_df = with_variance(
        compute_kpi_snapshots(
            build_events(
                stage_feeds({"provider_roster": spark.read.parquet(landing_dir)})
            )
        )
    )
    assert_same_rows(
        job.snapshots().select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize("step", ["retractions", "totals"])
def test_npi_is_counted_until_last_event_is_retracted_despite_batch_replay(
    spark, tmp_path, deliver, monkeypatch, step
):
    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("lost the cluster")

    job = KpiMaintenance(spark, str(tmp_path / "job"))
    deliver(
        job,
        "a",
        roster(),
        roster(market_name="South"),
        roster(provider_npi="2"),
        roster(provider_npi=None),
    )
    original_process = getattr(job, step).process
    initial_df = job.snapshots()
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="lost the cluster"
    ):
        patcher.setattr(getattr(job, step), "process", process_then_fail)
        deliver(
            job, "b", roster(team_code="T2"), roster(provider_npi="2", team_code="T2")
        )
    deliver(job, "nothing")
    unique_npi_rate_df = job.snapshots().filter(
        "cut_type != 'market' AND kpi_code = 'unique_npi_rate'"
    )
    counts = values(
        unique_npi_rate_df, "cut_name", "numerator_value", "denominator_value"
    )
    assert counts == [("All", 2, 4), ("T1", 1, 2), ("T2", 2, 2)]
    assert set(values(initial_df.filter("cut_type = 'team'"), "cut_name")) == {"T1"}


def test_restatement_is_atomic_idempotent_and_preserves_earlier_months(
    spark, tmp_path, monkeypatch
):
    def restate_from(first_month, step, amount, last_month=3):
        rows = [(f"2025-0{month}", amount) for month in range(1, last_month + 1)]
        table.restate(frame(spark, table.ddl, rows), f"2025-0{first_month}", step)

    def fail(*_):
        raise OSError("stopped")

    def collect_amounts(df):
        return [amount for _, amount in values(df, "reporting_period", "amount")]

    table = RestatedTable(spark, str(tmp_path), "reporting_period string, amount int")
    assert table.read().isEmpty()
    restate_from(1, step=0, amount=10)
    initial_df = table.read()
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr("tallyward.store.journal.create_record", fail)
        restate_from(2, step=1, amount=-1)
    assert collect_amounts(table.read()) == [10, 10, 10]
    restate_from(3, step=1, amount=20)
    restate_from(1, step=1, amount=-1)
    assert collect_amounts(table.read()) == [10, 10, 20]
    restate_from(2, step=4, amount=30, last_month=2)
    assert collect_amounts(table.read()) == [10, 30] and collect_amounts(
        initial_df
    ) == [10, 10, 10]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


@pytest.fixture
def versions(spark, tmp_path):
    ddl = "reporting_period string, id int, version int, generation int"
    partition_cols = ["reporting_period", "generation"]
    return CompactedTable(
        spark,
        str(tmp_path / "table"),
        ddl,
        partition_cols,
        key=["reporting_period", "id"],
        version="version",
        least_cost=0,
    )


def restate(table, period, num_rows, version):
    table.upsert(
        table.spark.range(num_rows).selectExpr(
            "id", f"'{period}' AS reporting_period", f"{version} AS version"
        )
    )


def test_compaction_bounds_read_amplification_after_many_upserts(versions, tmp_path):
    restate(versions, "2025-01", 5, 0)
    restate(versions, "2025-02", 20, 0)
    january_files = sorted(tmp_path.glob("table/*=2025-01/*/*"))
    initial_df = versions.current()
    for version in range(1, 10):
        restate(versions, "2025-02", 10, version)
        assert versions.read(reporting_period=["2025-02"]).count() <= 40
    assert values(
        versions.current().groupBy("version").count(), "version", "count"
    ) == [(0, 15), (9, 10)]
    # The first write is compacted. After that, it takes two more files to exceed twice the cost of a single file.
    assert set(values(versions.read(reporting_period=["2025-02"]), "generation")) == {
        1 + 9 // 2
    }
    assert sorted(tmp_path.glob("table/*=2025-01/*/*")) == january_files
    assert values(initial_df, "version") == [0] * 25


def test_interrupted_compaction_is_ignored_and_retried(versions, monkeypatch):
    def fail(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(CompactedTable, "_mark_complete", fail)
        restate(versions, "2025-01", 2, 0)
    assert values(versions.read(), "id", "generation") == [(0, 0), (1, 0)]
    restate(versions, "2025-01", 1, 1)
    assert values(versions.current(), "id", "version", "generation") == [
        (0, 1, 1),
        (1, 0, 1),
    ]


def test_out_of_order_arrivals_are_counted(spark, tmp_path, deliver):
    job = ArrivalMonitor(spark, str(tmp_path / "job"))
    on_time_ts = datetime(2025, 2, 5, 23, 59)
    late_ts = datetime(2025, 2, 6)
    deliver(
        job,
        "a",
        roster(landed_at=on_time_ts),
        roster(landed_at=late_ts, provider_npi=None, market_name=None),
    )
    deliver(job, "b", roster(landed_at=on_time_ts), crash=True)
    assert values(
        job.counts(),
        "days_after_period",
        "is_late",
        "file_count",
        "row_count",
        "incomplete_rows",
    ) == [
        (5, False, 2, 2, 0),
        (6, True, 0, 1, 1),
    ]
