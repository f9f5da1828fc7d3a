"""Tests for the CLI commands that the monthly cycle does not use."""

import json

from tallyward.cli import main
from tallyward.sinks.database import URL_SETTING, JdbcDatabase
from tallyward.store.warehouse import Warehouse
from tallyward.streaming.events import EventUpsert
from tests import demo
from tests.builders import (
    make_feed_tables,
    onboarding,
    roster,
    values,
    read_published_files,
)


def run_cli(*args):
    assert main([str(arg) for arg in args]) == 0


def test_show_config_reflects_settings_file(spark, tmp_path, capsys):
    (tmp_path / "settings.yml").write_text("sla_days: 45")
    run_cli("show-config", "--settings", tmp_path / "settings.yml")
    config = json.loads(capsys.readouterr().out)
    assert (config["sla_days"], len(config["kpis"]), len(config["rules"])) == (
        45,
        9,
        14,
    )


def test_plan_and_ingest_read_landing_directories(spark, tmp_path, capsys):
    demo.write_landing_files(tmp_path / "drops")
    run_cli("plan", "--drops", tmp_path / "drops", "--periods", "2026-03")
    assert "onboarding_tracker_2026_03.xlsx" in capsys.readouterr().out
    for _ in range(2):
        run_cli("ingest", "--drops", tmp_path / "drops", "--root", tmp_path / "job")
    assert spark.read.parquet(str(tmp_path / "job" / "staged")).count() == 39


def test_stream_builds_events_from_feed_tables(spark, tmp_path):
    for name, df in make_feed_tables(
        spark, [roster(), onboarding(workflow_status="pending")]
    ).items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    run_cli("stream", "events", "--tables", tmp_path, "--root", tmp_path / "job")
    assert values(
        EventUpsert(spark, str(tmp_path / "job")).events(), "event_status"
    ) == ["pending"]


def test_save_option_writes_full_report(spark, odd_tables, odd_expected, tmp_path):
    run_cli(
        "--save", tmp_path / "result", "report", "npi_issues", "--tables", odd_tables
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        odd_expected.rows("npi_issues")
    )


def test_backfilled_range_is_published_to_files_and_database(
    spark, odd_tables, tmp_path
):
    store_path = tmp_path / "store"
    run_cli(
        "backfill",
        "--tables",
        odd_tables,
        "--store",
        store_path,
        "--first",
        "2024-11",
        "--last",
        "2024-12",
    )
    warehouse = Warehouse(spark, str(store_path))
    assert values(warehouse.ledger.current(), "reporting_period") == [
        "2024-11",
        "2024-12",
    ]

    run_cli(
        "publish",
        "--store",
        store_path,
        "--published",
        tmp_path,
        "--periods",
        "2024-12",
    )
    commentaries = [
        read_published_files(tmp_path, period, "commentary_preview.txt")
        for period in ("2024-11", "2024-12")
    ]
    assert list(map(len, commentaries)) == [0, 1]

    spark.conf.set(URL_SETTING, JdbcDatabase.in_memory(spark).url)
    try:
        run_cli("publish-sql", "--store", store_path)
        published_df = JdbcDatabase.from_session(spark).read(
            spark, "mart_kpi_snapshots"
        )
    finally:
        spark.conf.unset(URL_SETTING)
    assert published_df.count() == warehouse.snapshots.read().count()
