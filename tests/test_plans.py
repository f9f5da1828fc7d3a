"""Tests for physical plan properties that matter only at scale and whose regressions would not change results."""

import re

import pytest

from tallyward import runtime
from tallyward.queries import events, kpis, providers, runs, validation
from tallyward.queries.inputs import Inputs, RunInputs
from tallyward.sources.drops import read_landing_files
from tallyward.sources.feed_files import decode_files


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (events.staged_records, 0),
        (validation.npi_issues, 0),
        (validation.market_team_issues, 0),
        (events.event_fact, 1),
        (events.latest_provider_state, 2),
        (kpis.kpi_snapshot, 3),
        (kpis.rolling_forecast, 3),
    ],
)
def test_shuffle_budget(spark, small_tables, plan_of, report, shuffles):
    assert (
        len(re.findall(r"\bExchange ", plan_of(report(spark, small_tables))))
        == shuffles
    )


@pytest.mark.parametrize(
    "report",
    [
        validation.issue_breakdown,
        runs.kpi_trend,
        kpis.headline_kpis,
        kpis.kpi_health_status,
        providers.backlog_outlook,
    ],
)
def test_plan_has_no_python_udfs_nested_loop_joins_or_unpartitioned_windows(
    spark, small_tables, plan_of, report
):
    plan = plan_of(report(spark, small_tables))
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("inputs", [Inputs, RunInputs])
def test_issue_log_scans_each_feed_three_times(
    spark, small_tables, plan_of, monkeypatch, inputs
):
    def capture_plan_and_collect(df):
        plans.append(plan_of(df))
        return original_collect(df)

    plans, dataframe_cls = [], type(spark.range(0))
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(dataframe_cls, "collect", capture_plan_and_collect)
    monkeypatch.setattr(dataframe_cls, "checkpoint", None)
    monkeypatch.setattr(dataframe_cls, "write", None)
    plans.append(plan_of(inputs(spark, small_tables).issues))
    assert [
        len(re.findall(r"FileScan parquet \[reporting_period#", plan)) for plan in plans
    ] == [3, 6]


def test_issue_log_shuffles_once_for_rows_and_once_for_work_items(
    spark, small_tables, plan_of
):
    shuffle_keys = re.findall(
        r"\bExchange \w+\((.*), \d+\)", plan_of(Inputs(spark, small_tables).issues)
    )
    # The single-key shuffle only computes the distinct reporting periods.
    assert sorted(len(keys.split(", ")) for keys in shuffle_keys) == [1, 3, 5]


def test_kpi_snapshot_prunes_descriptive_columns(spark, small_tables, plan_of):
    plan = plan_of(kpis.kpi_snapshot(spark, small_tables))
    assert not re.search("address_line|phone_number|specialty_name#|owner_name#", plan)


def test_period_filter_is_pushed_down_to_all_three_scans(spark, small_tables, plan_of):
    january_df = kpis.kpi_snapshot(spark, small_tables).filter(
        "reporting_period = '2025-01'"
    )
    assert plan_of(january_df).count("EqualTo(reporting_period,2025-01)") == 3


def test_top_n_applies_partial_limit_before_shuffle(spark, small_tables, plan_of):
    assert re.search(
        "WindowGroupLimit .* 25, Partial",
        plan_of(events.open_queue_top_n(spark, small_tables)),
    )


def test_period_filter_skips_landing_files_of_other_periods(spark, tmp_path):
    for period in ("2025-01", "2025-02"):
        (tmp_path / period).mkdir()
        (tmp_path / period / "provider_roster_a.csv").write_text(f"NPI\n{period}")
    files_df = read_landing_files(spark, str(tmp_path))
    (tmp_path / "2025-01" / "provider_roster_a.csv").unlink()
    assert decode_files(files_df.filter("reporting_period = '2025-02'")).select(
        "records"
    ).collect() == [([["2025-02"]],)]


def test_listing_avoids_per_file_py4j_calls_and_lists_only_requested_periods(
    spark, tmp_path, monkeypatch
):
    def send_command_spy(command, *args, **kwargs):
        calls.append(command)
        return original_send(command, *args, **kwargs)

    (tmp_path / "2025-01").mkdir()
    for i in range(3_000):
        (tmp_path / "2025-01" / f"_{i}").touch()
    # Simulate a directory that cannot be listed with a symlink loop.
    (tmp_path / "2025-02").symlink_to("2025-02")
    calls = []
    gateway = spark.sparkContext._gateway._gateway_client
    original_send = gateway.send_command
    monkeypatch.setattr(gateway, "send_command", send_command_spy)
    assert (
        read_landing_files(spark, str(tmp_path), ["2025-01", "2025-03"]).count()
        == 3_000
    )
    assert sum(command.startswith("c") for command in calls) < 500


def test_scratch_folder_is_deleted_on_exit_and_siblings_are_preserved(spark):
    sibling_df = runtime.written(spark.range(3), runtime.scratch_path(spark, "kept"))
    with runtime.scratch_folder(spark, "passing") as scratch_dir:
        runtime.written(sibling_df, f"{scratch_dir}/copy")
    assert not runtime.path_exists(spark, scratch_dir)
    assert sibling_df.count() == 3


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", {"spark.sql.warehouse.dir": "file:/one/machine"}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR):
        runtime.scratch_path(spark, "anything")
