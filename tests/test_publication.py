"""Tests for publishing with crashes, task retries and large outputs. All data and file corruption are synthetic."""

import json
import os
import shutil
import signal
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyward import runtime, storage
from tallyward.plans.handover import HandoverFolder, list_outputs
from tallyward.sinks.formats import csv_format, parquet_format, text_format
from tallyward.sinks.parts import OutputSpec, hash_bucket_expr
from tallyward.sinks.published import PublishedFolder
from tests.builders import frame, session_settings, values, read_published_files

NOTE_SCHEMA = "reporting_period string, note string"
PERIODS = ["2025-01", "2025-02"]

FLAKY_WRITER_SCRIPT = """
import sys
from dataclasses import replace
from pyspark import TaskContext
from tallyward.runtime import build_session
from tallyward.sinks.published import PublishedFolder
from tests.test_publication import numbered_notes

def flaky(encode, log):
    written = []
    def encode_or_fail(records):
        written.append(len(records))
        if TaskContext.get().attemptNumber() == 0 and len(written) == 3:
            open(log, "w").close()
            raise OSError("lost the executor")
        return encode(records)
    return encode_or_fail

spark = build_session("local[2, 2]", {"spark.sql.shuffle.partitions": 3})
output = numbered_notes(spark)
output = replace(output, format=replace(output.format, encode=flaky(output.format.encode, sys.argv[2])))
PublishedFolder(spark, sys.argv[1], part_bytes=2_000).publish([output], ["2025-01"])
"""

# Sends itself SIGKILL just before the manifest is committed, so no cleanup runs.
CRASHING_WRITER_SCRIPT = """
import os
import signal
import sys
from tallyward.runtime import build_session
from tallyward.sinks.published import PublishedFolder
from tests.test_publication import PERIODS, notes

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": 2})
with PublishedFolder(spark, sys.argv[1]).publishing(notes(spark, "new"), dict(zip(PERIODS, (3, 4))), "store"):
    os.link = lambda *_: signal.raise_signal(signal.SIGKILL)
"""


def notes(spark, text, periods=PERIODS):
    df = frame(spark, NOTE_SCHEMA, [(period, text) for period in periods])
    return [
        OutputSpec(name, df, text_format("note"))
        for name in ("first.txt", "second.txt")
    ]


def numbered_notes(spark):
    df = spark.range(2_000).selectExpr(
        "'2025-01' AS reporting_period", "string(id) AS note"
    )
    return OutputSpec(
        "notes.csv",
        df,
        csv_format(df.schema),
        hash_bucket_expr({"2025-01": 2_000}, 500),
    )


def read_published_outputs(folder, period):
    """Return the contents of both outputs for a period, resolved through the current manifest."""
    period_dir = Path(folder.current([period]).folders[period].removeprefix("file:"))
    return [
        path.read_text().strip() for path in sorted(period_dir.glob("*.txt/part-*"))
    ]


@pytest.mark.parametrize("kind", [PublishedFolder, HandoverFolder])
def test_publish_is_atomic_and_recoverable_after_crash_at_any_step(
    spark, tmp_path, monkeypatch, kind
):
    def with_crash_snapshot(step):
        def snapshot_then_call(*args):
            crash_dirs.append(
                shutil.copytree(tmp_path / "live", tmp_path / f"stop-{len(crash_dirs)}")
            )
            return step(*args)

        return snapshot_then_call

    crash_dirs = []
    folder = kind(spark, str(tmp_path / "live"))
    with folder.publishing(notes(spark, "old"), dict(zip(PERIODS, (1, 2))), "store"):
        pass
    monkeypatch.setattr(
        "tallyward.sinks.published.create_record",
        with_crash_snapshot(storage.create_record),
    )
    monkeypatch.setattr(
        "tallyward.store.journal.create_record",
        with_crash_snapshot(storage.create_record),
    )
    monkeypatch.setattr(
        "tallyward.plans.handover.move", with_crash_snapshot(runtime.move)
    )
    with folder.publishing(notes(spark, "new"), dict(zip(PERIODS, (3, 4))), "store"):
        pass
    monkeypatch.undo()

    assert (
        len(crash_dirs) == (6 if kind is HandoverFolder else 2)
        and folder.pending() == []
    )
    for step_index, crash_dir in enumerate(crash_dirs):
        crashed_folder = kind(spark, str(crash_dir))
        assert [
            text
            for period in PERIODS
            for text in read_published_outputs(crashed_folder, period)
        ] in (["old"] * 4, ["new"] * 4)
        for _ in range(2):
            for version in crashed_folder.pending():
                crashed_folder.complete(version, [3, 4])
        assert [
            read_published_outputs(crashed_folder, period) for period in PERIODS
        ] == [["new" if step_index else "old"] * 2] * 2
        assert len(list(crash_dir.glob("_manifests/*.json"))) == (
            2 if step_index else 1
        )
        for period in PERIODS if kind is HandoverFolder else ():
            assert [
                path.read_text().strip()
                for path in crash_dir.glob(f"{period}/*.txt/part-*")
            ] == read_published_outputs(crashed_folder, period)


def test_killed_writer_leaves_old_version_and_recovery_commits_all_periods_atomically(
    spark, tmp_path
):
    folder = PublishedFolder(spark, str(tmp_path / "out"))
    with folder.publishing(notes(spark, "old"), dict(zip(PERIODS, (1, 2))), "store"):
        pass
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    command = [sys.executable, "-c", CRASHING_WRITER_SCRIPT, tmp_path / "out"]
    assert (
        subprocess.run(command, cwd=tmp_path, env=env, timeout=300).returncode
        == -signal.SIGKILL
    )
    assert [read_published_outputs(folder, period) for period in PERIODS] == [
        ["old"] * 2
    ] * 2
    folder.complete(*folder.pending(), current_run_ids=[3, 4])
    assert [read_published_outputs(folder, period) for period in PERIODS] == [
        ["new"] * 2
    ] * 2
    assert (
        len(list(tmp_path.glob("out/_manifests/*.json"))) == 2
        and folder.current().damaged_files().isEmpty()
    )


def test_concurrent_publishes_of_different_periods_have_no_lost_updates(
    spark, tmp_path
):
    def publish(period):
        PublishedFolder(spark, str(tmp_path)).publish(
            notes(spark, period, [period]), [period]
        )

    periods = [f"2025-0{month}" for month in range(1, 7)]
    folder = PublishedFolder(spark, str(tmp_path))
    with ThreadPoolExecutor(len(periods)) as pool:
        list(pool.map(publish, periods))
    assert [read_published_outputs(folder, period) for period in folder.periods()] == [
        [period] * 2 for period in periods
    ]


def test_latest_run_stays_current_regardless_of_commit_order_and_readers_keep_their_snapshot(
    spark, tmp_path
):
    folder = PublishedFolder(spark, str(tmp_path))
    period = PERIODS[0]
    with folder.publishing(notes(spark, "slow"), {period: 1}, "store"):
        with folder.publishing(notes(spark, "quick"), {period: 2}, "store"):
            assert folder.current().folders == {}
    assert read_published_outputs(folder, period) == ["quick"] * 2

    snapshot = folder.current()
    with pytest.raises(OSError, match="no ledger"), folder.publishing(
        notes(spark, "unrecorded"), {period: 3}, "store"
    ):
        raise OSError("no ledger")
    folder.complete(*folder.pending(), current_run_ids=[2])
    assert read_published_outputs(folder, period) == ["quick"] * 2
    with folder.publishing(notes(spark, "rebuilt"), {period: 1}, "another store"):
        pass
    assert read_published_outputs(folder, period) == ["rebuilt"] * 2
    assert values(snapshot.read("first.txt", "text", "value string"), "value") == [
        "quick"
    ]


def test_task_retry_produces_identical_file_names_and_bytes(spark, tmp_path):
    def read_version_files(name):
        (version_dir,) = (tmp_path / name).glob("versions/*")
        return {
            path.relative_to(version_dir): path.read_bytes()
            for path in version_dir.rglob("*")
            if path.is_file()
        }

    command = [
        sys.executable,
        "-c",
        FLAKY_WRITER_SCRIPT,
        tmp_path / "retried",
        tmp_path / "failed once",
    ]
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    with subprocess.Popen(
        command, cwd=tmp_path, env=env, stderr=subprocess.PIPE, text=True
    ) as writer:
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
        ):
            PublishedFolder(spark, str(tmp_path / "calm"), 2_000).publish(
                [numbered_notes(spark)], ["2025-01"]
            )
        _, stderr = writer.communicate(timeout=300)
    assert writer.returncode == 0 and (tmp_path / "failed once").exists(), stderr[
        -3000:
    ]
    assert (
        read_version_files("retried") == read_version_files("calm")
        and len(read_version_files("calm")) > 12
    )


def test_large_output_is_split_by_size_and_checksummed_without_aqe(spark, tmp_path):
    note_expr = "repeat(sha2(string(id), 256), IF(id = 7, 2000, int(id % 5))) AS note"
    df = spark.range(20_000).selectExpr(
        "'2025-01' AS reporting_period", "id", note_expr
    )
    output = OutputSpec(
        "report_pack/long",
        df,
        parquet_format(df.columns),
        hash_bucket_expr({"2025-01": 20_000}, 5_000),
    )
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.sources.binaryFile.maxLength": "1",
    }
    with session_settings(spark, conf_overrides):
        snapshot = HandoverFolder(spark, str(tmp_path), part_bytes=100_000).publish(
            [output], ["2025-01"]
        )
        (output_metadata,) = list_outputs(snapshot).collect()
        assert snapshot.damaged_files().isEmpty()
    paths = sorted(tmp_path.glob("2025-01/report_pack/long/*"))
    assert output_metadata.files == [str(path.relative_to(tmp_path)) for path in paths]
    assert output_metadata.file_hashes == [
        sha256(path.read_bytes()).hexdigest() for path in paths
    ]
    parts = [pq.read_table(path).to_pylist() for path in paths]
    assert all(
        len(part) == 1 or sum(15 + len(row["note"]) for row in part) <= 100_000
        for part in parts
    )
    assert sorted(row["id"] for part in parts for row in part) == list(
        range(output_metadata.record_count)
    )
    assert (
        len({path.name[:13] for path in paths}) == 4
        and output_metadata.record_count == 20_000
    )


def test_handover_skips_other_periods_and_later_verification_detects_corruption(
    spark, tmp_path
):
    folder = HandoverFolder(spark, str(tmp_path))
    folder.publish(notes(spark, "a"), PERIODS)
    (tmp_path / "2025-01/first.txt/part-00000000.txt").write_text("b\n")
    (tmp_path / "2025-01/second.txt/part-00000000.txt").unlink()
    outputs_df = list_outputs(folder.publish(notes(spark, "c"), ["2025-02"]))
    assert [path.split("/")[-3:-1] for path in outputs_df.inputFiles()] == [
        ["2025-02", "checksums.json"]
    ]
    assert values(folder.current().damaged_files(), "file", "problem") == [
        ("2025-01/first.txt/part-00000000.txt", "altered"),
        ("2025-01/second.txt/part-00000000.txt", "missing"),
    ]


@pytest.mark.parametrize("kind", [PublishedFolder, HandoverFolder])
def test_unchanged_files_are_hard_linked_and_changes_preserve_old_versions(
    spark, tmp_path, kind
):
    folder = kind(spark, str(tmp_path))
    for text in ("old", "old", "new"):
        folder.publish(notes(spark, text), ["2025-01"])
    paths = list(tmp_path.glob("**/first.txt/*"))
    assert sorted(path.read_text() for path in paths) == ["new\n", "old\n", "old\n"]
    assert len({path.stat().st_ino for path in paths}) == 2
    assert (
        read_published_outputs(folder, "2025-01") == ["new"] * 2
        and folder.current().damaged_files().isEmpty()
    )


def test_manifest_is_readable_without_spark_and_empty_period_list_publishes_nothing(
    spark, tmp_path
):
    root = tmp_path / "a b%20#"
    folder = PublishedFolder(spark, str(root))
    assert folder.publish(notes(spark, "a"), []).files().isEmpty()
    assert folder.current().contents("first.txt").isEmpty()
    assert values(
        folder.publish(notes(spark, "a", ["2025-01"]), PERIODS).files(), "record_count"
    ) == [0, 0, 1, 1]
    manifest = json.loads((root / "_manifests/00000001.json").read_text())
    assert list(manifest) == PERIODS and manifest["2025-01"]["outputs"] == [
        "first.txt",
        "second.txt",
    ]
    assert [read_published_files(root, period, "first.txt") for period in PERIODS] == [
        [b"a\n"],
        [b""],
    ]
