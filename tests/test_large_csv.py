"""Tests that parallel reads of large CSV files match single-task reads. Some test files are intentionally malformed."""

import random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tallyward.runtime import scratch_path
from tallyward.sources import large_csv
from tallyward.sources.drops import read_landing_files
from tallyward.sources.feed_files import (
    decode_files,
    extract_raw_records,
    build_file_manifest,
)
from tallyward.streaming.files import FileIngest
from tests.builders import (
    make_csv_bytes,
    make_hadoop_only_path,
    session_settings,
    values,
    make_workbook_bytes,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def drops(tmp_path):
    rng = random.Random(6)
    edge_case_rows = [
        ["".join(rng.choices('ab",\n\né', k=rng.randrange(9))) for _ in range(3)]
        for _ in range(400)
    ]
    valid_csv = b"\xef\xbb\xbf\r\n" + make_csv_bytes(
        [["NPI", "two\nlines", "Market"], *edge_case_rows], "\r\n"
    )
    contents = {
        "provider_roster_[all] 100%.csv": valid_csv
        + b'\n\n5" disk,short\n' * 150
        + b"no,line,end",
        "provider_roster_long_cell.csv": make_csv_bytes(
            [["NPI"], ["line\n" * 900], ["after"]]
        ),
        "provider_roster_header_only.csv": b"NPI," * 900,
        "provider_roster_small.csv": b"NPI\n1\n",
        "provider_roster_stray.bak": valid_csv,
        "directory_audit_too_wide.csv": valid_csv + b"1,2,3,4\n" + b"1\n" * 50,
        "directory_audit_not_utf8.csv": valid_csv + b"\xff\n",
        "directory_audit_unclosed.csv": valid_csv + b'"open\n1,2\n',
        "directory_audit_no_header.csv": b"\n" * 3_000,
        "onboarding_tracker_a.xlsx": make_workbook_bytes([["NPI"], ["1"]]),
    }
    (tmp_path / "drops" / "2025-01").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "drops" / "2025-01" / name).write_bytes(content)
    return str(tmp_path / "drops")


def collect_manifest_and_records(chunks_df):
    return (
        build_file_manifest(chunks_df).drop("problem").toArrow(),
        extract_raw_records(chunks_df).toArrow(),
    )


@settings(database=None, deadline=None, max_examples=2, phases=[Phase.generate])
@given(st.randoms(use_true_random=True))
def test_random_csv_decodes_identically_at_any_size_threshold(
    spark, tmp_path_factory, rng
):
    root = tmp_path_factory.mktemp("any")
    (root / "2025-01").mkdir()
    tokens = [
        b"a",
        b"a",
        b",",
        b'"',
        b'""',
        b"\r",
        b"\n",
        b"\n",
        b"\r\n",
        "\N{BOM}".encode(),
    ]
    for i in range(60):
        prefix = b"".join(rng.choices(tokens[5:], k=rng.randrange(4))) + rng.choice(
            [b"", b"a,b,c,d,e,f"]
        )
        content = prefix + b"".join(rng.choices(tokens, k=rng.randrange(1, 2 + i)))
        (root / "2025-01" / f"provider_roster_{i}.csv").write_bytes(content)
    files_df = read_landing_files(spark, str(root))
    expected_tables = collect_manifest_and_records(decode_files(files_df))

    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(large_csv, "RECORDS_PER_PIECE", rng.randint(1, 3))
        patcher.setattr(large_csv, "_BUNDLE_BYTES", rng.randint(1, 12))
        for threshold in (0, rng.randrange(1, 60)):
            chunks_df = large_csv.decode_files_of_any_size(
                files_df, f"{root}/{threshold}", large_file_bytes=threshold
            )
            for actual, expected in zip(
                collect_manifest_and_records(chunks_df), expected_tables
            ):
                assert_same_rows(actual, expected)


def test_streaming_ingest_and_count_only_pass_avoid_whole_file_reads(
    spark, drops, tmp_path
):
    files_df = read_landing_files(spark, drops)
    columns = ("source_file_name", "file_state", "row_count")
    expected = values(build_file_manifest(decode_files(files_df)), *columns)
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "2999"}):
        job = FileIngest(spark, str(tmp_path / "job"), large_file_bytes=100)
        job.start(read_landing_files(spark, drops, streaming=True)).awaitTermination()
        count_only_df = large_csv.decode_files_of_any_size(
            files_df, str(tmp_path), large_file_bytes=100, with_records=False
        )
        assert (
            values(job.manifest.read(), *columns)
            == values(build_file_manifest(count_only_df), *columns)
            == expected
        )
        assert extract_raw_records(count_only_df).isEmpty()
    assert job.staged.read().count() == sum(
        row_count or 0 for *_, row_count in expected
    )


def test_splitting_preserves_results_and_avoids_whole_file_reads(
    spark, drops, tmp_path, monkeypatch
):
    unsplit_df = decode_files(read_landing_files(spark, drops))
    assert (
        values(build_file_manifest(unsplit_df), "file_state")
        == ["ignored"] + ["loaded"] * 5 + ["unreadable"] * 4
    )
    expected_tables = collect_manifest_and_records(unsplit_df)

    monkeypatch.setattr(large_csv, "RECORDS_PER_PIECE", 37)
    size_limits = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.sources.binaryFile.maxLength": "2999",
    }
    with session_settings(spark, size_limits):
        files_df = read_landing_files(spark, drops)
        actual_tables = collect_manifest_and_records(
            large_csv.decode_files_of_any_size(
                files_df, str(tmp_path), large_file_bytes=100
            )
        )
    for actual, expected in zip(actual_tables, expected_tables):
        assert_same_rows(actual, expected)


def test_splits_file_without_relisting_its_directory(
    spark, drops, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.read), "text", None)
    files_df = read_landing_files(spark, drops).filter(
        "source_file_name = 'provider_roster_long_cell.csv'"
    )
    chunks_df = large_csv.decode_files_of_any_size(
        files_df, str(tmp_path), large_file_bytes=1_000
    )
    assert values(build_file_manifest(chunks_df), "file_state", "row_count") == [
        ("loaded", 2)
    ]
    bundles_df = spark.read.parquet(str(tmp_path / "bundles"))
    assert values(bundles_df, "split", "length(content) <= 1005") == [
        (offset, True) for offset in range(0, 5_000, 1_000)
    ]


def test_hadoop_only_filesystem_returns_same_records_as_local(spark, drops, tmp_path):
    def read_records(root):
        files_df = read_landing_files(spark, root, ["2025-01"])
        chunks_df = large_csv.decode_files_of_any_size(
            files_df, scratch_path(spark, "pieces"), large_file_bytes=100
        )
        return extract_raw_records(chunks_df).toArrow()

    assert_same_rows(
        read_records(f"{make_hadoop_only_path(spark, tmp_path)}/drops"),
        read_records(drops),
    )
