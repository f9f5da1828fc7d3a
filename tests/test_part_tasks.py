"""Tests for how the buckets of large outputs are distributed across write tasks."""

from dataclasses import replace

from tallyward.sinks import parts
from tallyward.sinks.formats import parquet_format
from tests.builders import values


def test_size_hints_give_each_full_bucket_its_own_task_without_changing_files(
    spark, tmp_path, monkeypatch
):
    def write_and_collect_metadata(output, subdir):
        metadata_df = parts.write_part_files(
            [output, replace(output, name="copy")],
            list(sizes),
            (tmp_path / subdir).as_uri(),
        )
        return values(
            metadata_df, "file", "record_count", "sha256", "spark_partition_id()"
        )

    monkeypatch.setattr(parts, "ROWS_PER_SLOT", 100)
    sizes = {"2025-01": 400, "2025-02": 200}
    df = spark.range(600).selectExpr(
        "id", "IF(id < 400, '2025-01', '2025-02') AS reporting_period"
    )
    unsized_output = parts.OutputSpec(
        "long", df, parquet_format(df.columns), parts.hash_bucket_expr(sizes, 100)
    )
    sized_metadata = write_and_collect_metadata(
        replace(unsized_output, sizes=sizes), "sized"
    )
    assert (
        len({partition_id for *_, partition_id in sized_metadata})
        == len(sized_metadata)
        == 12
    )
    assert [row[:-1] for row in sized_metadata] == [
        row[:-1] for row in write_and_collect_metadata(unsized_output, "unsized")
    ]
