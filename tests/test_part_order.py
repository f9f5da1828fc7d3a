"""Records without an explicit sort order are sorted by a hash computed after the shuffle."""

import re

from tallyward.sinks.formats import text_format
from tallyward.sinks.parts import OutputSpec, write_part_files


def test_sort_hash_is_computed_after_shuffle_and_orders_records(spark, tmp_path):
    def read_lines(name):
        return (tmp_path / "2025-01" / name / "part-00000000.txt").read_text().split()

    df = spark.range(50).selectExpr(
        "id", "string(id) AS note", "'2025-01' AS reporting_period"
    )
    outputs = [
        OutputSpec("hashed", df, text_format("note")),
        OutputSpec("numbered", df, text_format("note"), order="id"),
    ]
    file_metadata_df = write_part_files(outputs, ["2025-01"], tmp_path.as_uri())
    plan = file_metadata_df._jdf.queryExecution().executedPlan().toString()
    after_shuffle, before_shuffle = re.split(r"\bExchange ", plan)
    assert "xxhash64" in after_shuffle and "xxhash64" not in before_shuffle

    file_metadata_df.collect()
    sorted_by_hash = sorted(
        df.selectExpr(f"xxhash64({text_format('note').record})", "note").collect()
    )
    assert read_lines("hashed") == [note for _, note in sorted_by_hash]
    assert read_lines("numbered") == list(map(str, range(50)))
