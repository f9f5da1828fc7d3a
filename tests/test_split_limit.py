"""Loads and reports cap the input split size so that each task can hold its rows for a shuffle."""

import pytest

from tallyward.queries.inputs import Inputs, RunInputs, empty_warehouse
from tests.builders import session_settings

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(
    ("given", "in_force"), [("128m", str(32 * 2**20)), ("16m", "16m")]
)
def test_load_job_caps_split_size_unless_already_smaller(spark, given, in_force):
    with session_settings(spark, {MAX_PARTITION_BYTES_CONF: given}):
        empty_warehouse(spark)
        assert spark.conf.get(MAX_PARTITION_BYTES_CONF) == in_force


@pytest.mark.parametrize("inputs", [Inputs, RunInputs])
@pytest.mark.parametrize("rows", ["lean_events", "issues"])
def test_report_without_store_caps_feed_split_size(spark, odd_tables, inputs, rows):
    with session_settings(spark, {MAX_PARTITION_BYTES_CONF: "128m"}):
        getattr(inputs(spark, odd_tables), rows)
        assert spark.conf.get(MAX_PARTITION_BYTES_CONF) == str(32 * 2**20)
