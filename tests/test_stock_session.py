"""Jobs fall back to a default scratch directory when the Spark session does not configure one."""

import os
import subprocess
import sys
from pathlib import Path

JOBS_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from tallyward.queries import predictions, refresh, streams
from tallyward.runtime import CHECKPOINT_DIR

spark = SparkSession.builder.config(map={"spark.ui.enabled": False, "spark.sql.shuffle.partitions": 4}).getOrCreate()
assert spark.conf.get(CHECKPOINT_DIR, None) is None
for job in (refresh.monthly_refresh, streams.stream_arrival_monitor, predictions.turnaround_estimate):
    assert job(spark, sys.argv[1]).count() > 0
"""


def test_refresh_streaming_and_model_jobs_run_without_checkpoint_config(
    small_tables, tmp_path
):
    env = os.environ | {
        "SPARK_CONF_DIR": str(tmp_path),
        "PYTHONPATH": str(Path(__file__).parents[1]),
    }
    command = [sys.executable, "-c", JOBS_SCRIPT, os.path.abspath(small_tables)]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-3000:]
    assert any((tmp_path / "spark-warehouse" / "tallyward-scratch").iterdir())
