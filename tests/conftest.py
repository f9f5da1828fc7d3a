import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyward.runtime import CHECKPOINT_DIR, build_session
from tests.builders import session_settings
from tests.comparison import ReferenceDatabase
from tests.odd_tables import write_edge_case_tables

# Tests run thousands of tiny jobs, so startup overhead matters more than throughput.
TEST_SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": 8,
    "spark.sql.leafNodeDefaultParallelism": 2,
    "spark.ui.showConsoleProgress": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing so small test data is planned like large data."""
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def odd_expected(odd_tables: str) -> ReferenceDatabase:
    return ReferenceDatabase(odd_tables)


@pytest.fixture(scope="session")
def small_expected(small_tables: str) -> ReferenceDatabase:
    return ReferenceDatabase(small_tables)


@pytest.fixture(scope="session")
def medium_expected(medium_tables: str) -> ReferenceDatabase:
    return ReferenceDatabase(medium_tables)
