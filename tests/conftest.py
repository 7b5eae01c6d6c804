import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from panelspark.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from panelspark.session import get_session
from tests.support.odd_tables import write_edge_case_tables

# Forces small inputs through the code paths for large tables: broadcast joins are disabled, most
# keys count as hot keys, and sorted rows are split into several range partitions.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    ROWS_PER_TASK_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_session(
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)
