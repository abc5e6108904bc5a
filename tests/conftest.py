from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfline.session import build_session
from tests.odd_rows import write_with_edge_case_rows
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    local_config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
        # Test tables are tiny, so runtime is dominated by task startup and plan string generation.
        "spark.default.parallelism": "2",
        "spark.sql.maxPlanStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("shelfline-tests", local_config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest sample tables, with edge-case rows added to each."""
    folder = tmp_path_factory.mktemp("odd")
    write_with_edge_case_rows(data_dir("sf0.001"), folder)
    return str(folder)
