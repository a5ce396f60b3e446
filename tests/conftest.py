import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lakemetrics import Lake
from lakemetrics.sources.scratch import make_unique_name
from tests.awkward import write_edge_case_tables, write_tables
from tests.compare import DATA_FOLDERS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        # Allow one failure per task, so that tests can exercise task retries.
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "8",
        # The tests run many tiny plans, for which the JVM's C2 JIT compiler is not worth its cost.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
        ),
        # A time zone with DST exposes unintended conversions of timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "2g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "50",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "the lake"), make_unique_name("lake"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=DATA_FOLDERS)
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
