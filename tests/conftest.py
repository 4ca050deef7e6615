"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from eventlake.sources.warehouse import Warehouse
from tests import odd_data
from tests.scale import as_if_large

# Every example runs a Spark job, so use a few deterministic examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    derandomize=True,
    deadline=None,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local session whose time zone enters DST within the data's date range. No result may depend on the zone."""
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = SparkSession.builder.master("local[*]").config(map=options).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The directory containing the sample datasets for each scale factor."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of the sample data sets"
    )


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def large_sample_dir(data_root) -> str:
    """A dataset large enough to evaluate estimates and models."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_data.write(tmp_path_factory.mktemp("odd"), odd_data.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_data.write(
        tmp_path_factory.mktemp("empty"), {"job_checkpoints": odd_data.checkpoints()}
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def large() -> Iterator[None]:
    with as_if_large():
        yield
