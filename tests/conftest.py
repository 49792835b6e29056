"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.awkward import EdgeCaseGenerator
from tests.builders import write_dataset
from touchline.operators import skew
from touchline.runtime import build_session
from touchline.warehouse.catalog import Warehouse

# The tests run thousands of tiny jobs, each of which generates code and allocates new memory.
JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with DST to expose any time zone dependence."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseGenerator(seed=2).tables()


@pytest.fixture(scope="session")
def awkward(spark, awkward_tables, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the club's warehouse"))


@pytest.fixture
def hot_keys(monkeypatch):
    """Lower the skew thresholds so that small inputs exercise the hot-key code paths."""
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 1)
    monkeypatch.setattr(skew, "shuffle_partitions", lambda spark: 1_000_000)


@pytest.fixture(params=["even", "skewed"])
def either_path(request):
    """Run a test on both the default and the hot-key code paths."""
    if request.param == "skewed":
        request.getfixturevalue("hot_keys")
