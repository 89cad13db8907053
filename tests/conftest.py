import os
from pathlib import Path

import pytest

from mirante.session import build_session
from mirante.sources.schemas import INPUT_TABLES
from mirante.sources.store import Store
from tests.awkward import EdgeCaseGenerator
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run all whole-query tests on a folder of TEST_DATA_DIR, 'awkward' or 'empty'",
    )
    parser.addoption(
        "--awkward-seed", type=int, default=1, help="which awkward tables to build"
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def tables(request, spark, tmp_path_factory) -> str:
    """Return the input directory selected by ``--tables``, falling back to the test module's ``TABLES``."""
    name = request.config.getoption("--tables", None) or request.module.TABLES
    if name == "empty":
        return write_tables(tmp_path_factory.mktemp(name))
    if name == "awkward":
        generator = EdgeCaseGenerator(request.config.getoption("--awkward-seed", 1))
        rows_by_table = {table: getattr(generator, table)() for table in INPUT_TABLES}
        return write_tables(tmp_path_factory.mktemp(name), **rows_by_table)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_overrides(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small test inputs span many shuffle partitions, as large inputs do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def large_joins(configure):
    """Simulate large joins by disabling auto-broadcast and lowering the AQE skew thresholds to a few kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
