"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from modelyard.session import build_session
from modelyard.sources.catalog import SCHEMAS
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Small Arrow batches force every block-wise operator to merge several blocks, even on small tables.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "400",
        "spark.log.level": "OFF",
        # Disable the optimising JIT compiler, whose overhead outweighs its benefit on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path to a dataset large enough to train meaningful models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(folder, table, [])
    return str(folder)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
