"""Shared fixtures for the Spark session and source data directories."""

import uuid

import pytest

from larder.session import build_session
from larder.storage import scratch
from larder.storage.warehouse import Warehouse
from tests import odd_rows
from tests.support import sample_dir, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Large memory pages and the optimizing JIT only add overhead for thousands of tiny queries.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    with build_session("larder-tests", "local[*]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session
        scratch.cleanup(session)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse with its own catalog database."""
    return Warehouse.open(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse")
    )


@pytest.fixture(scope="session")
def sample_tables():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    """Return a dataset large enough for sampling to exclude some customers and for model training."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))
