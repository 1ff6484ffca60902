import contextlib
import os
from pathlib import Path

import pytest

from filmstrata.session import build_session
from filmstrata.sinks.tables import Layer
from filmstrata.sources.extracts import Extracts
from tests.catalogue import generate_edge_case_tables, write_extracts
from tests.support import disable_broadcast_joins


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start outside the repository so workers cannot import the library, as on a cluster where it is not installed.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session(
            "filmstrata tests", master="local[*]", settings=settings
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_dir) -> Extracts:
    return Extracts(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Extracts:
    return Extracts(
        spark,
        write_extracts(tmp_path_factory.mktemp("odd"), generate_edge_case_tables()),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Extracts:
    return Extracts(spark, write_extracts(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture
def layer(spark) -> Layer:
    return Layer.scratch(spark, "test")


@pytest.fixture
def large(spark):
    with disable_broadcast_joins(spark):
        yield
