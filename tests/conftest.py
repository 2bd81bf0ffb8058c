import os
from pathlib import Path

import pytest

from materia.session import build_session
from materia.sinks.warehouse import CatalogSchema
from materia.workspace import generate_run_id
from tests.support.awkward import write_edge_case_tables
from tests.support.data import DataFolder


def pytest_addoption(parser):
    parser.addoption(
        "--data", default="sf0.01", help="the folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "materia-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(request) -> DataFolder:
    """Return the sample tables at the scale selected by `--data`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    scale = request.config.getoption("--data", "sf0.01")
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def awkward(sample, tmp_path_factory) -> DataFolder:
    """Create small tables of edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), sample)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data(request) -> DataFolder:
    return request.getfixturevalue(request.param)


@pytest.fixture
def schema(spark, tmp_path) -> CatalogSchema:
    """Return a uniquely named warehouse schema that has not been created yet."""
    return CatalogSchema(
        spark, f"test_{generate_run_id()}", str(tmp_path / "warehouse")
    )
