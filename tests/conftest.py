import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cargotide.operators import ordered
from cargotide.session import build_session
from cargotide.streaming.runner import Run
from tests.awkward import write_edge_case_tables
from tests.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        # Allow two attempts per task, so that failed tasks are retried as on a cluster.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the time zone, so the tests run in an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def cut_even_small_groups() -> Iterator[None]:
    """Force group splitting so that small test tables exercise the same code paths as large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "UNCUT_ROWS", 0)
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return write_edge_case_tables(Tables(tmp_path_factory.mktemp("awkward")), seed=1)


@pytest.fixture
def tables(tmp_path: Path) -> Tables:
    return Tables(tmp_path / "tables")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run(tmp_path: Path) -> Run:
    return Run(str(tmp_path / "state"))
