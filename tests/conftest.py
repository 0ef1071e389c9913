import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import get_spark_settings, write_tables
from wayledger.plans.bootstrap import bootstrap_scratch_lake
from wayledger.session import build_session, settings
from wayledger.storage.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "wayledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def any_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Parametrize a test over the generated, edge-case and empty datasets."""
    with settings(spark, get_spark_settings(request.param)):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def odd_lake_template(spark: SparkSession, odd_dir: str) -> Lake:
    return bootstrap_scratch_lake(spark, odd_dir)


@pytest.fixture
def odd_lake(lake: Lake, odd_lake_template: Lake) -> Lake:
    """Return an isolated lake with the wide table freshly published from the edge-case sources."""
    shutil.copytree(odd_lake_template.root, lake.root)
    return lake
