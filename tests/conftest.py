import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from stockwright.session import build_session, temporary_settings
from stockwright.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import to_arrow, write_tables
from tests.settings import DISTRIBUTED_SETTINGS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the directory containing a full set of realistic sample tables."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture
def table(spark) -> Callable[[str, list[dict]], DataFrame]:
    """Return a factory that builds a table's DataFrame from only the columns a test specifies."""
    return lambda name, rows: spark.createDataFrame(to_arrow(name, rows))


@pytest.fixture
def warehouse_with(spark, tmp_path) -> Callable[..., Warehouse]:
    """Return a factory that seeds a warehouse with the given rows; other input tables are empty."""
    return lambda **tables: Warehouse(
        spark, write_tables(tmp_path / "warehouse", tables)
    )


@pytest.fixture
def spread_out(spark) -> Iterator[None]:
    with temporary_settings(spark, DISTRIBUTED_SETTINGS):
        yield
