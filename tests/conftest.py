"""Fixtures shared by the tests."""

import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from footfall.operators.joins import BROADCAST_THRESHOLD_KEY
from footfall.runtime import build_session
from footfall.sources.tables import Warehouse
from tests.shop_data import make_arrow_table, make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session whose time zone has a DST transition within the logged dates.

    The transition must not affect any result.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "footfall tests",
        local_cores=os.cpu_count(),
        settings={
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as `sf0.01` to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with many ties, boundary values and malformed records."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Warehouse]:
    """Return a `Warehouse` factory that takes rows by table name; omitted tables are empty."""
    return lambda **table_rows: Warehouse(
        spark, write_tables(tmp_path_factory.mktemp("shop"), **table_rows)
    )


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[list, str], DataFrame]:
    """Return a factory that creates a DataFrame from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(make_arrow_table(rows, schema))


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary path for a job's output."""
    return str(tmp_path / "out")


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_fits_broadcast(setting: Callable[[str, str], None]) -> None:
    """Disable broadcast joins and partition coalescing to exercise the large-table code paths."""
    setting(BROADCAST_THRESHOLD_KEY, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
