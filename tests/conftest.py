import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from airloom import schemas
from airloom.operators.slicing import ROWS_PER_SLICE_SETTING
from airloom.session import build_session, session_settings
from airloom.sources.tables import create_small_dataframe
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in UTC+05:45 to catch results that depend on the session time zone."""
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("tests", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    empty_tables = dict.fromkeys(schemas.TABLE_SCHEMAS, ())
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from tuples, defaulting to the readings schema."""
    return lambda rows, schema=schemas.READINGS_SCHEMA: create_small_dataframe(
        spark, list(rows), schema
    )


@pytest.fixture
def thin_slices(spark: SparkSession) -> Iterator[None]:
    """Split even small tables into many slices, so that windows and runs cross slice boundaries."""
    with session_settings(spark, {ROWS_PER_SLICE_SETTING: "40"}):
        yield
