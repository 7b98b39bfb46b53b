"""Fixtures for the shared Spark session, sample data and synthetic shop datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from shoptally.operators.ordered import HOT_GROUP_ROWS_SETTING
from shoptally.session import build_session
from tests.shops import make_edge_case_tables, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "shoptally tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # No result may depend on the time zone, so use one far from UTC with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings until the end of the test."""
    original_values = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings) -> None:
    """Force large-data code paths on small inputs: split hot groups and disable partition coalescing."""
    settings(
        {
            HOT_GROUP_ROWS_SETTING: "20",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_sample() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(spark, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a data directory, leaving the other tables empty."""
    return lambda **tables: write_shop(tmp_path_factory.mktemp("shop"), **tables)
