"""Shared fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stallbook import build_session
from tests.messy import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A SparkSession in a time zone where DST starts at midnight, which must not affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Directory containing the sample marketplace datasets at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Path to a marketplace dataset with a few thousand orders."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir) -> str:
    """Path to a marketplace dataset on the order of ten thousand orders."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Path to a small marketplace dataset consisting mostly of dirty data and edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a marketplace dataset whose tables are all empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
