"""Shared fixtures for the Spark session and test data directories."""

import os
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import EdgeCaseDataset
from tests.builders import write_landing_tables
from tests.support import LARGE_DATA_CONF, settings
from threadtone.runtime import CHECKPOINT_SETTING, build_session
from threadtone.sources.landing import SCHEMAS

# Hadoop spawns a subprocess for every local file it creates.
VFORK_JVM_OPTION = "-Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                VFORK_JVM_OPTION if sys.platform == "linux" else ""
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_landing_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseDataset(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, samples, tmp_path_factory) -> str:
    """Return a directory where every table is empty except the sample sentiment model."""
    model = pq.read_table(samples / "sf0.001" / "sentiment_model.parquet").to_pylist()
    tables = {name: [] for name in SCHEMAS} | {"sentiment_model": model}
    return write_landing_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield
