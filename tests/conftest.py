"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from crosstide.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large, fractional-hour UTC offset so that code relying on the session time zone fails.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("crosstide-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def folders(spark, data_root, tmp_path_factory):
    """Return the source table directories of the typical, edge-case and empty datasets."""
    base_dir = tmp_path_factory.mktemp("landed")
    for name, rows in generate_edge_case_tables().items():
        write_parquet(base_dir / "awkward" / f"{name}.parquet", rows, name)
        write_parquet(base_dir / "empty" / f"{name}.parquet", [], name)
    return {
        "typical": str(data_root / "sf0.01"),
        "awkward": str(base_dir / "awkward"),
        "empty": str(base_dir / "empty"),
    }


@pytest.fixture
def skew_joins(settings):
    """Disable automatic broadcast joins and lower the AQE skew thresholds so that small tables trigger skew joins."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
