"""Shared test fixtures. ``TEST_DATA_DIR`` must point to the directory of sample tables."""

import os
from pathlib import Path

import pytest

from lakemarts.session import build_session
from lakemarts.sources.warehouse import Warehouse
from tests.awkward_inputs import write_awkward_inputs, write_empty_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST, which must not affect results.

    Each task gets two attempts to mimic task retries on a cluster.
    """
    session = build_session(
        "lakemarts-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_sets(tmp_path_factory):
    """Map dataset names to input directories: three samples and two generated datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    folders = {scale: samples_dir / scale for scale in ("sf0.001", "sf0.01", "sf0.1")}
    for name, write in {
        "awkward": write_awkward_inputs,
        "empty": write_empty_inputs,
    }.items():
        folders[name] = tmp_path_factory.mktemp(name)
        write(folders[name])
    return {name: str(folder) for name, folder in folders.items()}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
