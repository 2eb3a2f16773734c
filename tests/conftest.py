from __future__ import annotations

import os
from pathlib import Path

import pytest

from tablemill.session import get_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "tablemill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The suite runs many short queries, which don't benefit from the optimizing JIT.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample data at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Write the small edge-case tables and return their directory."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["odd_folder", "sample_folder"])
def folder(request) -> str:
    """Parametrize a test over the edge-case and sample data directories."""
    return request.getfixturevalue(request.param)
