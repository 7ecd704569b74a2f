import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from chatlens.session import build_session

    work = tempfile.mkdtemp(prefix="chatlens-tests-")
    session = build_session("local[8]", app_name="chatlens-tests", extra={
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{work}/checkpoints",
        "spark.driver.memory": "8g",
        "spark.chatlens.scanTasks": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{data_root()}/odd"
