import os
import tempfile

import pytest

from segmentry.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="segmentry-test-")
    session = build_session(
        "local[*]", 8,
        **{"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
           "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
           "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="segmentry-run-")
