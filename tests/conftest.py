import os
import tempfile

import pytest

from larder.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("larder-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="larder-test-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def work_dir():
    return tempfile.mkdtemp(prefix="larder-test-")
