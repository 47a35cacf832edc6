import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from tillscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tillscope-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tillscope-test-")
