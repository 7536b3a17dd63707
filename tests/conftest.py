import os
import tempfile

import pytest

from eventlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="run-tests-")
    session = build_session(master="local[4]", app_name="eventlens-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": root,
                                   "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
