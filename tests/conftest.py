import os
import tempfile

import pytest

from postlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="postlens-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="postlens-run-")
