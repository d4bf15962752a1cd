import os
import tempfile

import pytest

from mixrank.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="mixrank-tests", shuffle_partitions=8,
                      **{"spark.checkpoint.dir": tempfile.mkdtemp(prefix="mixrank-test-ckpt-"),
                         "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="mixrank-test-")
