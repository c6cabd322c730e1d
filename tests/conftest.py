import os
import tempfile

import pytest

from sluice.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="sluice-tests-")
    session = build_session("local[4]", app_name="sluice-tests", extra_conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": work,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")
