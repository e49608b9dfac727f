import os
import tempfile

import pytest

from ambientlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="ambientlens-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ambientlens-test-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ambientlens-test-")
