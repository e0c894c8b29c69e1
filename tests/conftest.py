import os
import tempfile

import pytest

from salesmart.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app="salesmart-tests", shuffle_partitions=8)
    if not session.sparkContext.getConf().get("spark.checkpoint.dir"):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="salesmart-tests-"))
    yield session


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
