import os

import pytest

from rivulet.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("rivulet-tests", cores="4", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    """The mid-size tables: large enough to exercise shuffles, small enough to be quick."""
    return os.path.join(data_root, "sf0.01")
