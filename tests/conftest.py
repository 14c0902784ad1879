import os

import pytest

from vigil.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="vigil-tests", shuffle_partitions=4)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")
