import os
import tempfile

import pytest

from natalis.session import build_session, has_work_root


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app="natalis-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not has_work_root(session):
        # Tests run on one machine, so a fresh temporary folder serves as the shared one.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="natalis-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
