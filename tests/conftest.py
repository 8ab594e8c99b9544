import os
import tempfile

import pytest

from ledgerlight.session import local_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return local_session(cores=8, shuffle_partitions=8, checkpoint_dir=folder)


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
