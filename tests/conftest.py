import os

import pytest

from memberflow.session import build_session, has_checkpoint_root, ship_package


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale-factor folders")
    return path


@pytest.fixture(scope="session")
def hard_tables(data_root, small):
    """The odd tables, or the smallest ordinary ones where those are absent."""
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else small


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=4)
    ship_package(session)
    if not has_checkpoint_root(session):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
