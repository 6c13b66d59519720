import os
import tempfile

import pytest

from reelsight.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(app="reelsight-tests", checkpoint_dir=checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    """A folder of small tables, and one whose rows are odd where that is present."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path
