import os
import tempfile

import pytest

from hirelake.session import build_session


def data_dir(scale: str = "sf0.001") -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "hirelake-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-test-ckpt-"))
    yield s
    s.stop()
