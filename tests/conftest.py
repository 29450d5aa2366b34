import os
import tempfile

import pytest

from settlekit.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="settlekit-tests-")
    session = build_session(
        "local[4]",
        "settlekit-tests",
        **{"spark.checkpoint.dir": scratch, "spark.sql.shuffle.partitions": "8"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    """The smallest scale, where full-table comparisons stay fast."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="settlekit-case-")
