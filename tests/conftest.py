import os
from pathlib import Path

import pytest

from ludica.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[8]", shuffle_partitions=8, app_name="ludica-tests")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])
