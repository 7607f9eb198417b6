import tempfile

import pytest

from tarn.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="tarn-test-")
    session = build_session("local[4]", shuffle_partitions=4, app="tarn-tests", checkpoint_dir=folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
