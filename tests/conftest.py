import tempfile

import pytest

from handloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("handloom-tests", master="local[4]", shuffle_partitions=8)
    # Tests set their own shared folder only when the session names none.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="handloom-tests-"))
    yield session
    session.stop()
