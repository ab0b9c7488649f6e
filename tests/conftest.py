from __future__ import annotations

import tempfile

import pytest

from driftwood.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="driftwood-test-ckpt-")
    session = build_session(
        "driftwood-tests", master="local[4]", shuffle_partitions=8, checkpoint_dir=ckpt
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
