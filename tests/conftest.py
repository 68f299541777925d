"""One local Spark session for all tests of a run."""

from __future__ import annotations

import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="quarry-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
