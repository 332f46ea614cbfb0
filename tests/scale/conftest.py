import pytest


@pytest.fixture
def session(spark):
    """Return an isolated session whose configuration a test can safely change."""
    return spark.newSession()


@pytest.fixture
def shuffling(session):
    """Return a session with automatic broadcast joins disabled."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
