import pytest

from starwake.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    """Yield a local session with one task retry and a non-UTC zone to expose time zone bugs."""
    session = build_session(
        "starwake-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()
