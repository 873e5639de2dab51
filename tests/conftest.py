import os

import pytest

from quoteloom.deployment import Deployment
from quoteloom.session import SHARED_DIR_CONF_KEY, build_session
from tests.market import MarketDataGenerator, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone with DST, far from both UTC and exchange time."""
    session = build_session(
        "quoteloom-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            SHARED_DIR_CONF_KEY: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_tables() -> dict[str, list]:
    return MarketDataGenerator().tables()


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory, dirty_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("dirty"), dirty_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def site(spark, tmp_path) -> Deployment:
    return Deployment(spark, str(tmp_path / "home"))
