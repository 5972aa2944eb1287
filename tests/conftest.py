import pytest

from starloom.session import build_session
from tests import shops
from tests.support import NO_BROADCAST, settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            # The recovery tests delete shuffle output far more often than a cluster would lose it.
            "spark.stage.maxConsecutiveAttempts": "30",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Treat every dimension as too large to broadcast, as it would be at production scale."""
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="session")
def tiny_shop(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("tiny"), **shops.TINY_DATASET)


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("messy"), **shops.make_dirty_dataset())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
