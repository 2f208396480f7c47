import os
from pathlib import Path

import pytest

from plumecast.session import start_session
from plumecast.sources.store import Table
from tests.network import write_network
from tests.support import with_failure_injection


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with daylight saving time, which must not affect station timestamps."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Rome",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def stoppable_writes():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", with_failure_injection(Table._write))
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset, a network of 25 stations."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def network_dir(spark, tmp_path_factory) -> str:
    """Path to a small synthetic network in which nearly every station, file and request is an edge case."""
    data_dir = tmp_path_factory.mktemp("network")
    write_network(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "network_dir"])
def any_dir(request) -> str:
    """Parametrize a test over both datasets."""
    return request.getfixturevalue(request.param)
