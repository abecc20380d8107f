import os
from pathlib import Path

import pytest

from marketlake.session import build_session
from marketlake.sources.lake import Lake
from tests.awkward import write_edge_case_delivery
from tests.support import Delivery


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run many short jobs, which do not benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional UTC offset with DST exposes results that depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def market():
    """Sample market dataset (scale factor 0.01)."""
    return Delivery(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def large_market():
    """Market dataset ten times the size of the sample, for covering rare cases."""
    return Delivery(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"))


@pytest.fixture(scope="session")
def small_market():
    """Market dataset with a dozen companies, for end-to-end job tests."""
    return Delivery(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Synthetic edge-case dataset with nulls, duplicates, ties and unusual strings."""
    return Delivery(write_edge_case_delivery(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session", params=["market", "awkward"])
def delivery(request):
    return request.getfixturevalue(request.param)
