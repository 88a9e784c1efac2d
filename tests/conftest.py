import os

import pytest

from tallyhouse.session import build_session
from tests.awkward import build_edge_case_tables
from tests.tables import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing, so small tables are planned like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
