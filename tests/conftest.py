import os
from pathlib import Path

import pytest

from starhouse.session import build_session
from starhouse.sources.scratch import unique_name
from starhouse.sources.warehouse import Warehouse
from tests.support import LARGE_SCALE_CONFIG, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "managed"),
            # Use a time zone with daylight saving time to verify that results do not depend on it.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), unique_name("test") + "_")


@pytest.fixture
def at_scale(spark):
    """Force small inputs to use the query plans chosen for large datasets."""
    with settings(spark, LARGE_SCALE_CONFIG):
        yield
