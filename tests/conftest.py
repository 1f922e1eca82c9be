import os
from pathlib import Path

import pytest

from ledgerwood.plans.flows import Stores
from ledgerwood.session import build_session, overridden
from tests.support import LARGE_SCALE_CONFIG, NEW_YORK_TZ_CONFIG


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "ledgerwood tests",
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture
def as_if_huge(spark):
    with overridden(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture
def in_new_york(spark):
    with overridden(spark, NEW_YORK_TZ_CONFIG):
        yield


@pytest.fixture
def stores(tmp_path) -> Stores:
    return Stores(
        tmp_path / "log", tmp_path / "registry", tmp_path / "runs", tmp_path / "outputs"
    )
