import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from flamewatch.operators.concurrency import map_concurrently
from flamewatch.session import build_session
from flamewatch.sources.storage import Folder
from tests import tables

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("odd"), tables.EDGE_CASES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("empty"), tables.EMPTY)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def run_jobs(spark):
    """Run jobs concurrently, since they mostly sit idle on small tables, and return their Arrow results in order."""

    def run(data_dir, *jobs):
        return list(
            map_concurrently(
                spark, lambda job: job(spark, data_dir).toArrow(), jobs
            ).values()
        )

    return run
