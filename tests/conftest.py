"""Shared fixtures: a small Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os

import pytest
from hypothesis import HealthCheck, settings

from shelfscope.session import build_session
from tests.support import LARGE_DATA_SETTINGS, changed_settings

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The tests run many tiny jobs, on which the optimizing JIT compiler never pays off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def as_if_large(spark):
    """Force large-scale query plans: nothing is small enough to broadcast or fit in one task."""
    with changed_settings(spark, LARGE_DATA_SETTINGS):
        yield
