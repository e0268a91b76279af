"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from tests.support import NO_BROADCAST
from tillwork.session import build_session, temporary_setting

# Each example runs a Spark job over many generated rows, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "tillwork tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny plans, so start-up cost matters more than throughput.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:+UseTransparentHugePages "
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            temporary_setting(spark, key, value)
        )


@pytest.fixture
def no_broadcast(configure):
    """Disable broadcast joins so that joins are planned as they would be for large tables."""
    for key, value in NO_BROADCAST.items():
        configure(key, value)


@pytest.fixture
def tiny_splits(configure):
    """Split even small files into many input partitions."""
    configure("spark.sql.files.maxPartitionBytes", 150)
    configure("spark.sql.files.openCostInBytes", 0)


@pytest.fixture(scope="session")
def shop_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
