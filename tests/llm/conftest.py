"""Spark configuration fixtures for the corpus tests."""

import pytest


@pytest.fixture
def separate_tasks(configure):
    """Disable AQE partition coalescing so that small shuffles span several tasks, as at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 3)
