"""Spark settings that make small test tables cross partition and batch boundaries, as large tables do."""

import pytest


@pytest.fixture
def many_partitions(settings):
    """Disable shuffle partition coalescing and use small Arrow batches."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
