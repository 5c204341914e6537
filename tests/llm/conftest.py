"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfcast.sources.sinks import Materializer, scratch_tables


@pytest.fixture
def store(spark: SparkSession) -> Iterator[Materializer]:
    with scratch_tables(spark, "test") as materialize:
        yield materialize


@pytest.fixture
def tiny_batches(configure, many_tasks) -> None:
    """Force small inputs to span multiple Arrow batches and partitions."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
