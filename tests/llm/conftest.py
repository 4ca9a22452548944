"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.support import configured


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to two rows so that Python tasks must keep state across batches."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        yield
