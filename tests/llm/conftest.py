from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Build a DataFrame from a schema string and rows."""
    return lambda schema, *data: spark.createDataFrame(list(data), schema)
