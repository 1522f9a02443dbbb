"""Shared fixtures for the corpus tests."""

import pytest
from hypothesis import settings
from pyspark.sql import DataFrameWriter

# Disable Hypothesis deadlines: Spark runs on the same machine, so per-example timings are unreliable.
settings.register_profile("beside spark", deadline=None, database=None)
settings.load_profile("beside spark")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
