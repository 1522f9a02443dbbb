"""Helpers for comparing job output with DuckDB or NumPy reference results on the same tables."""

import tracemalloc
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_indexed_pandas(table: DataFrame | pa.Table, *index_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame, indexed and sorted by the given columns."""
    pdf = (table.toArrow() if isinstance(table, DataFrame) else table).to_pandas()
    return pdf.set_index(list(index_columns)).sort_index() if index_columns else pdf


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-10,
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    array_columns = [
        field.name for field in actual.schema if pa.types.is_list(field.type)
    ]
    exact_columns = [
        name
        for name in actual.column_names
        if name not in float_columns + array_columns
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_columns + float_columns])
        for table in (actual, expected)
    )
    for name in exact_columns:
        np.testing.assert_array_equal(
            actual[name].to_pylist(), expected[name].to_pylist(), err_msg=name
        )
    for name in float_columns + array_columns:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        ), name
        actual_values, expected_values = (
            np.array(table[name].to_pylist(), dtype=float)
            for table in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values,
            expected_values,
            rtol=10 * tolerance,
            atol=tolerance,
            err_msg=name,
        )


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that ``actual`` matches the result of the DuckDB query."""
    assert_same_rows(actual, run_sql(data_dir, query))


def principal_axes(samples: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute PCA via SVD and return the explained sample variances and sign-normalized principal axes."""
    _, singular_values, axes = np.linalg.svd(
        samples - samples.mean(), full_matrices=False
    )
    dominant_loadings = axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)]
    return (
        singular_values**2 / (len(samples) - 1),
        axes * np.sign(dominant_loadings)[:, None],
    )


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Call ``func`` and return the peak memory allocated by Python and NumPy, in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@contextmanager
def count_rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows ``read`` from files, ``written`` and ``shuffled`` by the block's stages, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    row_counts = Counter()

    def get_job_count() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.dagScheduler().numTotalJobs()

    first_job_id = get_job_count()
    status_store = jvm_context.statusStore()
    yield row_counts
    tracker = spark.sparkContext.statusTracker()
    for stage_id in {
        stage
        for job_id in range(first_job_id, get_job_count())
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            row_counts.update(
                read=stage.inputRecords(),
                written=stage.outputRecords(),
                shuffled=stage.shuffleWriteRecords(),
            )
