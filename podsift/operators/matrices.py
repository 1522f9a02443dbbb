"""Matrix operations on a column of equal-length vectors, using NumPy within tasks and Spark across tasks."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 384
# Maximum number of summaries merged on the driver and in a single task, respectively.
MERGE_FAN_IN = 32
TASK_FAN_IN = 8


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow array of vectors."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def in_blocks(
    function: Callable[[np.ndarray], np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    """Apply a row-wise matrix function in fixed-size blocks.

    The blocks fit in the CPU cache. Padding the last block makes BLAS sum every row in the same order, so identical
    rows produce bitwise-identical results.
    """
    padded = np.pad(matrix, ((0, -len(matrix) % BLOCK_ROWS), (0, 0)))
    blocks = [
        function(padded[start : start + BLOCK_ROWS])
        for start in range(0, len(padded), BLOCK_ROWS)
    ]
    return np.concatenate(blocks)[: len(matrix)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute the SplitMix64 hash of each value (Steele, Lea and Flood, 2014)."""
    bits = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits.view(np.int64)


def map_vectors(function: Callable[[np.ndarray], np.ndarray], column: str) -> Column:
    """Apply a row-wise matrix function to a vector column using an Arrow UDF."""

    @F.arrow_udf("array<double>")
    def apply_to_matrix(vectors: pa.Array) -> pa.Array:
        return as_vectors(function(as_matrix(vectors)).astype(np.float64, copy=False))

    return apply_to_matrix(column)


def reduce_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterable],
    merge: Callable[[Any, Any], Any],
    n_partitions: int | None = None,
):
    """Merge the fixed-size summaries that ``summarize`` yields for each partition, or return None if there are none.

    Uses a tree reduction in a fixed order, which bounds the fan-in per process and makes the result deterministic.
    """
    n_partitions = n_partitions or df.rdd.getNumPartitions()
    summaries = _fold_partitions(df, summarize, merge)
    while n_partitions > MERGE_FAN_IN:
        n_partitions = math.ceil(n_partitions / TASK_FAN_IN)
        repartitioned = summaries.repartitionById(
            n_partitions, F.expr(f"int(origin DIV {TASK_FAN_IN})")
        )
        summaries = _fold_partitions(
            repartitioned.sortWithinPartitions("origin"), _unpack, merge
        )
    collected = list(_unpack(summaries.toArrow().to_batches()))
    return reduce(merge, collected) if collected else None


def add_up(left: tuple, right: tuple) -> tuple:
    """Merge two tuples of partial sums by adding them element-wise."""
    return tuple(a + b for a, b in zip(left, right))


def _fold_partitions(df: DataFrame, summarize: Callable, merge: Callable) -> DataFrame:
    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = iter(summarize(batches))
        first = next(summaries, None)
        if first is not None:
            summary = pickle.dumps(reduce(merge, summaries, first))
            yield pa.record_batch(
                {"origin": [TaskContext.get().partitionId()], "summary": [summary]}
            )

    return df.mapInArrow(fold_partition, "origin bigint, summary binary")


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(summary.as_py())
        for batch in batches
        for summary in batch["summary"]
    )
