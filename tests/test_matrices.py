"""Tests for merging per-partition aggregates."""

from collections import Counter

from pyspark import TaskContext

from podsift.operators.matrices import reduce_partitions


def test_reduce_partitions_merges_at_most_eight_adjacent_aggregates_per_task(spark):
    def summarize(batches):
        yield [row_id for batch in batches for row_id in batch["id"].to_pylist()], []

    def merge(left, right):
        task = TaskContext.get()
        return left[0] + right[0], left[1] + right[1] + (
            [task.taskAttemptId()] if task else []
        )

    row_ids, merge_task_ids = reduce_partitions(
        spark.range(0, 40, 1, 40), summarize, merge
    )
    assert row_ids == list(range(40))
    assert max(Counter(merge_task_ids).values()) + 1 == 8
