"""Run high fan-out jobs in sequential waves, so that only one wave's shuffle files are on disk at a time."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from podsift.runtime.limits import Limit
from podsift.runtime.scratch import releasing_shuffles

# Jobs with more rows than this are split into waves. This setting does not affect results.
WAVE_ROWS = Limit("spark.podsift.waveRows", 2**17)


def count_waves(staged_df: DataFrame, n_repeats: int) -> int:
    """Return the number of waves for a job that repeats each row ``n_repeats`` times, at most one per repeat."""
    return max(
        min(
            math.ceil(
                staged_df.count() * n_repeats / WAVE_ROWS.of(staged_df.sparkSession)
            ),
            n_repeats,
        ),
        1,
    )


def run_in_waves(
    spark: SparkSession, n_waves: int, run_wave: Callable[[int], DataFrame]
) -> DataFrame:
    """Run all waves and union the results. ``run_wave`` must materialize its result so Spark can free its shuffles."""
    with releasing_shuffles(spark):
        return reduce(DataFrame.unionByName, map(run_wave, range(n_waves)))
