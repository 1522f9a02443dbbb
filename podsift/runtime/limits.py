"""Size thresholds at which operators switch execution strategy. Each is a session setting, and none affects results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A session config key and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# A join side larger than this is shuffled instead of broadcast.
MAX_BROADCAST_BYTES = Limit("spark.podsift.maxBroadcastBytes", 32 * 2**20)
# In a shuffle join, keys with roughly this many rows or more are salted to reduce skew.
HOT_KEY_ROWS = Limit("spark.podsift.hotKeyRows", 10_000)
# For quantiles, a group up to this size is sorted in one task.
MAX_SORTED_GROUP_ROWS = Limit("spark.podsift.maxSortedGroupRows", 100_000)
# A group up to this size is sorted with one task per column. Larger groups use histograms to find the ranks.
MAX_SORTED_COLUMN_ROWS = Limit("spark.podsift.maxSortedColumnRows", 1_000_000)
# A tree node with more rows than this is split using histograms instead of being grown in one task.
MAX_SUBTREE_ROWS = Limit("spark.podsift.maxSubtreeRows", 500_000)
# A forest larger than this is not loaded into memory; rows are scored by routing them to the nodes in its table.
MAX_IN_MEMORY_FOREST_BYTES = Limit("spark.podsift.maxHeldForestBytes", 128 * 2**20)
# When fitting many datasets, each dataset with up to this many rows is fitted in a single task.
MAX_SINGLE_TASK_EXPERIMENT_ROWS = Limit(
    "spark.podsift.maxOneTaskExperimentRows", 200_000
)
