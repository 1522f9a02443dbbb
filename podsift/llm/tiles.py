"""Partition large buckets into bounded-size tiles, so that each candidate pair is compared exactly once.

A member may belong to a ``core``: a set whose members need no comparison with each other. A bucket's largest core is
split into inner blocks and all other members into outer blocks. Every pair of blocks forms a tile unless both are
inner, so the cost grows only linearly for a bucket dominated by one core.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ["bucket", "low_block", "high_block"]


def plan_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Plan the blocks of buckets over ``block_weight``, from ``bucket``, ``weight`` and nullable ``core`` columns."""
    cores = members.groupBy("bucket", "core").agg(F.sum("weight").alias("weight"))
    core_weight = F.when(F.col("core").isNotNull(), F.col("weight")).otherwise(0)
    plans = cores.groupBy("bucket").agg(
        F.sum("weight").alias("total"),
        F.max(F.struct(core_weight, "core"))["core"].alias("main_core"),
        F.ceil(F.max(core_weight) / block_weight).alias("n_inner"),
        F.ceil((F.sum("weight") - F.max(core_weight)) / block_weight).alias("n_outer"),
    )
    return plans.filter(F.col("total") > block_weight).drop("total")


def into_tiles(members_with_plan: DataFrame, id_column: str) -> DataFrame:
    """Replicate each member to its tiles, using its bucket's :func:`plan_blocks` output. A null plan means one tile.

    Adds the ``TILE_KEYS`` columns, plus ``is_low`` and ``is_high`` to flag which of the tile's blocks hold the member.
    """
    hash_expr = f"xxhash64({id_column})"
    return (
        members_with_plan.fillna({"n_inner": 0, "n_outer": 1})
        .filter("n_outer > 0")
        .selectExpr("*", "coalesce(core = main_core, false) AS is_inner")
        .selectExpr(
            "* EXCEPT (main_core, n_inner, n_outer, is_inner)",
            f"IF(is_inner, n_outer + pmod({hash_expr}, n_inner), pmod({hash_expr}, n_outer)) AS own",
            "explode(sequence(0L, n_outer + IF(is_inner, 0, n_inner) - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (own, other)",
            "least(own, other) AS low_block",
            "greatest(own, other) AS high_block",
            "own <= other AS is_low",
            "own >= other AS is_high",
        )
    )
