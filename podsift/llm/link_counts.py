"""Count links within overlapping candidate buckets without emitting individual pairs.

Buckets are compared in tiles of bounded size. Each node carries its list of buckets, so a pair is counted only in the
first bucket it shares. A tile returns one row per node: its number of new links and its component's root in that tile.

A value is shuffled once per tile unless it belongs to a batch (``parcel``): a bounded set of nodes that shares no bucket
with other nodes. A batch is shuffled once, and one task processes all of its single-tile buckets.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podsift.llm.batches import group_indices_by_key
from podsift.llm.components import connected_components, local_roots, with_component_id
from podsift.llm.tiles import TILE_KEYS, into_tiles, plan_blocks
from podsift.llm.waves import run_in_waves
from podsift.operators.joins import join_on
from podsift.runtime.scratch import stage
from podsift.runtime.session import get_shuffle_partitions, create_small_df

# Takes a tile's values and two index arrays; returns the boolean adjacency matrix between the two sets of indices.
Comparison = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]

LINK_COUNTS_SCHEMA = "node bigint, root bigint, n_linked bigint"


def count_links(
    points: DataFrame,
    members: DataFrame,
    block_weight: int,
    compare: Comparison,
    cores: DataFrame | None = None,
    parcel: str = "bigint(NULL)",
    n_waves: int = 1,
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to staged rows of ``node``, ``value`` and ``n_copies``, and drop ``value``.

    ``members`` maps each ``node`` to a ``bucket``, with the ``weight`` it contributes to a block. A point links to its
    own duplicates and to every copy of the points it matches. ``cores`` optionally assigns a ``node`` to one ``core``:
    a known clique, whose link counts are derived from its size. ``parcel`` is a SQL expression for a point's batch key,
    or null if it has none; it does not affect the result.
    """
    spark = points.sparkSession
    if cores is None:
        cores = create_small_df(spark, [], "node bigint, core bigint")
    plans = stage(plan_blocks(join_on(members, cores, ["node"], "left"), block_weight))
    bucket_lists = join_on(_bucket_lists(members, plans), cores, ["node"], "left")
    with_buckets = stage(
        points.selectExpr("node", "value", "n_copies", f"{parcel} AS parcel").join(
            bucket_lists, "node"
        )
    )
    unbatched = with_buckets.selectExpr(
        "* EXCEPT (parcel, split_buckets)",
        "explode(IF(parcel IS NULL, buckets, split_buckets)) AS bucket",
    )
    with_plans = join_on(unbatched, plans, ["bucket"], "left")

    def count_per_group(
        df: DataFrame,
        keys: list[str],
        count_fn: Callable[[pa.Table, Comparison], pa.Table],
    ) -> DataFrame:
        def sort_and_count(group: pa.Table) -> pa.Table:
            return count_fn(group.sort_by("node").combine_chunks(), compare)

        return stage(
            df.repartition(get_shuffle_partitions(spark), *keys)
            .groupBy(*keys)
            .applyInArrow(sort_and_count, LINK_COUNTS_SCHEMA)
        )

    def count_wave_links(wave: int) -> DataFrame:
        tiles = into_tiles(with_plans.filter(F.pmod("bucket", n_waves) == wave), "node")
        earlier_buckets = F.expr("filter(buckets, earlier -> earlier < bucket)")
        return count_per_group(
            tiles.withColumn("buckets", earlier_buckets), TILE_KEYS, _count_tile_links
        )

    batched = with_buckets.filter(
        "parcel IS NOT NULL AND size(buckets) > size(split_buckets)"
    )
    partial_counts = (
        run_in_waves(spark, n_waves, count_wave_links)
        .unionByName(count_per_group(batched, ["parcel"], _count_batch_links))
        .unionByName(_count_core_links(with_buckets))
    )
    link_counts = partial_counts.groupBy("node").agg(F.sum("n_linked").alias("n_links"))
    with_counts = points.drop("value").join(link_counts, "node", "left")
    components = with_component_id(
        with_counts, connected_components(partial_counts.select("node", "root")), "node"
    )
    return components.withColumn(
        "n_links", F.col("n_copies") - 1 + F.zeroifnull("n_links")
    )


def _bucket_lists(members: DataFrame, plans: DataFrame) -> DataFrame:
    """Collect each node's ``buckets`` and ``split_buckets``, the subset that spans multiple tiles."""
    flagged = join_on(
        members,
        plans.selectExpr("bucket", "bucket AS split_bucket"),
        ["bucket"],
        "left",
    )
    aggregations = F.collect_list("bucket").alias("buckets"), F.collect_list(
        "split_bucket"
    ).alias("split_buckets")
    return flagged.groupBy("node").agg(*aggregations)


def _count_core_links(points: DataFrame) -> DataFrame:
    core_nodes = points.filter("core IS NOT NULL").select("node", "core", "n_copies")
    totals = stage(
        core_nodes.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("n_copies").alias("n_rows")
        )
    )
    return join_on(core_nodes, totals, ["core"], "inner").selectExpr(
        "node", "root", "n_rows - n_copies AS n_linked"
    )


def _count_tile_links(tile: pa.Table, compare: Comparison) -> pa.Table:
    low, high = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_low", "is_high")
    )
    return _count_block_pair_links(tile, tile["bucket"][0].as_py(), low, high, compare)


def _count_batch_links(parcel: pa.Table, compare: Comparison) -> pa.Table:
    bucket_lists = parcel["buckets"].chunk(0)
    counts = []
    buckets = bucket_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(bucket_lists).to_numpy()
    is_single_tile = ~np.isin(
        buckets, parcel["split_buckets"].chunk(0).flatten().to_numpy()
    )
    buckets = buckets[is_single_tile]
    row_indices = row_indices[is_single_tile]
    for group in group_indices_by_key(buckets):
        all_rows = np.arange(len(group))
        counts.append(
            _count_block_pair_links(
                parcel.take(row_indices[group]),
                buckets[group[0]],
                all_rows,
                all_rows,
                compare,
            )
        )
    return pa.concat_tables(counts).combine_chunks()


def _count_block_pair_links(
    tile: pa.Table, bucket: int, low: np.ndarray, high: np.ndarray, compare: Comparison
) -> pa.Table:
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    adjacency = compare(tile["value"].chunk(0), low, high)
    if np.array_equal(low, high):
        adjacency = np.triu(adjacency, 1)
    has_link = adjacency.any(axis=1), adjacency.any(axis=0)
    low = low[has_link[0]]
    high = high[has_link[1]]
    adjacency = adjacency[np.ix_(*has_link)]
    left, right = np.nonzero(adjacency & ~_already_compared(tile, bucket, low, high))
    left, right = low[left], high[right]

    n_linked = np.bincount(left, n_copies[right], len(tile)) + np.bincount(
        right, n_copies[left], len(tile)
    )
    roots = nodes[local_roots(len(tile), left, right)]
    return pa.table(
        {"node": nodes, "root": roots, "n_linked": n_linked.astype(np.int64)}
    ).filter(n_linked > 0)


def _already_compared(
    tile: pa.Table, bucket: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking the (``left``, ``right``) row pairs that share a core or an earlier bucket."""
    bucket_lists = tile["buckets"].chunk(0).take(np.concatenate([left, right]))
    buckets, column = np.unique(bucket_lists.flatten().to_numpy(), return_inverse=True)
    membership = np.zeros((len(bucket_lists), len(buckets)), np.float32)
    membership[pc.list_parent_indices(bucket_lists).to_numpy(), column] = 1
    earlier_membership = membership[:, buckets < bucket]
    cores = tile["core"].fill_null(0).to_numpy()
    has_core = tile["core"].is_valid().to_numpy()
    in_same_core = (
        (cores[left, None] == cores[right]) & has_core[left, None] & has_core[right]
    )
    return in_same_core | (
        earlier_membership[: len(left)] @ earlier_membership[len(left) :].T > 0
    )
