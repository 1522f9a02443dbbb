"""Connected components, both for distributed edge lists and for small graphs within a single task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podsift.operators.joins import join_on
from podsift.runtime.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Each iteration hooks every node to its smallest neighbour and redirects all edges to the parents of their endpoints
    (based on Liu and Tarjan, 2019), halving long chains. Adjacency lists are never collected: parents are computed by
    partial aggregation, and the joins salt skewed keys. Null endpoints, self-loops and duplicate edges have no effect.
    """
    edges = stage(
        _orient_edges(
            edge_list.toDF("one", "other"), F.col("one"), F.col("other"), F.lit(True)
        )
    )
    while not edges.filter("moved").isEmpty():
        parents = stage(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined_df = join_on(edges, parents, ["node"], "left")
        joined_df = join_on(
            joined_df, parents.toDF("root", "grandparent"), ["root"], "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        changed = ~is_parent_edge | F.col("grandparent").isNotNull()
        edges = stage(
            _orient_edges(
                joined_df, new_src, F.coalesce("grandparent", "root"), changed
            )
        )
    return edges.select("node", "root")


def with_component_id(
    df: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, set to the root from :func:`connected_components` and defaulting to the row's own id."""
    joined_df = join_on(
        df, components.toDF(id_column, "component_id"), [id_column], "left"
    )
    return joined_df.withColumn("component_id", F.coalesce("component_id", id_column))


def local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest id connected to each node in ``range(n_nodes)``, given edges ``(src[i], dst[i])``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return (
        edges.filter(src != dst)
        .groupBy(*endpoints)
        .agg(F.bool_or(changed).alias("moved"))
    )
