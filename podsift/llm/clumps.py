"""Find dense vector clusters in which every pair meets the similarity threshold, without pairwise comparisons.

Projection tree splits do not separate such a cluster, so it ends up in an oversized leaf. By the triangle inequality,
two vectors that are each within half the threshold angle of the leaf centroid are within the full angle of each other.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podsift.llm.projection_trees import (
    ProjectionForest,
    assign_leaves,
    normalize_vectors,
)
from podsift.operators.joins import join_on
from podsift.runtime.scratch import stage
from podsift.runtime.session import create_small_df

# Well above the rounding error of a cosine similarity, so no pair in a cluster falls below the threshold.
SAFETY_MARGIN = 1e-9
# The forest's own tree ids start at 0, so its leaf ids never collide with cluster ids.
PROBE_TREE_ID = -1


def find_dense_clusters(
    points: DataFrame, min_cosine: float, forest: ProjectionForest
) -> DataFrame:
    """Return the ``point`` id and cluster id (``clump``) of each vector that belongs to a dense cluster.

    ``points`` must be materialized and have ``point``, ``embedding`` and ``group`` columns. Each vector belongs to at
    most one cluster. In each cluster, all but about ``forest.leaf_rows`` vectors are flagged as ``is_surplus``.
    """
    empty_df = create_small_df(
        points.sparkSession, [], "point bigint, clump bigint, is_surplus boolean"
    )
    if _find_oversized_groups(points, "group", forest).isEmpty():
        return empty_df
    leaves = assign_leaves(points, forest, trees=[PROBE_TREE_ID])
    oversized = stage(_find_oversized_groups(leaves, "leaf", forest))
    if oversized.isEmpty():
        return empty_df

    candidates = stage(
        join_on(leaves, oversized, ["leaf"], "inner").join(
            points.select("point", "embedding"), "point"
        )
    )
    candidates = candidates.withColumn(
        "draw", F.pmod(F.xxhash64("embedding", "leaf"), "n_rows")
    )
    samples = candidates.filter(F.col("draw") < forest.sample_rows).groupBy("leaf")
    centroids = stage(
        samples.applyInArrow(_median_centroid, "leaf bigint, centre array<double>")
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + SAFETY_MARGIN
    members = _filter_near_centroid(
        join_on(candidates, centroids, ["leaf"], "inner"), half_angle_cosine
    )
    is_surplus = F.min_by("draw", "leaf") >= forest.leaf_rows
    return stage(
        members.groupBy("point").agg(
            F.min("leaf").alias("clump"), is_surplus.alias("is_surplus")
        )
    )


def _find_oversized_groups(
    df: DataFrame, key: str, forest: ProjectionForest
) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > forest.block_rows)
    )


def _median_centroid(sample: pa.Table) -> pa.Table:
    """Compute the centroid as the component-wise median, which is robust to the few outliers in a cluster's leaf."""
    centroid = np.median(
        normalize_vectors(sample["embedding"].combine_chunks()), axis=0
    )
    return pa.table({"leaf": sample["leaf"][:1], "centre": [centroid]})


def _filter_near_centroid(df: DataFrame, min_cosine: float) -> DataFrame:
    """Keep vectors whose cosine similarity to the centroid exceeds ``min_cosine``.

    Vectors are first scaled by their largest absolute component to avoid overflow and underflow when squared.
    """
    max_abs_df = df.withColumn(
        "peak", F.expr("greatest(array_max(embedding), -array_min(embedding))")
    )
    scaled_df = max_abs_df.withColumn(
        "scaled", F.expr("transform(embedding, x -> double(x) / peak)")
    )
    norm_product = F.sqrt(_dot("scaled", "scaled") * _dot("centre", "centre"))
    return scaled_df.filter(_dot("scaled", "centre") > min_cosine * norm_product)


def _dot(left: str, right: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, product) -> total + product)"
    )
