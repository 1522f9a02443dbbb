"""Near-duplicate vector detection: candidates from projection forest leaves, verified by exact cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podsift.llm.clumps import find_dense_clusters
from podsift.llm.link_counts import count_links
from podsift.llm.projection_trees import (
    ProjectionForest,
    assign_leaves,
    normalize_vectors,
)
from podsift.llm.waves import count_waves, run_in_waves
from podsift.operators.joins import fits_broadcast, join_on
from podsift.runtime.limits import Limit
from podsift.runtime.scratch import releasing_shuffles, stage

IS_VALID_VECTOR = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
"""
DIGEST_COLUMNS = ["digest_high", "digest_low"]
# A group with up to this many vector components is shuffled once for all its leaves; a larger one, once per leaf.
MAX_BATCH_COMPONENTS = Limit("spark.podsift.maxParcelComponents", 2**21)
# Minimum size counted per vector, to account for the overhead of its leaf list.
MIN_COMPONENTS = 64


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    forest: ProjectionForest = ProjectionForest(),
) -> DataFrame:
    """Link rows that have the same label and a cosine similarity of at least ``min_cosine``.

    ``vectors`` must have ``vec_id``, ``embedding`` and ``label`` columns. Returns each row's ``vec_id``, ``n_links`` to
    other rows, ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that id).

    Every link is verified exactly and identical vectors always link; recall for other pairs depends on ``forest``. A
    row has no links if its id or label is null, or if its vector is null, all zeros or contains a null or non-finite
    value. Vectors of different dimensions never link. Repeated rows count as exact duplicates; different vectors that
    share an id each keep their own links.
    """
    hashed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        "xxhash64(label, size(embedding)) AS group",
        f"IF({IS_VALID_VECTOR}, xxhash64(0, label, embedding), NULL) AS digest_high",
        "xxhash64(1, label, embedding) AS digest_low",
    )
    by_digest = hashed.filter("digest_high IS NOT NULL").groupBy(
        *DIGEST_COLUMNS, "group", "embedding"
    )
    deduplicated = by_digest.agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies")
    )
    with releasing_shuffles(vectors.sparkSession):
        points = stage(
            deduplicated.sortWithinPartitions("group").withColumn(
                "point", F.monotonically_increasing_id()
            )
        )
        components = _classes(_count_links_in_leaves(points, min_cosine, forest))
    return join_on(
        hashed.select("vec_id", *DIGEST_COLUMNS), components, DIGEST_COLUMNS, "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "vec_id <=> component_id AS kept",
    )


def _count_links_in_leaves(
    points: DataFrame, min_cosine: float, forest: ProjectionForest
) -> DataFrame:
    """Build the forest over the distinct vectors and run :func:`count_links` within its leaves."""
    spark = points.sparkSession
    dense_clusters = find_dense_clusters(points, min_cosine, forest)
    sizes = points.groupBy("group").agg(
        F.expr(f"sum(greatest(size(embedding), {MIN_COMPONENTS})) AS n_components")
    )
    large_groups = stage(
        sizes.filter(F.col("n_components") > MAX_BATCH_COMPONENTS.of(spark))
    )
    with_size_flag = join_on(
        points, large_groups.selectExpr("group", "true AS is_large"), ["group"], "left"
    )
    n_waves = count_waves(with_size_flag.filter("is_large"), forest.n_trees)
    with_clusters = join_on(points, dense_clusters, ["point"], "left")
    if not fits_broadcast(dense_clusters):
        with_clusters = stage(with_clusters)

    def build_trees(wave: int) -> DataFrame:
        # Ignore surplus points when choosing splits, or a dense cluster would outweigh all other points in its leaf.
        return assign_leaves(
            with_clusters,
            forest,
            range(wave, forest.n_trees, n_waves),
            guides="is_surplus IS NOT TRUE",
        )

    def compare(embeddings: pa.Array, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        unit_vectors = normalize_vectors(embeddings)
        return unit_vectors[low] @ unit_vectors[high].T >= min_cosine

    return count_links(
        with_size_flag.withColumnsRenamed({"point": "node", "embedding": "value"}),
        run_in_waves(spark, n_waves, build_trees).selectExpr(
            "point AS node", "leaf AS bucket", "1 AS weight"
        ),
        forest.block_rows,
        compare,
        cores=dense_clusters.selectExpr("point AS node", "clump AS core"),
        parcel="IF(is_large, NULL, group)",
        n_waves=n_waves,
    )


def _classes(link_counts: DataFrame) -> DataFrame:
    """Return the digest, ``n_links`` and ``root`` (smallest id in its connected component) of each linked point."""
    linked = stage(
        link_counts.filter("n_links > 0").select(
            *DIGEST_COLUMNS, "vec_id", "n_links", "component_id"
        )
    )
    roots = stage(linked.groupBy("component_id").agg(F.min("vec_id").alias("root")))
    return stage(
        join_on(linked, roots, ["component_id"], "inner").select(
            *DIGEST_COLUMNS, "n_links", "root"
        )
    )
