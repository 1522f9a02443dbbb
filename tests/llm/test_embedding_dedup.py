"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from podsift.llm import link_counts, queries, queries_sql
from podsift.llm.embedding_dedup import MAX_BATCH_COMPONENTS, near_duplicate_vectors
from podsift.llm.projection_trees import ProjectionForest
from podsift.llm.tiles import into_tiles
from podsift.llm.waves import WAVE_ROWS
from podsift.runtime.limits import MAX_BROADCAST_BYTES
from podsift.runtime.session import create_small_df
from tests.comparison import assert_matches_sql, to_indexed_pandas
from tests.llm.corpus import (
    collect_sorted_rows,
    reference_connected_components,
    with_conflicting_columns,
)


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "vec_id bigint, embedding array<double>, label int"
        )
    )


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_deep_trees_find_pairs_at_threshold_and_count_dense_cluster_links(spark):
    rng = np.random.default_rng(0)
    base_vectors = units(rng.normal(size=(1_500, 48)))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 250, axis=0), 0.995, rng
    )
    above_threshold = make_vectors_at_cosine(base_vectors[1:300], 0.9301, rng)
    below_threshold = make_vectors_at_cosine(base_vectors[300:600], 0.9299, rng)
    vectors = np.vstack(
        [
            base_vectors,
            5 * above_threshold,
            below_threshold,
            cluster,
            np.repeat(cluster[:1], 40, axis=0),
            base_vectors[:20],
        ]
    )
    labels = (np.arange(len(vectors)) >= len(vectors) - 20).astype(int)
    adjacency = (units(vectors) @ units(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings_df = make_embeddings_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    result = to_indexed_pandas(
        near_duplicate_vectors(embeddings_df, forest=ProjectionForest(leaf_rows=40)),
        "vec_id",
    )
    missed_links = adjacency.sum(axis=1) - 1 - result.n_links
    assert missed_links.min() == 0 and missed_links.sum() <= 4
    assert (result.component_id != list(component_ids.values())).sum() <= 2
    assert result.kept.equals(result.component_id == result.index)


def test_large_cluster_scales_linearly_and_counts_boundary_links(
    spark, monkeypatch, set_for_test
):
    rng = np.random.default_rng(1)
    forest = ProjectionForest(leaf_rows=40)
    tiled_row_counts = []
    base_vectors = units(rng.normal(size=(300, 48)))
    cluster, boundary_vectors = (
        make_vectors_at_cosine(np.repeat(base_vectors[:1], n, axis=0), cosine, rng)
        for n, cosine in [(2_000, 0.999), (20, 0.931)]
    )
    vectors = np.vstack([base_vectors, cluster, boundary_vectors, cluster[:30]])
    adjacency = units(vectors) @ units(vectors).T >= 0.93

    def count_tiled_rows(*args):
        tiles_df = into_tiles(*args)
        tiled_row_counts.append(tiles_df.count())
        return tiles_df

    set_for_test(MAX_BATCH_COMPONENTS.setting, 0)
    monkeypatch.setattr(link_counts, "into_tiles", count_tiled_rows)
    embeddings_df = make_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate((1e200 * vectors).tolist())]
    )
    result = to_indexed_pandas(
        near_duplicate_vectors(embeddings_df, forest=forest), "vec_id"
    )
    assert result.n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert result.component_id.tolist() == [*range(300), *[0] * (len(vectors) - 300)]
    # An all-pairs comparison would shuffle each vector in the cluster 25 times per tree.
    assert tiled_row_counts[0] < 2 * forest.n_trees * len(vectors)


def test_batching_does_not_change_result(spark, set_for_test):
    rng = np.random.default_rng(2)
    forest = ProjectionForest(n_trees=3, leaf_rows=40)
    base_vectors = units(rng.normal(size=(200, 48)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors, 0.95, rng),
            make_vectors_at_cosine(base_vectors[[0] * 200], 0.999, rng),
        ]
    )
    embeddings_df = make_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    unbatched_result = collect_sorted_rows(
        near_duplicate_vectors(embeddings_df, forest=forest)
    )
    set_for_test(MAX_BATCH_COMPONENTS.setting, 0)
    set_for_test(WAVE_ROWS.setting, 1)
    set_for_test(MAX_BROADCAST_BYTES.setting, 0)
    assert (
        collect_sorted_rows(near_duplicate_vectors(embeddings_df, forest=forest))
        == unbatched_result
    )


def test_invalid_vectors_have_no_links(spark, as_if_huge):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    singletons = [
        *((vector, 1) for vector in invalid_vectors),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0, 0.0], 1),
    ]
    similar_rows = [
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (2, [1e300, 2e300], 1),
        (None, [1.0, 2.0], 1),
    ]
    result_df = near_duplicate_vectors(
        make_embeddings_df(
            spark, similar_rows + [(10 + n, *row) for n, row in enumerate(singletons)]
        )
    )
    expected = [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
    ]
    assert collect_sorted_rows(result_df) == expected + [
        (10 + n, 0, 10 + n, True) for n in range(len(singletons))
    ]


def test_distinct_vectors_with_same_id_are_linked_independently(spark):
    same_id_rows = [(5, [1.0, 0.0], 1), (5, [0.0, 1.0], 2), (5, [1.0, 0.0, 0.0], 1)]
    result_df = near_duplicate_vectors(
        make_embeddings_df(
            spark, [*same_id_rows, (3, [1.0, 0.1], 1), (7, [0.1, 1.0], 1)]
        )
    )
    assert collect_sorted_rows(result_df) == [
        (3, 1, 3, True),
        (5, 0, 5, True),
        (5, 0, 5, True),
        (5, 1, 3, False),
        (7, 0, 7, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


@pytest.mark.slow
def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.group_similar_embeddings(spark, data_dir),
        data_dir,
        queries_sql.SIMILAR_EMBEDDINGS,
    )
