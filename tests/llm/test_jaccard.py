"""Test the Jaccard similarity join, its signatures and connected components against brute-force references."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podsift.llm import queries, queries_sql
from podsift.llm.components import connected_components
from podsift.llm.jaccard import JaccardJoin
from podsift.llm.partenum import PartEnum
from podsift.llm.shingles import shingle_sets
from podsift.runtime.session import create_small_df
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_nulls_first,
    generate_text,
    collect_sorted_rows,
    reference_connected_components,
)


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_jaccard_clusters(
    texts: dict[int, str], join: JaccardJoin
) -> list[tuple]:
    shingles = {
        doc_id: reference_shingles(text, join.shingle_words)
        for doc_id, text in texts.items()
    }
    threshold_percent = round(100 * join.threshold)
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n
        and 100 * n >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    component_ids = reference_connected_components(shingles, edges)
    n_links = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], n_links[doc_id])
        for doc_id in shingles
    )


def make_edge_case_texts() -> dict[int, str]:
    base_text = generate_text("base", 120)
    boilerplate = generate_text("boilerplate", 60)
    long_text = generate_text("long", 30_000)
    edit_chain = [generate_text("chain", 150)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        *[base_text] * 30,
        *(replace_random_words(base_text, n, n % 5) for n in range(90)),
        *(f"{boilerplate} {generate_text(n, n % 12)}" for n in range(60)),
        *edit_chain,
        *(generate_text("growing", n) for n in range(1, 32)),
        *[
            long_text,
            replace_random_words(long_text, 1, 300),
            replace_random_words(long_text, 2, 2_000),
        ],
        *[
            None,
            None,
            "",
            " \t",
            "Two\vWORDS",
            "two words ",
            "two\N{NO-BREAK SPACE}words",
            "Été",
            "été",
            "a a a a a a",
        ],
    ]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@given(
    st.lists(st.none() | st.text("aAéÉ \t\n\x1c\x85", max_size=16), max_size=6),
    st.integers(1, 4),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(["skipped", *texts])[1:], width)
    ]
    reference_sets = [reference_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.sampled_from(["0.3", "0.8", "0.9", "1"]),
    st.sampled_from([(1, 0), (3, 1), (4, 2)]),
    st.integers(1, 400),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature(
    threshold, scheme_params, n_union, split_fraction, seed
):
    scheme = PartEnum(Fraction(threshold), *scheme_params)
    union = np.random.default_rng(seed).integers(2**64, size=n_union, dtype=np.uint64)
    n_symmetric_diff = int(n_union * (1 - scheme.threshold))
    split_index = round(n_symmetric_diff * split_fraction)
    pair = np.sort(union[split_index:]), np.sort(
        union[: n_union - n_symmetric_diff + split_index]
    )
    left_signatures, right_signatures = (
        scheme.sign(elements, elements % 3 > 0)[0] for elements in pair
    )
    assert len(np.intersect1d(left_signatures, right_signatures))


def test_signatures_avoid_known_boilerplate():
    rng = np.random.default_rng(0)
    scheme = PartEnum(Fraction("0.8"))
    elements = np.sort(rng.integers(2**64, size=2_000, dtype=np.uint64))
    assert not scheme.sign(elements, rng.random(2_000) < 0.5)[1].any()


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(3, 0.9), JaccardJoin(block_docs=16)],
    ids=["one block", "many blocks"],
)
def test_clusters_match_brute_force(spark, join):
    texts = make_edge_case_texts()
    assert collect_sorted_rows(join.classes(documents(spark, texts))) == [
        row[:3] for row in brute_force_jaccard_clusters(texts, join)
    ]


def test_link_counts_match_brute_force(spark):
    texts = make_edge_case_texts()
    join = JaccardJoin(block_docs=16)
    assert collect_sorted_rows(
        join.link_counts(documents(spark, texts))
    ) == brute_force_jaccard_clusters(texts, join)


def test_link_counts_include_duplicate_rows_and_exclude_null_ids(spark):
    text = generate_text(1, 100)
    docs_df = documents(
        spark,
        [
            (2, text),
            (2, text),
            (4, replace_random_words(text, 1, 1)),
            (None, text),
            (5, None),
            (6, None),
        ],
    )
    expected = [(None, None, 0), (2, 2, 2), (2, 2, 2), (4, 2, 2), (5, 5, 0), (6, 6, 0)]
    assert (
        collect_sorted_rows(
            JaccardJoin().link_counts(docs_df), "doc_id", "component_id", "n_links"
        )
        == expected
    )


def test_large_table_path_handles_duplicate_rows_and_null_ids(spark, as_if_huge):
    text = generate_text(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, text),
        (4, replace_random_words(text, 1, 1)),
        (None, text),
        (5, None),
        (6, None),
        (7, "other"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_rows(
        deduplicated_df, "doc_id", "text"
    ) == sort_nulls_first(rows[:2] + rows[4:])


def test_candidate_texts_are_fetched_in_one_corpus_scan(
    spark, as_if_huge, written_plans
):
    common_prefix = " ".join(f"word{n}" for n in range(60))
    rows = [
        (n, f"{common_prefix} end{n}" if n < 12 else f"only {n} says this")
        for n in range(30)
    ]
    clusters_df = JaccardJoin(3, 0.9, block_docs=4).classes(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )
    assert collect_sorted_rows(clusters_df.drop("n_shingles")) == [
        (n, 0 if n < 12 else n) for n in range(30)
    ]
    # The corpus is scanned three times: to profile it, compute signatures and fetch candidate texts.
    assert sum("LocalTableScan" in plan for plan in written_plans) == 3


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin().classes(documents(spark, {})).collect() == []
    assert JaccardJoin().link_counts(documents(spark, {})).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.group_similar_documents(spark, data_dir),
        data_dir,
        queries_sql.SIMILAR_DOCUMENTS,
    )


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled_nodes),
        *((999, n) for n in range(200, 500)),
        (7, 7),
        (1, 0),
    ]
    components_df = connected_components(
        create_small_df(spark, [*edges, (None, 3)], "a bigint, b bigint")
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
