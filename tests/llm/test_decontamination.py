"""Test benchmark decontamination against a brute-force sliding-window search. Items and documents are synthetic."""

import re

import numpy as np
import pytest
import xxhash

from podsift.llm import queries
from podsift.llm.bloom import apply_bloom_filter
from podsift.llm.decontamination import Decontaminator
from podsift.runtime.scratch import stage
from podsift.runtime.session import create_small_df
from tests.comparison import to_indexed_pandas, run_sql
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_nulls_first,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

SPARK_HASH_SEED = 42


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id bigint, text string").coalesce(1)
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def plain_shingles(text: str | None) -> list[str]:
    words = plain_words(text)
    return [
        " ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    ]


def simhash(shingles: list[str]) -> np.ndarray:
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), SPARK_HASH_SEED)
        for shingle in shingles
    ]
    bit_signs = np.array(
        [[2 * (value >> bit & 1) - 1 for bit in range(64)] for value in hashes]
    )
    return [len(shingle) for shingle in shingles] @ bit_signs > 0


def brute_force_window_matches(
    texts: dict, items: dict, decontaminator: Decontaminator
) -> list[tuple]:
    best_matches = []
    for doc_id, doc_shingles in zip(texts, map(plain_shingles, texts.values())):
        for item_id, item_shingles in zip(items, map(plain_shingles, items.values())):
            candidates, item_shingle_set = [], set(item_shingles)
            for start in (
                range(max(len(doc_shingles) - len(item_shingles), 0) + 1)
                if item_shingle_set & set(doc_shingles)
                else ()
            ):
                window = doc_shingles[start : start + len(item_shingles)]
                similarity = len("".join(item_shingle_set.intersection(window))) / len(
                    "".join(item_shingle_set.union(window))
                )
                if similarity >= decontaminator.threshold:
                    candidates.append(
                        (
                            -similarity,
                            start,
                            int((simhash(window) != simhash(item_shingles)).sum()),
                        )
                    )
            if within_radius := [
                match for match in candidates if match[2] <= decontaminator.radius
            ]:
                neg_similarity, start, hamming_distance = min(within_radius)
                best_matches.append(
                    (doc_id, item_id, -neg_similarity, hamming_distance, start)
                )
    return sorted(best_matches)


@pytest.mark.parametrize(
    "search",
    [Decontaminator(), Decontaminator(radius=7, n_blocks=4)],
    ids=["wide", "narrow"],
)
def test_finds_all_matches_within_hamming_radius(spark, search, written_plans):
    items = {n: generate_text(("item", n), 12 + 9 * n) for n in range(10)} | {
        20: "Just so",
        21: None,
        22: "?",
        23: "la " * 20,
    }
    items[24] = items[9]
    texts = {
        n: f"{generate_text(n, n % 7 * 9)} {replace_random_words(items[n % 10], n, n % 3)} {generate_text(-n, n % 4 * 5)}"
        for n in range(60)
    }
    texts |= {
        100: items[5].upper().replace(" ", ",\n "),
        101: f"{generate_text('long', 20_000)} {items[1]} and {items[2]} and {items[1]}",
        102: " ".join(items[8].split()[4:]),
        103: " ".join(items[8].split()[:40]) + " " + generate_text("rest", 80),
        104: "just so!",
        105: "it is just so in longer texts",
        106: "la " * 300,
        107: None,
        108: "",
    }
    matches_df = stage(
        search.matches(documents(spark, texts), make_benchmark_df(spark, items.items()))
    )
    expected = brute_force_window_matches(texts, items, search)
    assert collect_sorted_rows(matches_df) == expected and any(
        0.8 <= match[2] < 0.9 for match in expected
    )
    assert (
        {100, 101, 104, 106}
        <= {match[0] for match in expected}
        <= texts.keys() - {103, 105, 107, 108}
    )
    assert not any(
        re.search("Python|Arrow|Cartesian|NestedLoop", plan) for plan in written_plans
    )


def test_large_table_path_handles_duplicate_rows_and_null_ids(spark, as_if_huge):
    item = generate_text("item", 30)
    rows = [
        (1, item),
        (1, item),
        (None, f"so {item}"),
        (2, None),
        (3, generate_text(3, 40)),
        (3, generate_text(3, 40)),
    ]
    docs_df = documents(spark, rows)
    decontaminated_df = Decontaminator().remove(
        docs_df, make_benchmark_df(spark, [(None, item), (None, item)])
    )
    assert decontaminated_df.columns == docs_df.columns and collect_sorted_rows(
        decontaminated_df, "doc_id", "text"
    ) == sort_nulls_first(rows[3:])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr(
        "id < 5000 AS is_key", "xxhash64(id) AS anchor"
    )
    retained_counts = dict(
        apply_bloom_filter(df, df.where("is_key"), "anchor", n_words=1_000)
        .groupBy("is_key")
        .count()
        .collect()
    )
    assert retained_counts[True] == 5_000 and retained_counts[False] < 0.015 * 95_000


def test_empty_inputs_produce_no_matches(spark):
    flagged_df = Decontaminator().flag(
        documents(spark, {1: "text"}), make_benchmark_df(spark, [])
    )
    assert flagged_df.collect() == [(1, False, 0, 0.0)]
    assert (
        Decontaminator()
        .flag(documents(spark, {}), make_benchmark_df(spark, [(1, "text")]))
        .collect()
        == []
    )


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    docs = to_indexed_pandas(run_sql(data_dir, "FROM documents"), "doc_id")
    items = to_indexed_pandas(run_sql(data_dir, "FROM benchmark"))
    passages = [" ".join(plain_words(item)) for item in items.text]
    expected_flags = (
        docs.text.map(plain_words)
        .map(" ".join)
        .map(lambda text: any(passage in text for passage in passages))
    )
    actual_flags = to_indexed_pandas(
        queries.flag_benchmark_passages(spark, data_dir), "doc_id"
    ).contaminated
    assert expected_flags.any() and actual_flags.equals(expected_flags)
