"""Tests for token counting and sequence packing, using the tokenizer as the reference."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from podsift.layout import DataError
from podsift.llm import queries, tokens
from podsift.llm.packing import BestFitPacker, assemble_sequences, cut_pieces, pack
from podsift.llm.token_counts import (
    truncation_stats,
    length_histogram,
    length_quantiles,
)
from podsift.runtime.session import create_small_df
from tests.comparison import to_indexed_pandas, run_sql
from tests.llm.corpus import documents, generate_text, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u0301",
    "'s",
    "Σ",
    "İ",
    "<|endoftext|>",
    "a",
    "1",
    ".",
    "😀",
    "中",
]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, generate_text(3, 9_000)),
    (None, "no id"),
    *[(4, "twice over")] * 2,
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 2_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = tokens.Encoder(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
            ).map("".join),
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_ids_match()


def test_histogram_yields_exact_truncation_stats_and_quantiles(spark, encode):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, n % 40)) for n in range(10, 104)]
    lengths = np.array([len(encode(text)) for _, text in rows])
    histogram = length_histogram(documents(spark, rows))

    def compute_expected_stats(limit: int) -> tuple:
        tokens_kept = np.minimum(lengths, limit).sum()
        total_tokens = lengths.sum()
        doc_stats = (
            (lengths == limit).sum(),
            (lengths > limit).sum(),
            (lengths <= limit).mean(),
        )
        return (
            limit,
            *doc_stats,
            total_tokens - tokens_kept,
            tokens_kept,
            len(rows),
            total_tokens,
        )

    assert collect_sorted_rows(truncation_stats(histogram)) == [
        compute_expected_stats(limit) for limit in range(lengths.max() + 1)
    ]
    assert collect_sorted_rows(truncation_stats(histogram, [64, 10**7])) == [
        compute_expected_stats(64),
        compute_expected_stats(10**7),
    ]
    quantiles = [
        (percent / 100, np.sort(lengths)[max(percent - 1, 0)])
        for percent in (0, 7, 50, 99, 100)
    ]
    assert (
        collect_sorted_rows(
            length_quantiles(histogram, [probability for probability, _ in quantiles])
        )
        == quantiles
    )


def test_count_tokens_covers_all_documents(spark, small_dir, encode):
    lengths = [
        len(encode(text))
        for text in to_indexed_pandas(run_sql(small_dir, "FROM documents")).text
    ]
    stats = to_indexed_pandas(queries.count_tokens(spark, small_dir), "context_limit")
    assert stats.n_docs[stats.n_docs > 0].to_dict() == Counter(
        lengths
    ) and stats.tokens_kept.iloc[-1] == sum(lengths)


@given(
    st.lists(st.integers(1, 16), min_size=1, max_size=40),
    st.sampled_from(["norm", "dot"]),
)
def test_packer_selects_best_fit_sequence_within_all_capacity_limits(lengths, rule):
    packer, loads = (
        BestFitPacker(
            tokens=16, documents=4, attention=128, rule=rule, weights=(1.0, 0.5, 0.25)
        ),
        [],
    )
    for length, sequence_id, offset in zip(lengths, *packer.place(np.array(lengths))):
        demand = np.array([length, 1, length**2]) / packer.capacity
        cost_fn = {
            "norm": lambda remaining: (remaining - demand) ** 2,
            "dot": lambda remaining: remaining * demand,
        }[rule]
        candidates = [
            (cost_fn(1 - load) @ packer.weights, n)
            for n, load in enumerate(loads)
            if (load + demand <= 1).all()
        ]
        loads += [] if candidates else [np.zeros(3)]
        assert (
            sequence_id == (min(candidates)[1] if candidates else len(loads) - 1)
            and offset == loads[sequence_id][0] * 16
        )
        loads[sequence_id] += demand


def test_packed_sequences_contain_every_token_exactly_once(spark, encode):
    rows = (
        EDGE_CASE_ROWS
        + [(5, "a " * 63), (6, "a " * 64)]
        + [(n, generate_text(n, n % 20)) for n in range(10, 200)]
    )
    pieces_df = cut_pieces(documents(spark, rows), 64, end_id=1).selectExpr(
        "*", "'x' AS shard", "'y' AS offset"
    )
    packed_df = pack(
        pieces_df, BestFitPacker(tokens=64, documents=3), pieces_per_shard=150
    )
    expected = Counter()
    for doc_id, ids in ((doc_id, [*encode(text), 1]) for doc_id, text in rows):
        expected.update(
            (doc_id, tuple(ids[start : start + 64])) for start in range(0, len(ids), 64)
        )
    actual = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= 64 and len(sequence.doc_ids) <= 3
        actual.update(
            zip(
                sequence.doc_ids,
                map(tuple, np.split(ids, np.cumsum(sequence.lengths)[:-1])),
            )
        )
    assert actual == expected and collect_sorted_rows(
        packed_df.select("shard").distinct()
    ) == [("x",)]


def test_pack_documents_is_contiguous_and_near_optimal(spark, small_dir, encode):
    texts = to_indexed_pandas(run_sql(small_dir, "FROM documents"), "doc_id").text
    ids_by_doc = {
        doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in texts.items()
    }
    pieces = to_indexed_pandas(queries.pack_documents(spark, small_dir)).sort_values(
        ["sequence_id", "offset"]
    )
    for piece in pieces.itertuples():
        expected_ids = ids_by_doc[piece.doc_id][4_096 * piece.piece :][:4_096]
        assert (piece.start, piece.length, piece.ids_crc32) == (
            4_096 * piece.piece,
            len(expected_ids),
            zlib.crc32(expected_ids),
        )
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == pieces.offset + pieces.length
    ).all() and end_offsets.max() <= 4_096
    assert pieces.length.sum() == sum(map(len, ids_by_doc.values()))
    assert pieces.sequence_id.nunique() <= math.ceil(pieces.length.sum() / 4_096) + 1


def test_empty_tables_produce_no_rows_and_oversized_pieces_raise(spark):
    assert truncation_stats(length_histogram(documents(spark, {}))).collect() == []
    assert pack(cut_pieces(documents(spark, {}), 64, 1)).collect() == []
    with pytest.raises(DataError, match="2 pieces"):
        pack(
            create_small_df(
                spark,
                [(1, 0, 5_000), (2, 0, None)],
                "doc_id bigint, piece int, length bigint",
            )
        )
