"""End-to-end corpus pipeline tests: each stage's changes are applied, and clean documents pass through."""

from pathlib import Path

import pytest

import corpus_pipeline
from podsift.runtime.scratch import stage
from podsift.runtime.session import create_small_df
from tests.comparison import to_indexed_pandas
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.slow

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_toxic_text(seed: int) -> str:
    # The insults are made up for the test.
    return f"{generate_text(seed, 30)} grubwort {generate_text(-seed, 20)} snizzler {generate_text((seed, 1), 10)} flumphead"


def write_tables(
    spark,
    table_dir: Path,
    texts: dict,
    toxicity_labels: dict,
    benchmark_texts: list[str],
) -> str:
    docs = [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_small_df(spark, docs, DOCUMENTS_SCHEMA)
        ),
        "labels": create_small_df(
            spark, toxicity_labels.items(), "doc_id bigint, toxic int"
        ),
        "benchmark": create_small_df(
            spark, enumerate(benchmark_texts), "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(table_dir / f"{name}.parquet"))
    return str(table_dir)


def test_each_stage_drops_or_modifies_only_expected_documents(spark, tmp_path):
    toxicity_labels = {n: int(n % 3 == 0) for n in range(1, 90)}
    benchmark_text = generate_text("item", 25)
    texts = {
        n: generate_toxic_text(n) if is_toxic else generate_text(n, 63)
        for n, is_toxic in toxicity_labels.items()
    }
    texts |= {
        100: generate_toxic_text(100),
        101: texts[1],
        102: replace_random_words(texts[2], 0, 1),
        103: f"{generate_text(103, 50)} {benchmark_text}",
    }
    texts |= {
        104: "ask Mary Quillon at mary@example.org",
        105: None,
        106: "",
        107: generate_text(107, 5_000),
    }
    table_dir = write_tables(spark, tmp_path, texts, toxicity_labels, [benchmark_text])

    docs_df = spark.read.parquet(f"{table_dir}/documents.parquet")
    results = {}
    columns = docs_df.columns
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(apply_stage(spark, docs_df, table_dir))
        results[name] = to_indexed_pandas(docs_df, "doc_id")

    ids_by_stage = {name: set(pdf.index) for name, pdf in results.items()}
    assert texts.keys() - ids_by_stage["toxicity"] == {
        100,
        *(n for n in toxicity_labels if toxicity_labels[n]),
    }
    assert ids_by_stage["toxicity"] - ids_by_stage["jaccard_join"] == {101, 102}
    assert ids_by_stage["jaccard_join"] - ids_by_stage["decontamination"] == {103}
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["pii"]
        == ids_by_stage["packing"]
    )
    redacted_doc = results["pii"].loc[104]
    assert results["pii"].drop(104).equals(results["decontamination"].drop(104))
    assert "mary" not in redacted_doc.text.lower() and redacted_doc.n_chars == len(
        redacted_doc.text
    )
    assert results["packing"].groupby("sequence_id").length.sum().max() <= 4_096


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}, {}, [])).collect()
        == []
    )
