"""Test the language, toxicity and quality classifiers for held-out accuracy and edge-case handling."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from podsift.layout import DataError
from podsift.llm import queries
from podsift.llm.calibration import fit_isotonic, fit_logistic
from podsift.llm.language import fit_language_identifier
from podsift.llm.quality import STATISTICS, KernelRidge, text_statistics
from podsift.llm.sampling import SampleSize, sample_texts_by_label
from podsift.llm.toxicity import fit_toxicity
from podsift.runtime.session import create_small_df
from tests.comparison import to_indexed_pandas, run_sql
from tests.llm.corpus import documents, generate_text, collect_sorted_rows

# Two synthetic languages and a synthetic toxic vocabulary.
SYLLABLES = {"aa": "ka lo mi ne su ta", "bb": "schü trö pfä zwi knä glü"}
TOXIC_WORDS = ("grubwort", "snizzler", "flumphead", "quibdolt")
EDGE_CASE_TEXTS = {1: None, 2: "", 3: " \n", 4: "12 34 !?"}


@pytest.fixture(scope="module")
def truth(data_dir):
    return to_indexed_pandas(
        run_sql(data_dir, "FROM documents LEFT JOIN labels USING (doc_id)"), "doc_id"
    )


def make_labels_df(spark, labels):
    return create_small_df(spark, labels, "doc_id bigint, label int")


def test_language_accuracy_on_held_out_documents(spark, data_dir, truth):
    predictions = to_indexed_pandas(
        queries.identify_languages(spark, data_dir), "doc_id"
    )
    assert (
        predictions.index.equals(truth.index)
        and 0.2 < predictions.held_out.mean() < 0.3
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang_pred == truth.lang)[predictions.held_out].mean() >= 0.98


def test_rejects_low_confidence_language_predictions(spark):
    examples = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    examples += [
        (50, "unlabelled", None),
        (51, None, "cc"),
        (None, "nameless", "dd"),
        examples[0],
    ]
    model = fit_language_identifier(
        create_small_df(spark, examples, "doc_id bigint, text string, lang string")
    )
    mixed_language_text = (
        generate_text("start", 3_000, SYLLABLES["aa"])
        + " "
        + generate_text("rest", 100_000, SYLLABLES["bb"])
    )
    docs_df = documents(
        spark,
        {
            **EDGE_CASE_TEXTS,
            5: "xyq",
            6: generate_text("new", 30, SYLLABLES["aa"]).upper(),
            None: mixed_language_text,
        },
    )
    predictions_df = docs_df.select("doc_id", model.identify().alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    assert model.dictionaries.keys() == {"aa", "bb"}
    assert collect_sorted_rows(
        predictions_df, "doc_id", "lang", "best_lang", "rejected"
    ) == [
        (None, "bb", "bb", False),
        *((doc_id, "und", "und", True) for doc_id in EDGE_CASE_TEXTS),
        (5, "und", "aa", True),
        (6, "aa", "aa", False),
    ]


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_identifier(
        create_small_df(spark, [], "doc_id bigint, text string, lang string")
    )
    assert documents(spark, {1: "words"}).select(model.identify()).first()[0] == (
        "und",
        "und",
        0,
        0,
        True,
    )
    assert documents(spark, {}).select(model.identify()).collect() == []


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(n, generate_text(n % 150, 10 if n % 2 else 40)) for n in range(600)]
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(600)])
    sample_size = SampleSize(20, total_bytes=6_000)
    sample = sample_texts_by_label(docs_df, labels_df, sample_size)
    assert (
        len(set(sample[1])) == len(sample[1]) == 20
        and 2_500 < sum(map(len, sample[0])) <= 3_000
    )
    assert (
        sample_texts_by_label(docs_df.repartition(3), labels_df, sample_size) == sample
    )
    with pytest.raises(DataError, match="more than 1 labels"):
        sample_texts_by_label(docs_df, labels_df, SampleSize(20, labels=1))


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_dir, truth
):
    predictions = to_indexed_pandas(queries.score_toxicity(spark, data_dir), "doc_id")
    assert (
        predictions.index.equals(truth.index)
        and (predictions.predicted == (predictions.score >= 0.5)).all()
    )
    positive_rates = (
        predictions.predicted[predictions.held_out].groupby(truth.toxic).mean()
    )
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02


@pytest.mark.parametrize("window_words", [1, 3])
def test_detects_toxic_passage_at_end_of_long_text(spark, window_words):
    def generate_toxic_text(seed: int) -> str:
        return " ".join(
            f"{generate_text((seed, part), 25)} {TOXIC_WORDS[(seed + part) % 4]}"
            for part in range(3)
        )

    train_df = documents(
        spark,
        {
            n: generate_toxic_text(n) if n % 3 == 0 else generate_text(n, 78)
            for n in range(90)
        },
    )
    labels_df = make_labels_df(
        spark,
        [*((n, int(n % 3 == 0)) for n in range(90)), (1, None), (None, 1), (2, 7)],
    )
    model = fit_toxicity(train_df, labels_df, window_words=window_words)
    long_text = generate_text("long", 100_000)
    docs_df = documents(
        spark,
        {
            **EDGE_CASE_TEXTS,
            5: long_text,
            6: f"{long_text} {generate_toxic_text(100).upper()}",
            None: generate_toxic_text(101),
        },
    )
    scores = dict(docs_df.select("doc_id", model.score()).collect())
    assert [scores[doc_id] for doc_id in EDGE_CASE_TEXTS] == [0] * 4 and scores[
        5
    ] < 0.5 < min(scores[6], scores[None])


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_toxicity_score_with_fewer_than_two_training_classes(spark, labels, expected):
    docs_df = documents(spark, {1: generate_text(1, 20)})
    score = docs_df.select(
        fit_toxicity(docs_df, make_labels_df(spark, labels)).score()
    ).first()[0]
    assert score == pytest.approx(expected, abs=1e-3)


def test_quality_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_dir, truth
):
    predictions = to_indexed_pandas(queries.score_quality(spark, data_dir), "doc_id")
    assert (
        predictions.index.equals(truth.index) and predictions.score.between(0, 1).all()
    )
    assert (predictions.predicted == (predictions.score >= 0.3)).all()
    positive_rates = (
        predictions.predicted[predictions.held_out].groupby(truth.quality).mean()
    )
    assert positive_rates[1] >= 0.98 and positive_rates[0] <= 0.2


def test_aggregated_normal_equations_match_closed_form_ridge_solution(spark):
    points = np.random.default_rng(0).normal(size=(400, len(STATISTICS))) * (
        np.arange(len(STATISTICS)) < 2
    )
    labels = (np.linalg.norm(points, axis=1) < 1.2).astype(int)
    rows = [
        *zip(points.tolist(), labels.tolist()),
        (None, 1),
        (points[0].tolist(), None),
    ]
    train_df = create_small_df(
        spark, rows, "statistics array<double>, label int"
    ).repartition(3)
    model = KernelRidge(bandwidth=1.0, penalties=(0.1,)).fit(train_df)
    features = model.features(pa.array(points.tolist()))
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(features.shape[1]), features.T @ labels
    )
    np.testing.assert_allclose(model.weights, expected_weights, atol=1e-8)
    scaled = points[:, :2] / points[:, :2].std(axis=0)
    kernel = np.exp(-((scaled[:, None] - scaled) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - 1 - kernel).mean() < 0.07
    assert ((model.calibration(features @ model.weights) > 0.5) == labels).mean() > 0.95


@pytest.mark.parametrize(("label", "expected"), [("int(NULL)", 0.5), ("1", 1.0)])
def test_quality_of_edge_case_texts_with_fewer_than_two_training_classes(
    spark, label, expected
):
    docs_df = documents(spark, {**EDGE_CASE_TEXTS, None: generate_text(1, 200_000)})
    statistics_df = docs_df.select(text_statistics().alias("statistics")).selectExpr(
        "*", f"{label} AS label"
    )
    assert (
        collect_sorted_rows(
            statistics_df.select(KernelRidge().fit(statistics_df).score("statistics"))
        )
        == [(expected,)] * 5
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5)).filter(any),
        min_size=1,
        max_size=12,
    )
)
def test_isotonic_calibration_matches_min_max_formula(counts):
    positives, negatives = np.array(counts).T
    totals, n = positives + negatives, len(counts)
    expected = [
        max(
            min(positives[a:b].sum() / totals[a:b].sum() for b in range(i + 1, n + 1))
            for a in range(i + 1)
        )
        for i in range(n)
    ]
    np.testing.assert_allclose(
        fit_isotonic(np.arange(n), totals, positives)(np.arange(n)), expected
    )


def test_logistic_calibration_recovers_known_coefficients():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    model = fit_logistic(
        features, (rng.logistic(size=20_000) < features @ [2, -1] + 0.5).astype(int)
    )
    np.testing.assert_allclose([*model.weights, model.bias], [2, -1, 0.5], atol=0.08)
