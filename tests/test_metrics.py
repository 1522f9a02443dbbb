"""Tests for evaluation metrics against hand-computed results."""

import math

import pytest

from podsift.operators import metrics
from podsift.plans import scoring, scoring_sql
from podsift.runtime.session import create_small_df
from tests.comparison import to_indexed_pandas, run_sql


def make_predictions_df(spark, pairs):
    return create_small_df(spark, pairs, "true_code int, prediction int")


def test_classification_metrics_match_recorded_evaluation(spark):
    # A network's confusion matrix for 2,719 test beans (true by predicted class); the last column counts rejections.
    matrix = [
        [252, 0, 14, 0, 0, 2, 3, 0],
        [0, 111, 0, 0, 0, 0, 0, 0],
        [8, 0, 310, 0, 3, 2, 2, 0],
        [0, 0, 0, 639, 0, 13, 37, 2],
        [1, 0, 5, 3, 367, 0, 7, 1],
        [4, 0, 0, 8, 0, 400, 6, 0],
        [0, 0, 0, 46, 8, 6, 459, 0],
    ]
    cells = [
        (label, prediction, n)
        for label, counts in enumerate(matrix)
        for prediction, n in zip([*range(7), -1], counts)
    ]
    df = make_predictions_df(
        spark, [(label, prediction) for label, prediction, n in cells for _ in range(n)]
    )
    expected = (
        2_719,
        0.9334314086,
        0.9345010633,
        0.9334314086,
        0.9339296304,
        0.0011033468,
        0.9344624448,
    )
    assert tuple(metrics.classification_metrics(df, [], 7).first()) == pytest.approx(
        expected, abs=1e-10
    )


def test_rejection_counts_as_error_but_not_as_false_positive(spark):
    df = make_predictions_df(spark, [(0, 0), (0, 0), (0, 1), (0, -1), (1, 1), (2, 1)])
    assert metrics.classification_metrics(df, [], 4).first().asDict() == pytest.approx(
        {
            "n_rows": 6,
            "accuracy": 3 / 6,
            "weighted_precision": (4 * 1 + 1 / 3) / 6,
            "weighted_recall": 3 / 6,
            "weighted_f1": (4 * 2 / 3 + 1 / 2) / 6,
            "rejection_rate": 1 / 6,
            "filtered_accuracy": 3 / 5,
        }
    )
    assert metrics.confusion_counts(df, [], 3).first() == (
        [[2, 1, 0], [0, 1, 0], [0, 1, 0]],
        [1, 0, 0],
    )


def test_scores_are_zero_when_all_predictions_are_rejected(spark):
    df = make_predictions_df(spark, [(0, -1), (1, -1)])
    assert metrics.classification_metrics(df, [], 2).first() == (2, 0, 0, 0, 0, 1, 0)
    assert metrics.confusion_counts(df, [], 2).first().matrix == [[0, 0], [0, 0]]


@pytest.mark.parametrize(
    ("train", "test", "gap", "risk"), [(90, 95, -0.05, "Low"), (100, 90, 0.1, "High")]
)
def test_overfitting_gap_is_signed(spark, train, test, gap, risk):
    splits_sql = (
        f"inline(array(('train', int(id >= {train})), ('test', int(id >= {test}))))"
    )
    df = spark.range(100).selectExpr(
        "0 AS true_code", f"{splits_sql} AS (split_name, unfiltered_prediction)"
    )
    actual = metrics.overfitting_gap(df, []).first()
    assert (actual.gap, actual.relative_gap, actual.risk) == (
        pytest.approx(gap),
        pytest.approx(100 * gap / train),
        risk,
    )


def test_rejects_only_when_confidence_is_strictly_below_threshold(spark):
    df = create_small_df(
        spark,
        [([7000.0, 7000.0], 1), ([-4000.0, 4000.0], 0)],
        "scores array<double>, true_code int",
    )
    tied, confident = metrics.with_loss(
        metrics.predict_from_scores(df, 2, threshold=0.5)
    ).collect()
    assert (tied.confidence, tied.prediction, tied.loss) == (
        0.5,
        0,
        pytest.approx(math.log(2)),
    )
    assert (confident.p0, confident.prediction, confident.loss) == (0, 1, 8000)
    assert metrics.predict_from_scores(df, 2, threshold=0.51).first().prediction == -1


def test_scoring_throughput_covers_all_scans(spark, awkward_dir):
    scores = to_indexed_pandas(run_sql(awkward_dir, scoring_sql.SCAN_SCORES))
    stats = scoring.scoring_throughput(spark, awkward_dir).first()
    assert stats[:3] == (
        len(scores),
        (scores.prediction == -1).sum(),
        pytest.approx(scores.confidence.mean()),
    )
    assert stats.rows_per_second == pytest.approx(1_000 * stats.n_rows / stats.total_ms)


def test_scoring_throughput_is_null_for_empty_input(spark, empty_dir):
    stats = scoring.scoring_throughput(spark, empty_dir).first()
    assert (*stats[:3], stats.ms_per_row, stats.rows_per_second) == (
        0,
        0,
        None,
        None,
        None,
    )
