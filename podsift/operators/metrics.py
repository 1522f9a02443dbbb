"""Predictions from class scores, and classification metrics.

The metric functions expect ``true_code``, ``unfiltered_prediction`` and ``prediction`` columns. They aggregate counts
first, so even a large evaluation shuffles only a few rows per task. Functions with a ``weight`` parameter also accept
pre-aggregated input, where the weight is the number of predictions each row represents.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from podsift.functions.numeric import share
from podsift.functions.scores import (
    REJECTED,
    REJECTION_THRESHOLD,
    argmax,
    reject_low_confidence,
)
from podsift.functions.sql import (
    aggregate,
    array,
    with_columns,
    select_columns,
    literal,
    quote,
    struct,
)
from podsift.layout import IS_TEST, IS_TRAIN

HIGH_RISK_GAP = 0.08

_IS_CORRECT = "unfiltered_prediction = true_code"


def predict_from_scores(
    df: DataFrame,
    n_classes: int,
    are_logits: str = "true",
    threshold: float = REJECTION_THRESHOLD,
) -> DataFrame:
    """Derive ``unfiltered_prediction`` and ``prediction`` from the ``scores`` column.

    Where the SQL condition ``are_logits`` holds, also add the softmax as ``p0``, ``p1``, ... and its maximum as
    ``confidence``, and reject low-confidence rows. The maximum score is subtracted first to prevent overflow.
    """
    codes = range(n_classes)
    with_max = with_columns(df, {"_top": f"IF({are_logits}, array_max(scores), NULL)"})
    exp_scores = with_columns(
        with_max, {f"p{code}": f"exp(get(scores, {code}) - _top)" for code in codes}
    )
    summed = with_columns(
        exp_scores, {"_total": " + ".join(f"p{code}" for code in codes)}
    )
    softmax = with_columns(
        summed,
        {
            **{f"p{code}": f"p{code} / _total" for code in codes},
            "confidence": "1 / _total",
        },
    )
    predictions = {
        "unfiltered_prediction": argmax("scores"),
        "prediction": reject_low_confidence(
            "unfiltered_prediction", "confidence", threshold
        ),
    }
    return with_columns(softmax, predictions).drop("_top", "_total")


def accuracy(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the row count and the accuracy before rejection for each group."""
    return aggregate(
        df,
        keys,
        {
            "n_rows": "count(*)",
            "accuracy": f"try_divide(count_if({_IS_CORRECT}), count(*))",
        },
    )


def classification_metrics(
    df: DataFrame, keys: Sequence[str], n_classes: int, weight: str = "1L"
) -> DataFrame:
    """Compute accuracy, support-weighted precision, recall and F1, and rejection metrics for each group.

    Rejected predictions count as incorrect.
    """
    count_if = partial(_weighted_count, weight)
    precisions = []
    f1_scores = []
    for code in range(n_classes):
        support = count_if(f"true_code = {code}")
        n_predicted = count_if(f"prediction = {code}")
        true_positives = count_if(f"true_code = {code} AND prediction = {code}")
        precisions.append(f"{support} * {share(true_positives, n_predicted)}")
        f1_scores.append(f"{support} * {_f1(true_positives, support, n_predicted)}")
    n_rows = count_if("true")
    n_correct = count_if("prediction = true_code")
    n_rejected = count_if(f"prediction = {REJECTED}")
    metrics = {
        "n_rows": n_rows,
        "accuracy": share(n_correct, n_rows),
        "weighted_precision": share(_total(array(precisions), "0D"), n_rows),
        "weighted_recall": share(n_correct, n_rows),
        "weighted_f1": share(_total(array(f1_scores), "0D"), n_rows),
        "rejection_rate": share(n_rejected, n_rows),
        "filtered_accuracy": share(n_correct, f"{n_rows} - {n_rejected}"),
    }
    return aggregate(df, keys, metrics)


def confusion_counts(
    df: DataFrame, keys: Sequence[str], n_classes: int, weight: str = "1L"
) -> DataFrame:
    """Build a dense confusion matrix for each group.

    ``matrix`` counts accepted rows by true and predicted code, and ``rejected`` counts rejected rows by true code.
    """
    cells = aggregate(df, [*keys, "true_code", "prediction"], {"n": f"sum({weight})"})
    sparse = aggregate(
        cells,
        keys,
        {"cells": "map_from_entries(collect_list((array(true_code, prediction), n)))"},
    )
    codes = f"sequence(0, {n_classes - 1})"
    count_template = "coalesce(try_element_at(cells, array(truth, {})), 0L)"
    dense_exprs = {
        "matrix": f"transform({codes}, truth -> transform({codes}, guess -> {count_template.format('guess')}))",
        "rejected": f"transform({codes}, truth -> {count_template.format(REJECTED)})",
    }
    return with_columns(sparse, dense_exprs).drop("cells")


def confusion_cells(matrices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each ``matrix`` into one row per cell, with labels from ``classes`` and its share of the true class."""
    matrix_rows = matrices.selectExpr(
        *map(quote, keys), "classes", "posexplode(matrix) AS (true_code, line)"
    )
    with_totals = with_columns(matrix_rows, {"line_total": _total("line")})
    cells = with_totals.selectExpr("*", "posexplode(line) AS (predicted_code, n_rows)")
    cell_exprs = {
        "true_label": "get(classes, true_code)",
        "predicted_label": "get(classes, predicted_code)",
        "row_share": "IF(line_total = 0, n_rows * 0D, n_rows / line_total)",
    }
    output_cols = [
        "true_code",
        "predicted_code",
        "true_label",
        "predicted_label",
        "n_rows",
        "row_share",
    ]
    return select_columns(with_columns(cells, cell_exprs), *keys, *output_cols)


def per_class_metrics(df: DataFrame, keys: Sequence[str], n_classes: int) -> DataFrame:
    """Compute counts, precision, recall, F1 and the most frequent misclassification for each group and class."""
    matrix_rows = confusion_counts(df, keys, n_classes).selectExpr(
        "*", "posexplode(matrix) AS (class_code, line)"
    )
    errors = with_columns(
        matrix_rows,
        {"errors": "transform(line, (n, guess) -> IF(guess = class_code, 0L, n))"},
    )
    counts = {
        "n_true": f"{_total('line')} + rejected[class_code]",
        "n_predicted": _total("transform(matrix, other -> other[class_code])"),
        "n_correct": "line[class_code]",
        "n_rejected": "rejected[class_code]",
    }
    metrics = {
        "class_precision": share("n_correct", "n_predicted"),
        "class_recall": share("n_correct", "n_true"),
        "class_f1": _f1("n_correct", "n_true", "n_predicted"),
        "mistaken_for": f"IF(array_max(errors) > 0, {argmax('errors')}, NULL)",
    }
    return select_columns(
        with_columns(with_columns(errors, counts), metrics),
        *keys,
        "class_code",
        *counts,
        *metrics,
    )


def overfitting_gap(
    df: DataFrame, keys: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Compute train and test accuracy before rejection, their signed gap and the overfitting risk for each group.

    Groups missing either split are omitted.
    """
    conditions = {
        "n_train": IS_TRAIN,
        "n_test": IS_TEST,
        "n_right_in_train": f"{IS_TRAIN} AND {_IS_CORRECT}",
        "n_right_in_test": f"{IS_TEST} AND {_IS_CORRECT}",
    }
    counts = aggregate(
        df,
        keys,
        {
            name: _weighted_count(weight, condition)
            for name, condition in conditions.items()
        },
    )
    metrics = {
        "train_accuracy": "n_right_in_train / n_train",
        "test_accuracy": "n_right_in_test / n_test",
        "gap": "train_accuracy - test_accuracy",
        "relative_gap": share("gap", "train_accuracy"),
        "risk": f"IF(gap > {literal(HIGH_RISK_GAP)}, 'High', 'Low')",
    }
    return select_columns(
        with_columns(counts.filter("n_train > 0 AND n_test > 0"), metrics),
        *keys,
        "n_train",
        "n_test",
        *metrics,
    )


def threshold_sweep(
    df: DataFrame, keys: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute rejection metrics for each group at each ``confidence`` threshold."""
    outcomes = array(
        struct(
            {
                "threshold": threshold,
                "n_accepted": f"count_if(confidence >= {threshold})",
                "n_correct": f"count_if(confidence >= {threshold} AND {_IS_CORRECT})",
            }
        )
        for threshold in map(literal, thresholds)
    )
    counts = aggregate(
        df, keys, {"n_rows": "count(*)", "outcomes": outcomes}
    ).selectExpr("*", "inline(outcomes)")
    metrics = {
        "rejection_rate": share("n_rows - n_accepted", "n_rows"),
        "accuracy": share("n_correct", "n_rows"),
        "filtered_accuracy": share("n_correct", "n_accepted"),
    }
    return select_columns(
        with_columns(counts, metrics), *keys, "threshold", "n_rows", *metrics
    )


def with_loss(df: DataFrame) -> DataFrame:
    """Add per-row cross-entropy as ``loss``, computed from the logits so it stays finite when a probability is 0."""
    return with_columns(
        df, {"loss": "array_max(scores) - get(scores, true_code) - ln(confidence)"}
    )


def cross_entropy(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean loss and the accuracy before rejection for each group in the output of :func:`with_loss`."""
    metrics = {
        "n_rows": "count(*)",
        "mean_loss": "avg(loss)",
        "accuracy": f"avg(int({_IS_CORRECT}))",
    }
    return aggregate(df, keys, metrics)


def _weighted_count(weight: str, condition: str) -> str:
    return f"sum(IF({condition}, {weight}, 0L))"


def _f1(true_positives: str, support: str, n_predicted: str) -> str:
    return share(f"2 * {true_positives}", f"{support} + {n_predicted}")


def _total(array_expr: str, zero: str = "0L") -> str:
    return f"aggregate({array_expr}, {zero}, (total, number) -> total + coalesce(number, 0))"
