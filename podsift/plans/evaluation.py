"""Jobs that evaluate previously trained models from their logged class scores."""

from pyspark.sql import DataFrame, SparkSession

from podsift.beans import VARIETIES
from podsift.functions.scores import are_valid_scores
from podsift.functions.sql import with_columns, literal
from podsift.layout import IS_TEST, SPLIT
from podsift.operators import metrics
from podsift.sources.outputs import Output
from podsift.sources.tables import read_table

__all__ = [
    "classification_metrics",
    "confusion_matrix",
    "cross_entropy_loss",
    "overfitting_gap",
    "per_class_metrics",
    "predict_with_rejection",
    "rejection_threshold_sweep",
]

N_CLASSES = len(VARIETIES)
MODEL_KEYS = ("eval_id", "model_name")
HAS_VALID_SCORES = are_valid_scores("scores", N_CLASSES)
HAS_GROUND_TRUTH = f"coalesce(true_code BETWEEN 0 AND {N_CLASSES - 1}, false)"
IS_NETWORK = "model_name = 'ANN'"
CONFIDENCE_THRESHOLDS = (0.2, 0.4, 0.6, 0.8, 0.9)


def predict_with_rejection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert logged scores to predictions, reject low-confidence ANN predictions and quarantine invalid scores.

    Returns one row per logged ID with a finite score for every class; the rest are written to ``unusable_scores``.
    Only ANN scores are logits, so only ANN rows have probabilities and can be rejected (prediction -1).
    """
    score_log = read_table(spark, data_dir, "score_log")
    Output(spark, out_dir).write(
        "unusable_scores", score_log.filter(f"NOT {HAS_VALID_SCORES}").distinct()
    )
    return _get_distinct_predictions(score_log).drop("loss")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted precision, recall and F1, and rejection metrics for each model and split.

    Classes are weighted by support. Rejected predictions count as incorrect except in ``filtered_accuracy``.
    """
    return metrics.classification_metrics(
        read_labelled_predictions(spark, data_dir), [*MODEL_KEYS, SPLIT], N_CLASSES
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test precision, recall and F1 per variety, and the class that variety is confused with.

    Returns one row per evaluated model and variety, including varieties absent from the data.
    """
    return metrics.per_class_metrics(
        read_labelled_predictions(spark, data_dir).filter(IS_TEST),
        MODEL_KEYS,
        N_CLASSES,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full test confusion matrix, both as counts and normalized by true class.

    Returns one row per cell, including zero counts. Rejected predictions are excluded.
    """
    matrices = metrics.confusion_counts(
        read_labelled_predictions(spark, data_dir).filter(IS_TEST),
        MODEL_KEYS,
        N_CLASSES,
    )
    return metrics.confusion_cells(
        with_columns(matrices, {"classes": literal(VARIETIES)}), MODEL_KEYS
    )


def overfitting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's train and test accuracy and flag those that overfit.

    Returns one row per evaluated model with both splits. Rejection is disabled, and the gap is negative when test
    accuracy is higher.
    """
    return metrics.overfitting_gap(
        read_labelled_predictions(spark, data_dir).filter(f"{SPLIT} != 'val'"),
        MODEL_KEYS,
    )


def rejection_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the ANN confidence threshold to show the trade-off between manual review and accuracy on accepted rows.

    Returns one row per evaluation, split and threshold, computed in a single pass over the log.
    """
    predictions = read_labelled_predictions(spark, data_dir).filter(IS_NETWORK)
    return metrics.threshold_sweep(
        predictions, ["eval_id", SPLIT], CONFIDENCE_THRESHOLDS
    )


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ANN's mean cross-entropy and accuracy per split.

    Returns one row per evaluation and split, with rejection disabled. Loss is not capped for confident misclassifications.
    """
    return metrics.cross_entropy(
        read_labelled_predictions(spark, data_dir).filter(IS_NETWORK),
        ["eval_id", SPLIT],
    )


def read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log and return deduplicated predictions that have a ground-truth label."""
    return _get_distinct_predictions(
        read_table(spark, data_dir, "score_log").filter(HAS_GROUND_TRUTH)
    )


def _get_distinct_predictions(score_log: DataFrame) -> DataFrame:
    """Compute predictions from valid scores and deduplicate them.

    Predicting first limits the deduplication shuffle to the few values each job needs.
    """
    predictions = metrics.with_loss(
        metrics.predict_from_scores(
            score_log.filter(HAS_VALID_SCORES), N_CLASSES, IS_NETWORK
        )
    )
    return predictions.drop("scores", "scored_at").dropDuplicates(
        ["score_id", *MODEL_KEYS, SPLIT]
    )
