"""Shared classifier interfaces and prediction helpers."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podsift.functions.scores import argmax, reject_low_confidence
from podsift.functions.sql import with_columns
from podsift.models.examples import Examples, TrainingSet
from podsift.operators.matrices import as_matrix, map_vectors


class Model(Protocol):
    """A fitted classifier."""

    def classify(self, df: DataFrame) -> DataFrame:
        """Score ``features`` and add ``unfiltered_prediction`` and ``prediction``, which may be a rejection."""


class Classifier(Protocol):
    """An unfitted classifier and its hyperparameters."""

    name: ClassVar[str]

    @property
    def params(self) -> dict:
        """The tunable hyperparameters, keyed by the names used in result documents."""

    def fit(self, data: TrainingSet) -> Model:
        """Fit a model on the training rows."""


def fit(classifier: Classifier, examples: Examples) -> Model:
    """Fit a single classifier. To fit several, reuse one training set instead."""
    with examples.training_set() as data:
        return classifier.fit(data)


def classify_with_models(models: Sequence[Model], df: DataFrame) -> DataFrame:
    """Score the rows with each model and union the results, with the model's index as ``candidate``."""
    scored_dfs = (
        with_columns(model.classify(df), {"candidate": str(index)})
        for index, model in enumerate(models)
    )
    return reduce(DataFrame.unionByName, scored_dfs)


def classify_by_probability(
    df: DataFrame,
    predict_proba: Callable[[np.ndarray], np.ndarray],
    threshold: float = 0.0,
    detailed: bool = False,
) -> DataFrame:
    """Add both prediction columns and the top probability as ``confidence``, plus ``probabilities`` if ``detailed``."""
    if detailed:
        return with_predictions(
            df.withColumn("probabilities", map_vectors(predict_proba, "features")),
            threshold,
        )

    @F.arrow_udf("code int, confidence double")
    def predict_top(vectors: pa.Array) -> pa.Array:
        probs = predict_proba(as_matrix(vectors))
        codes = probs.argmax(axis=1).astype(np.int32)
        return pa.StructArray.from_arrays(
            [codes, probs[np.arange(len(codes)), codes]], ["code", "confidence"]
        )

    exprs = {"confidence": "_top.confidence", "unfiltered_prediction": "_top.code"}
    return _with_rejection(
        with_columns(df.withColumn("_top", predict_top("features")), exprs).drop(
            "_top"
        ),
        threshold,
    )


def with_predictions(scored_df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Derive ``confidence`` and both prediction columns from the ``probabilities`` column."""
    exprs = {
        "confidence": "array_max(probabilities)",
        "unfiltered_prediction": argmax("probabilities"),
    }
    return _with_rejection(with_columns(scored_df, exprs), threshold)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class log probabilities."""
    # For many short rows, the row-wise maximum is much faster in column-major order.
    shifted = logits - np.asfortranarray(logits).max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _with_rejection(df: DataFrame, threshold: float) -> DataFrame:
    return with_columns(
        df,
        {
            "prediction": reject_low_confidence(
                "unfiltered_prediction", "confidence", threshold
            )
        },
    )
