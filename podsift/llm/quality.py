"""Quality classifier: Gaussian kernel ridge regression on document statistics, with isotonic calibration.

The kernel is approximated with random Fourier features (Rahimi and Recht, 2007). Training uses all labelled rows: each
partition accumulates its normal equations, Spark aggregates them, and only the aggregated system is solved.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podsift.layout import DEFAULT_SEED
from podsift.llm.batches import TextWorker, map_texts
from podsift.llm.calibration import Isotonic, fit_isotonic
from podsift.runtime.scratch import stage

_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": string.whitespace,
    "stop_share": ".,;:",
    "shout_share": "!?",
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_line_share",
    "compression_ratio",
    *_BYTE_CLASSES,
)

N_FOLDS = 3
ROWS_PER_TASK = 1_000_000
# Bin width for calibration. Raw scores fall roughly between 0 and 1 and are clipped to SCORE_RANGE.
SCORE_STEP = 0.001
SCORE_RANGE = (-1.0, 2.0)


def text_statistics(text: Column | str = "text") -> Column:
    """Compute the ``STATISTICS`` array over each full text. Values are always finite; null is treated as empty."""
    return map_texts(text, _make_statistics_worker, "array<double>")


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose dot products approximate a Gaussian kernel, followed by a bias term of 1."""

    centre: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        angles = (
            statistics.flatten().to_numpy().reshape(-1, len(self.centre)) - self.centre
        ) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            self.frequencies.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier: feature map, ridge weights and calibration."""

    features: FourierMap
    weights: np.ndarray
    calibration: Isotonic

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of label 1 from the output of :func:`text_statistics`."""

        @F.arrow_udf("double")
        def quality(batch: pa.Array) -> pa.Array:
            return pa.array(self.calibration(self.features(batch) @ self.weights))

        return quality(statistics)


@dataclass(frozen=True)
class KernelRidge:
    """Kernel ridge estimator. ``bandwidth`` is in standard deviations; cross-validation selects from ``penalties``."""

    n_frequencies: int = 128
    bandwidth: float = 4.0
    penalties: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0, 10.0)
    seed: int = DEFAULT_SEED

    def fit(self, examples: DataFrame) -> QualityModel:
        """Fit on the ``statistics`` and ``label`` columns, dropping rows whose label is not 0 or 1.

        Duplicate rows all count but hash to the same fold, so calibration uses only scores of unseen texts. With a
        single class every score equals that class; with no rows every score is 0.5.
        """
        valid_df = examples.filter(
            F.col("label").isin(0, 1) & F.col("statistics").isNotNull()
        )
        fold = F.pmod(F.xxhash64("statistics"), F.lit(N_FOLDS))
        df = stage(
            valid_df.select(
                "statistics", F.col("label").cast("bigint"), fold.alias("fold")
            )
        )
        n_rows, feature_map = self._draw_features(df)
        if not n_rows:
            return QualityModel(
                feature_map,
                np.zeros(feature_map.width),
                Isotonic(np.zeros(1), np.full(1, 0.5)),
            )
        # Each task emits entire matrices, so use fewer, larger partitions.
        df = df.coalesce(
            max(
                df.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK
            )
        )
        fold_grams = _normal_equations(df, feature_map)
        total_gram = fold_grams.sum(axis=0)

        def cross_validation_error(penalty: float) -> float:
            return sum(
                _squared_error(gram, _solve(total_gram - gram, penalty))
                for gram in fold_grams
            )

        penalty = min(self.penalties, key=cross_validation_error)
        fold_weights = np.array(
            [_solve(total_gram - gram, penalty) for gram in fold_grams]
        )
        return QualityModel(
            feature_map,
            _solve(total_gram, penalty),
            _calibrate(df, feature_map, fold_weights),
        )

    def _draw_features(self, df: DataFrame) -> tuple[int, FourierMap]:
        columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
        moments = (
            F.array(*(F.zeroifnull(agg_fn(column)) for column in columns))
            for agg_fn in (F.avg, F.stddev_pop)
        )
        n_rows, means, stddevs = df.agg(F.count("*"), *moments).first()
        scale = self.bandwidth * np.where(np.array(stddevs) > 1e-9, stddevs, 1.0)
        frequencies = np.random.default_rng(self.seed).standard_normal(
            (len(STATISTICS), self.n_frequencies)
        )
        return n_rows, FourierMap(np.array(means), frequencies / scale[:, None])


def _normal_equations(df: DataFrame, feature_map: FourierMap) -> np.ndarray:
    """Compute each fold's Gram matrix of the features augmented with the label."""
    shape = (N_FOLDS, feature_map.width + 1, feature_map.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros(shape)
        for batch in batches:
            augmented = np.column_stack(
                [feature_map(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(N_FOLDS):
                fold_rows = augmented[batch["fold"].to_numpy() == fold]
                grams[fold] += fold_rows.T @ fold_rows
        cells = np.flatnonzero(np.triu(grams))
        yield pa.record_batch({"cell": cells, "value": grams.flat[cells]})

    cells = (
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    upper = np.zeros(shape)
    upper.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return upper + np.triu(upper, 1).transpose(0, 2, 1)


def _solve(gram: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _squared_error(gram: np.ndarray, weights: np.ndarray) -> float:
    augmented_weights = np.append(weights, -1.0)
    return augmented_weights @ gram @ augmented_weights


def _calibrate(
    df: DataFrame, feature_map: FourierMap, fold_weights: np.ndarray
) -> Isotonic:
    @F.arrow_udf("bigint")
    def bin_out_of_fold_scores(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        scores = (feature_map(statistics) * fold_weights[fold.to_numpy()]).sum(axis=1)
        return pa.array(
            np.rint(scores.clip(*SCORE_RANGE) / SCORE_STEP).astype(np.int64)
        )

    binned = df.select(
        bin_out_of_fold_scores("statistics", "fold").alias("step"), "label"
    )
    bins, n_rows, n_positive = np.array(
        sorted(binned.groupBy("step").agg(F.count("*"), F.sum("label")).collect())
    ).T
    return fit_isotonic(bins * SCORE_STEP, n_rows, n_positive)


def _make_statistics_worker() -> TextWorker:
    compress = zstandard.ZstdCompressor(level=1).compress
    class_masks = np.array(
        [
            [chr(byte) in chars for byte in range(256)]
            for chars in _BYTE_CLASSES.values()
        ],
        float,
    )

    def compute_stats(text: bytes) -> list[float]:
        words = text.lower().split()
        lines = [line for line in text.splitlines() if line]
        word_counts = Counter(words)
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        n_words = max(len(words), 1)
        n_lines = max(len(lines), 1)
        n_bytes = max(len(text), 1)
        return [
            math.log1p(len(words)),
            math.log1p(word_lengths.sum() / n_words),
            math.log1p(len(words) / n_lines),
            np.count_nonzero(word_lengths <= 3) / n_words,
            len(word_counts) / n_words,
            max(word_counts.values(), default=0) / n_words,
            (len(lines) - len(set(lines))) / n_lines,
            min(len(compress(text)) / n_bytes, 1.0),
            *(
                class_masks
                @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                / n_bytes
            ).tolist(),
        ]

    return lambda texts: pa.array(
        map(compute_stats, texts.cast(pa.binary()).to_pylist()), pa.list_(pa.float64())
    )
