"""Compression-based toxicity classifier: toxic text compresses better with a toxic dictionary than a non-toxic one.

Each text is split into word windows, which are compressed with both dictionaries. Each window is binned by the bytes
the toxic dictionary saves and by its compressed size. The weight of evidence per bin and the mapping from evidence to
probability are both fitted on out-of-fold texts. A document is scored on its highest-scoring window and contiguous
span of windows, so surrounding clean text does not dilute an abusive passage.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from podsift.llm.batches import TextWorker, map_texts
from podsift.llm.calibration import Logistic, fit_logistic
from podsift.llm.compression import (
    build_dictionary_content,
    document_frequencies,
    make_compressed_length_fn,
    plain_words,
)
from podsift.llm.sampling import SampleSize, sample_texts_by_label

DEFAULT_SAMPLE = SampleSize(texts_per_label=2_000)
DICTIONARY_BYTES = 60 * 2**10
# Search deep enough to find the best match, because even a two-byte difference matters.
COMPRESSION = {
    "level": 6,
    "hash_log": 18,
    "chain_log": 18,
    "search_log": 6,
    "min_match": 4,
}
# Byte savings and compressed lengths are capped at this value for binning.
MAX_BYTES = 7
N_GRADES = (MAX_BYTES + 1) ** 2
MAX_CACHED_WINDOWS = 2**18
N_FOLDS = 3
# Minimum log-likelihood ratio that a word or its stem needs for the word to enter the toxic dictionary.
MIN_TOXIC_ASSOCIATION = 8.0
STEM_BYTES = 6


@dataclass(frozen=True)
class Dictionaries:
    """The toxic and non-toxic raw-content dictionaries, and the window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def start_meter(self) -> Callable[[str], np.ndarray]:
        """Return a function that maps a text to the bin indices of its distinct windows."""
        toxic_len, clean_len = (
            make_compressed_length_fn(data, **COMPRESSION)
            for data in (self.toxic, self.ordinary)
        )
        overhead, size = toxic_len(b""), self.window_words

        @lru_cache(MAX_CACHED_WINDOWS)
        def get_bin(window: bytes) -> int:
            padded = b" " + window + b" "
            length = toxic_len(padded)
            savings = clean_len(padded) - length
            bytes_per_word = max(length - overhead, 0) // size
            return (
                min(savings, MAX_BYTES) * (MAX_BYTES + 1)
                + min(bytes_per_word, MAX_BYTES)
                if savings > 0
                else 0
            )

        def bin_windows(text: str) -> np.ndarray:
            words = plain_words(text)
            windows = (
                words
                if size == 1
                else (
                    b" ".join(words[i : i + size]) for i in range(0, len(words), size)
                )
            )
            return np.fromiter(map(get_bin, dict.fromkeys(windows)), np.int64)

        return bin_windows


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier: dictionaries, per-bin log-likelihood ratios and probability calibration."""

    dictionaries: Dictionaries
    evidence: np.ndarray
    calibration: Logistic

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability that each full text is toxic. Null texts and texts with no words score 0."""
        return map_texts(text, self._start_worker, "double")

    def _start_worker(self) -> TextWorker:
        bin_windows = self.dictionaries.start_meter()

        def score_batch(texts: pa.Array) -> pa.Array:
            text_bins = [bin_windows(text) for text in texts.to_pylist()]
            probabilities = self.calibration(
                np.array(
                    [_evidence_features(self.evidence[bins]) for bins in text_bins]
                )
            )
            return pa.array(probabilities * [len(bins) > 0 for bins in text_bins])

        return score_batch


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: SampleSize = DEFAULT_SAMPLE,
    window_words: int = 1,
) -> ToxicityModel:
    """Fit on a bounded sample of the documents whose ``label`` in ``labels`` is 0 (non-toxic) or 1 (toxic).

    Abuse is often one word in a hundred, and wider windows lose that signal in noise; they suit abusive phrases.
    With no toxic examples all scores are near 0; with only toxic examples they are near 1.
    """
    labels = labels.select("doc_id", "label").filter("label IN (0, 1)")
    sample = sample_texts_by_label(docs, labels, sample_size)
    if len(sample) < 2:
        constant_calibration = Logistic(np.zeros(2), 10.0 if 1 in sample else -10.0)
        return ToxicityModel(
            Dictionaries(b"", b"", window_words),
            np.zeros(N_GRADES),
            constant_calibration,
        )

    folds = [
        {label: texts[fold::N_FOLDS] for label, texts in sample.items()}
        for fold in range(N_FOLDS)
    ]
    vocabularies = [
        {label: document_frequencies(texts) for label, texts in fold.items()}
        for fold in folds
    ]
    bins_by_label = {0: [], 1: []}
    for index, fold in enumerate(folds):
        bin_windows = _train_dictionaries(
            vocabularies[:index] + vocabularies[index + 1 :], window_words
        ).start_meter()
        for label, texts in fold.items():
            bins_by_label[label] += map(bin_windows, texts)

    clean_hist, toxic_hist = (
        np.bincount(np.concatenate(bins_by_label[label]), minlength=N_GRADES)
        for label in (0, 1)
    )
    # Smooth with one pseudocount per bin, split by the class prior, so that unseen bins contribute no evidence.
    prior = (toxic_hist.sum() + 1) / (toxic_hist.sum() + clean_hist.sum() + 2)
    evidence = np.log1p(toxic_hist / prior) - np.log1p(clean_hist / (1 - prior))
    features = np.array(
        [
            _evidence_features(evidence[bins])
            for label in (0, 1)
            for bins in bins_by_label[label]
        ]
    )
    sample_calibration = fit_logistic(
        features, np.repeat([0, 1], [len(bins_by_label[0]), len(bins_by_label[1])])
    )

    # Correct the intercept, because the sample's class balance differs from that of the corpus.
    label_counts = dict(labels.groupBy("label").count().collect())
    prior_shift = math.log(
        label_counts[1] / label_counts[0] * len(sample[0]) / len(sample[1])
    )
    calibration = Logistic(
        sample_calibration.weights, sample_calibration.bias + prior_shift
    )
    return ToxicityModel(
        _train_dictionaries(vocabularies, window_words), evidence, calibration
    )


def _evidence_features(evidence: np.ndarray) -> list[float]:
    """Return the maximum evidence over any contiguous span of windows (log-scaled) and in any single window."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(evidence)])
    return [
        math.log1p((prefix_sums - np.minimum.accumulate(prefix_sums)).max()),
        evidence.max(initial=0.0),
    ]


def _train_dictionaries(
    folds: Sequence[dict[int, Counter]], window_words: int
) -> Dictionaries:
    """Build both dictionaries. Most words in toxic texts are benign, so only discriminative ones count as toxic."""
    clean_freqs, toxic_freqs = (
        sum((fold[label] for fold in folds), Counter()) for label in (0, 1)
    )
    clean_stems = _aggregate_by_stem(clean_freqs)
    toxic_stems = _aggregate_by_stem(toxic_freqs)
    prior = (toxic_freqs.total() + 1) / (toxic_freqs.total() + clean_freqs.total() + 2)

    @lru_cache(None)
    def log_likelihood_ratio(n_toxic: int, n_clean: int) -> float:
        toxic_rate = n_toxic / (n_toxic + n_clean)
        if toxic_rate < (1 + prior) / 2:
            return 0.0
        clean_term = (
            n_clean * math.log((1 - toxic_rate) / (1 - prior)) if n_clean else 0.0
        )
        return n_toxic * math.log(toxic_rate / prior) + clean_term

    toxic_scores = {}
    for word, n_toxic in toxic_freqs.items():
        score = log_likelihood_ratio(n_toxic, clean_freqs[word])
        stem = word[:STEM_BYTES]
        if (
            score
            and max(score, log_likelihood_ratio(toxic_stems[stem], clean_stems[stem]))
            >= MIN_TOXIC_ASSOCIATION
        ):
            toxic_scores[word] = score
    clean = build_dictionary_content(
        (w for w, _ in clean_freqs.most_common() if w not in toxic_scores),
        DICTIONARY_BYTES,
    )
    toxic = build_dictionary_content(
        sorted(toxic_scores, key=toxic_scores.get, reverse=True), DICTIONARY_BYTES
    )
    # Multi-word windows also contain non-toxic words, which must compress equally well with both dictionaries.
    return Dictionaries(
        toxic if window_words == 1 else toxic + clean, clean, window_words
    )


def _aggregate_by_stem(frequencies: Counter) -> Counter:
    stems = Counter()
    for word, n_texts in frequencies.items():
        stems[word[:STEM_BYTES]] += n_texts
    return stems
