"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podsift.llm.batches import TextWorker, map_texts, struct_array
from podsift.llm.compression import (
    build_dictionary_content,
    document_frequencies,
    make_compressed_length_fn,
    plain_words,
)
from podsift.llm.sampling import SampleSize, sample_texts_by_label

UNDETERMINED = "und"
DEFAULT_SAMPLE = SampleSize(texts_per_label=1_000)
# Lower levels keep only one candidate match per hash, so they miss much of the dictionary.
COMPRESSION_LEVEL = 6
# Compress in blocks; otherwise a long text would soon back-reference itself instead of the dictionary.
BLOCK_BYTES = 2_048
# Softmax temperature: saving this many bytes multiplies a language's odds by e.
BYTES_PER_LOG_ODDS = 2.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Identifies languages using one raw-content compression dictionary per language.

    A prediction is rejected unless the best language saves at least ``min_margin_bytes`` bytes and at least the
    fraction ``min_margin`` relative to the runner-up.
    """

    dictionaries: dict[str, bytes]
    min_margin: float = 0.01
    min_margin_bytes: int = 2

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct column with the language prediction for each full text.

        ``best_lang`` is the top language (ties are broken by name) and ``score`` is its softmax probability. ``margin``
        is the fraction of bytes saved relative to the runner-up, and ``rejected`` is true if the margin is too small.
        ``lang`` is ``und`` if rejected and ``best_lang`` otherwise.

        Null texts and texts without letters are rejected with a ``best_lang`` of ``und`` and a score of 0, as is every
        text if no language was fitted. With only one language, the baseline is compression without a dictionary.
        """
        schema = "lang string, best_lang string, score double, margin double, rejected boolean"
        return map_texts(text, self._start_worker, schema)

    def _start_worker(self) -> TextWorker:
        languages = sorted(self.dictionaries)
        contents = [self.dictionaries[lang] for lang in languages] + [b""] * max(
            2 - len(languages), 0
        )
        length_fns = [
            make_compressed_length_fn(content, COMPRESSION_LEVEL)
            for content in contents
        ]
        languages = np.array(languages or [UNDETERMINED])

        def get_compressed_lengths(text: str) -> list[int]:
            normalized = b" ".join([b"", *plain_words(text), b""])
            blocks = [
                normalized[start : start + BLOCK_BYTES]
                for start in range(0, len(normalized), BLOCK_BYTES)
            ]
            return [sum(map(length_fn, blocks)) for length_fn in length_fns]

        def identify(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            is_scorable = np.array(
                [any(map(str.isalpha, text)) for text in texts]
            ) & bool(self.dictionaries)
            lengths = np.array([get_compressed_lengths(text) for text in texts])
            best_index = lengths[:, : len(languages)].argmin(axis=1)
            is_best = np.arange(len(length_fns)) == best_index[:, None]
            shortest = lengths[is_best]
            runner_up = np.where(is_best, np.inf, lengths).min(axis=1)
            bytes_saved = runner_up - shortest
            score = np.exp(
                -np.logaddexp.reduce(
                    (shortest[:, None] - lengths) / BYTES_PER_LOG_ODDS, axis=1
                )
            )
            rejected = ~is_scorable | (
                bytes_saved
                < np.maximum(self.min_margin_bytes, self.min_margin * runner_up)
            )
            return struct_array(
                lang=np.where(rejected, UNDETERMINED, languages[best_index]),
                best_lang=np.where(is_scorable, languages[best_index], UNDETERMINED),
                score=score * is_scorable,
                margin=bytes_saved / runner_up * is_scorable,
                rejected=rejected,
            )

        return identify


def fit_language_identifier(
    docs: DataFrame,
    sample: SampleSize = DEFAULT_SAMPLE,
    dictionary_bytes: int = 112 * 2**10,
) -> LanguageIdentifier:
    """Build a dictionary per non-null ``lang`` from the top words by document frequency in a bounded sample."""
    texts_by_lang = sample_texts_by_label(
        docs, docs.select("doc_id", F.col("lang").alias("label")), sample
    )
    return LanguageIdentifier(
        {
            lang: build_dictionary_content(
                (word for word, _ in document_frequencies(texts).most_common()),
                dictionary_bytes,
            )
            for lang, texts in texts_by_lang.items()
        }
    )
