"""Tokenize texts on executors with a pretrained ``tokenizers`` vocabulary."""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from podsift.llm.batches import byte_slices, lengths_to_offsets, split_words

DEFAULT_VOCABULARY = "word_bpe_49k.json"
MAX_REMEMBERED_BYTES = 48 * 2**20
MAX_CACHED_PARTS = 512
# The tokenizer allocates several structures per input byte, so keep each call small.
BYTES_PER_CALL = 2 * 2**10
_SPACING_PROBE = " It's  one of\tthe 12 \n\n3 naïve , ways . "
_ID_LISTS = pa.list_(pa.uint32())


def vocabulary_path(path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the default vocabulary file in ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def broadcast_encoder(spark: SparkSession, vocabulary: str | None = None) -> Broadcast:
    """Broadcast an :class:`Encoder`. Each Python worker deserializes it once, so its cache is reused across tasks."""
    return spark.sparkContext.broadcast(Encoder(vocabulary_path(vocabulary)))


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each distinct word is then
    encoded once and cached, so about 90% of words skip the tokenizer. The cache is cleared when full.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        full_text_ids = self._tokenize([_SPACING_PROBE])
        per_word_ids = self._tokenize(_SPACING_PROBE.split())
        self._drops_spacing = full_text_ids.values.equals(per_word_ids.values)
        self._remembered: list[tuple[pa.Array, pa.ListArray]] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offsets into it."""
        if not self._drops_spacing:
            ids = self._tokenize(texts.to_pylist())
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        distinct_words, word_indices, text_offsets = split_words(texts)
        ids = self._recall(distinct_words.cast(pa.string())).take(word_indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Misses are cached as one chunk per batch to avoid copying the whole cache."""
        n_bytes = sum(words.nbytes + ids.nbytes for words, ids in self._remembered)
        if n_bytes > MAX_REMEMBERED_BYTES or len(self._remembered) > MAX_CACHED_PARTS:
            self._remembered.clear()
        # Look up the cached words in the batch, so the hash table is built on the smaller side.
        cached_words = pa.chunked_array(
            [words for words, _ in self._remembered], pa.string()
        )
        batch_indices = (
            pc.index_in(cached_words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        offsets = lengths_to_offsets([len(words) for words, _ in self._remembered])
        id_chunks = [
            ids.filter(batch_indices[i : i + len(ids)] >= 0)
            for i, (_, ids) in zip(offsets, self._remembered)
        ]
        hits = batch_indices[batch_indices >= 0]
        misses = np.delete(np.arange(len(distinct_words)), hits)
        if len(misses):
            words = distinct_words.take(misses)
            id_chunks.append(pa.concat_arrays(list(self._tokenize_words(words))))
            self._remembered.append((words, id_chunks[-1]))
        return (
            pa.chunked_array(id_chunks, _ID_LISTS)
            .combine_chunks()
            .take(np.argsort(np.append(hits, misses)))
        )

    def _tokenize_words(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Tokenize space-joined batches and map tokens to words by offset, which is far cheaper than per-word calls."""
        for batch_slice in byte_slices(words, BYTES_PER_CALL):
            batch = words[batch_slice].to_numpy(zero_copy_only=False).tolist()
            word_starts = lengths_to_offsets(np.fromiter(map(len, batch), np.int64) + 1)
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            token_starts, token_ends = (
                np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
                .reshape(-1, 2)
                .T
            )
            word_indices = np.searchsorted(word_starts, token_starts, "right") - 1
            if (
                (token_starts < token_ends)
                & (token_ends < word_starts[word_indices + 1])
            ).all():
                offsets = lengths_to_offsets(
                    np.bincount(word_indices, minlength=len(batch))
                ).astype(np.int32)
                yield pa.ListArray.from_arrays(
                    offsets, np.array(encoding.ids, np.uint32)
                )
            else:
                yield self._tokenize(batch)

    def _tokenize(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ],
            _ID_LISTS,
        )
