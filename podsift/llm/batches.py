"""Helpers for processing text in Python using size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 3 * 2**20

TextWorker = Callable[[pa.Array], pa.Array]


def byte_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices with about ``target_bytes`` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices based on the byte size of the ``text`` column.

    Python workers are reused, and Arrow's memory pool would otherwise retain its peak allocation. Unused memory is
    therefore released to the OS after each slice.
    """
    for batch in batches:
        for row_slice in byte_slices(batch["text"]):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str, worker_factory: Callable[[], TextWorker], return_type: str
) -> Column:
    """Map each text to one value. Each task calls ``worker_factory`` once; nulls are passed as empty strings."""

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = None
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            worker = worker or worker_factory()
            yield worker(batch["text"].fill_null(""))

    return process_batches(text)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_indices_by_key(keys: np.ndarray) -> list[np.ndarray]:
    """Return the indices at which each distinct key occurs, in ascending order."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, np.unique(keys[order], return_index=True)[1])[1:]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, each word's vocabulary index, and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.values, "")
    words = tokens.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    return words.dictionary, words.indices.to_numpy(), offsets
