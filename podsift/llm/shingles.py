"""Word shingle sets, represented as sorted 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from podsift.llm.batches import split_words

# The odd 64-bit number nearest to 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Hash each text's distinct ``width``-word shingles, after lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than ``width`` words yields one shingle. Null texts and texts with no words yield none.
    """
    distinct_words, word_indices, offsets = split_words(
        pc.ascii_lower(texts.fill_null(""))
    )
    word_bytes = distinct_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[word_indices]

    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    padded = np.insert(hashes, np.repeat(offsets[1:], width - 1), 0)
    shingles = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        shingles += padded[shift : shift + len(shingles)]
        shingles *= GOLDEN_RATIO_64
        shingles ^= shingles >> np.uint64(29)

    sets = []
    for index, (word_start, word_end) in enumerate(pairwise(offsets.tolist())):
        start = word_start + index * (width - 1)
        n_words = word_end - word_start
        sorted_hashes = np.sort(
            shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets
