"""Compression-based text similarity with Zstandard: text compresses better the more it resembles the dictionary."""

from collections import Counter
from collections.abc import Callable, Iterable

import zstandard

_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

# Zstandard leaves short inputs uncompressed unless it can save a few bytes, and does not search for matches near the
# end. Zero padding avoids both limitations at a constant cost, so even a single word gets a meaningful length.
_TAIL = bytes(24)
# Matches cannot start in the last bytes of a dictionary, so pad it to keep the top-ranked word matchable.
_UNINDEXED = b"\n" * 16


def plain_words(text: str) -> list[bytes]:
    """Split into lowercase UTF-8 words, dropping ASCII digits and punctuation, which carry no vocabulary signal."""
    return text.lower().encode().translate(_ASCII_LETTERS_ONLY).split()


def document_frequencies(texts: Iterable[str]) -> Counter[bytes]:
    """Count the texts that contain each normalized word. Words are ordered by first occurrence."""
    frequencies = Counter()
    for text in texts:
        frequencies.update(dict.fromkeys(plain_words(text)).keys())
    return frequencies


def build_dictionary_content(ranked_words: Iterable[bytes], max_bytes: int) -> bytes:
    """Build raw dictionary content from as many of ``ranked_words`` (best first) as fit in ``max_bytes``.

    The top-ranked words are placed last, where back-references to them are cheapest.
    """
    words, n_bytes = [], 1
    for word in ranked_words:
        n_bytes += len(word) + 1
        if n_bytes > max_bytes:
            break
        words.append(word)
    return b" ".join([b"", *reversed(words), b""])


def make_compressed_length_fn(
    content: bytes, level: int, **overrides: int
) -> Callable[[bytes], int]:
    """Return a function that computes the compressed length of a short input using a raw-content dictionary."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=1024,
        dict_size=len(content),
        write_content_size=False,
        **overrides
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + _UNINDEXED, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    return lambda data: len(compress(data + _TAIL))
