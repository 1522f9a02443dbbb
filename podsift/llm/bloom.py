"""A fixed-size Bloom filter that drops most unmatched rows before a join, using only built-in Spark functions.

All bits for a key fall in one 64-bit word (Putze, Sanders and Singler, 2007), so the filter is a table of words and
each lookup is a single broadcast join probe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At 16 bytes per row, the filter takes at most 32 MB.
N_WORDS = 2**21
BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, hash_column: str, n_words: int = N_WORDS
) -> DataFrame:
    """Keep all rows whose 64-bit hash is in ``keys_df``, with a false positive rate of 1% at five keys per word."""
    word_index = f"pmod(shiftright({hash_column}, {6 * BITS_PER_KEY}), {n_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_column}, {6 * bit}) & 63))"
        for bit in range(BITS_PER_KEY)
    )
    bloom_df = keys_df.groupBy(F.expr(word_index).alias("_word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0"),
        "semi",
    )
