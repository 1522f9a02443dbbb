"""Exact token statistics from a single histogram of tokenized document lengths.

The corpus is tokenized once. A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths, so the histogram is
small. Totals, quantiles and truncation statistics are all derived from its suffix sums.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podsift.llm.batches import map_texts
from podsift.llm.tokens import broadcast_encoder
from podsift.runtime.scratch import stage

LENGTHS_PER_BUCKET = 4_096


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return one row per distinct ``length`` in tokens, with ``n_docs`` and inclusive suffix sums.

    The suffix sums are ``docs_from`` and ``tokens_from``. Each row also has ``total_docs``, ``total_tokens`` and
    ``previous``, the next smaller observed length (-1 if none). Every row of ``docs`` is counted, including duplicates.
    Null texts have length 0, and empty input returns no rows.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder.value.encode(texts)[1]))

    lengths = docs.select(
        map_texts("text", lambda: count_tokens, "bigint").alias("length")
    )
    return _with_suffix_sums(
        stage(lengths.groupBy("length").agg(F.count("*").alias("n_docs")))
    )


def truncation_stats(
    histogram: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Compute truncation statistics per ``context_limit``. ``limits`` defaults to every value up to the longest text.

    ``n_docs`` counts documents exactly at the limit and ``docs_truncated`` those over it. ``share_fitting`` is the
    fraction not truncated, i.e. the limit's quantile. ``tokens_kept`` and ``tokens_lost`` sum to ``total_tokens``.
    """
    if limits is None:
        row_limits = F.sequence(F.col("previous") + 1, "length")
    else:
        is_longest = F.col("docs_from") == F.col("n_docs")
        requested = F.lit(sorted(set(limits))).cast("array<bigint>")
        row_limits = F.filter(
            requested,
            lambda n: (n > F.col("previous")) & ((n <= F.col("length")) | is_longest),
        )
    return histogram.withColumn("context_limit", F.explode(row_limits)).selectExpr(
        "context_limit",
        "IF(context_limit = length, n_docs, 0) AS n_docs",
        "docs_from - IF(context_limit < length, 0, n_docs) AS docs_truncated",
        "(total_docs - docs_truncated) / total_docs AS share_fitting",
        "tokens_from - docs_from * least(context_limit, length) AS tokens_lost",
        "total_tokens - tokens_lost AS tokens_kept",
        "total_docs",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each ``share`` in [0, 1], return the smallest ``length`` that covers at least that fraction of documents."""

    def match_quantile(share: float):
        ratio = Fraction(str(share))
        target = F.greatest(F.col("total_docs") * ratio.numerator, F.lit(1))
        n_below = F.col("total_docs") - F.col("docs_from")
        in_bin = (n_below * ratio.denominator < target) & (
            target <= (n_below + F.col("n_docs")) * ratio.denominator
        )
        return F.when(in_bin, float(share))

    matched_shares = F.array_compact(
        F.array(*map(match_quantile, shares)).cast("array<double>")
    )
    return histogram.select(F.explode(matched_shares).alias("share"), "length")


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add suffix sums per length bucket, offset by higher buckets' totals. Only bucket totals are sorted globally."""
    bucketed = counts.selectExpr(
        "*", "length * n_docs AS n_tokens", f"length DIV {LENGTHS_PER_BUCKET} AS bucket"
    )
    global_window = Window.partitionBy(F.lit(0)).orderBy("bucket")
    following_window = global_window.rowsBetween(1, Window.unboundedFollowing)
    unbounded_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = (
        bucketed.groupBy("bucket")
        .agg(
            F.sum("n_docs").alias("docs"),
            F.sum("n_tokens").alias("tokens"),
            F.max("length").alias("longest"),
        )
        .select(
            "bucket",
            F.zeroifnull(F.sum("docs").over(following_window)).alias("docs_above"),
            F.zeroifnull(F.sum("tokens").over(following_window)).alias("tokens_above"),
            F.lag("longest", 1, -1).over(global_window).alias("longest_below"),
            F.sum("docs").over(unbounded_window).alias("total_docs"),
            F.sum("tokens").over(unbounded_window).alias("total_tokens"),
        )
    )
    suffix_window = Window.partitionBy("bucket").orderBy(F.desc("length"))
    return bucketed.join(bucket_totals, "bucket").select(
        "length",
        "n_docs",
        F.coalesce(F.lead("length").over(suffix_window), "longest_below").alias(
            "previous"
        ),
        (F.sum("n_docs").over(suffix_window) + F.col("docs_above")).alias("docs_from"),
        (F.sum("n_tokens").over(suffix_window) + F.col("tokens_above")).alias(
            "tokens_from"
        ),
        "total_docs",
        "total_tokens",
    )
