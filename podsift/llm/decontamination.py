"""Detect benchmark contamination in documents using only DataFrame operations.

Texts are lowercased and tokenized into runs of letters and digits. A window is a span of a document with as many word
shingles as a benchmark item. Shingles are weighted by character length, so runs of short function words count for less.
Similarity is weighted Jaccard: the weight of the intersection of two shingle sets divided by the weight of their union.

1. A prefilter prunes windows that cannot reach the threshold for any item of their size. It has no false negatives: a
   window that contains none of an item's anchor shingles is missing too much of the item's weight to match.
2. The remaining windows get 64-bit SimHash fingerprints (Charikar, 2002), computed from running sums.
3. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds all items within the Hamming radius: by the pigeonhole
   principle, some block of such a fingerprint differs in at most radius / blocks bits.
4. Each candidate pair is verified by computing its exact similarity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podsift.llm.bloom import apply_bloom_filter
from podsift.operators.joins import fits_broadcast, join_on, null_safe_join
from podsift.runtime.scratch import stage
from podsift.runtime.session import get_shuffle_partitions

FINGERPRINT_BITS = 64
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REGION_KEYS = ["doc_id", "n_shingles", "first_word", "words_hash"]


@dataclass(frozen=True)
class Decontaminator:
    """Matches document windows to benchmark items with a similarity of at least ``threshold``.

    A verbatim passage has the same fingerprint as the item. At a similarity of 0.8, about 10 of the 64 bits differ, and
    more than 17 differ in one case in 150. A text with fewer than ``shingle_words`` words is a single shingle, so an
    item that short only matches documents that contain no other words. Null texts and texts without words never match.
    Rows that share an id, including null, are treated as one document or item.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    n_blocks: int = 6

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best window for each matching pair of ``doc_id`` and ``item_id``.

        ``benchmark`` must have ``item_id`` and ``text`` columns. The result includes the window's ``similarity``,
        ``hamming`` distance and zero-based ``first_word`` offset. Ties are broken by the earliest window.
        """
        tokenized = benchmark.select("item_id", _words().alias("words")).distinct()
        keyed_items = tokenized.select(
            "item_id", F.xxhash64("item_id", "words").alias("item"), self._shingles()
        )
        items = stage(
            keyed_items.withColumn("n_shingles", F.size("shingles")).filter(
                "n_shingles > 0"
            )
        )

        regions = stage(self._regions(docs.select("doc_id", "text"), items))
        shingled = regions.select(*REGION_KEYS, self._shingles())
        pairs = self._within_radius(fingerprint_windows(shingled, REGION_KEYS), items)
        windows = F.collect_list(F.struct("start", "hamming")).alias("windows")
        candidates = null_safe_join(
            pairs.groupBy(*REGION_KEYS, "item").agg(windows),
            shingled,
            REGION_KEYS,
            "inner",
        )

        window_shingles = F.slice("shingles", F.col("start") + 1, F.col("n_shingles"))
        item_shingles = F.col("item_shingles")
        similarity = _weight(
            F.array_intersect(window_shingles, item_shingles)
        ) / _weight(F.array_union(window_shingles, item_shingles))
        scored = (
            join_on(
                candidates,
                items.selectExpr("item", "item_id", "shingles AS item_shingles"),
                ["item"],
                "inner",
            )
            .select("*", F.inline("windows"))
            .withColumns(
                {
                    "similarity": similarity,
                    "first_word": F.col("first_word") + F.col("start"),
                }
            )
        )
        best_window = F.min(
            F.struct((-F.col("similarity")).alias("lack"), "first_word", "hamming")
        ).alias("best")
        return (
            scored.groupBy("doc_id", "item_id")
            .agg(best_window)
            .selectExpr(
                "doc_id",
                "item_id",
                "-best.lack AS similarity",
                "best.hamming",
                "best.first_word",
            )
            .filter(F.col("similarity") >= self.threshold)
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and best ``similarity`` (or 0)."""
        aggregations = F.count("*").alias("n_items"), F.max("similarity").alias(
            "similarity"
        )
        match_stats = stage(
            self.matches(docs, benchmark).groupBy("doc_id").agg(*aggregations)
        )
        flagged = join_on(
            docs.select("doc_id"), match_stats, ["doc_id"], "left"
        ).fillna(0, ["n_items", "similarity"])
        return flagged.selectExpr(
            "doc_id", "n_items > 0 AS contaminated", "n_items", "similarity"
        )

    def remove(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark item, preserving all columns."""
        return join_on(
            docs,
            stage(self.matches(docs, benchmark).select("doc_id")),
            ["doc_id"],
            "anti",
        )

    def _runs(self) -> Column:
        """Return each shingle of ``words`` as a struct of words, which can be hashed without string concatenation."""
        n_shingles = F.greatest(F.size("words") - self.shingle_words + 1, F.lit(1))
        return F.arrays_zip(
            *(
                F.slice("words", 1 + offset, n_shingles)
                for offset in range(self.shingle_words)
            )
        )

    def _shingles(self) -> Column:
        def concat_words(shingle: Column) -> Column:
            return F.concat_ws(
                " ", *(shingle[str(offset)] for offset in range(self.shingle_words))
            )

        return F.transform(self._runs(), concat_words).alias("shingles")

    def _anchors(self, items: DataFrame) -> DataFrame:
        """Return the hashes of each item's rarest shingles (its anchors), along with the item's shingle count.

        Together the anchors weigh more than a match can be missing, so every match contains at least one.
        """
        shingles = items.select(
            "item",
            "n_shingles",
            F.explode(F.array_distinct("shingles")).alias("shingle"),
        )
        item_counts = shingles.groupBy("shingle").agg(F.count("*").alias("n_items"))
        by_item = Window.partitionBy("item")
        weight = F.length("shingle")
        preceding = by_item.orderBy("n_items", weight.desc(), "shingle").rowsBetween(
            Window.unboundedPreceding, -1
        )
        total_weight = F.sum(weight).over(by_item)
        anchor = F.xxhash64(
            *(
                F.get(F.split("shingle", " "), offset)
                for offset in range(self.shingle_words)
            )
        )
        return (
            shingles.join(item_counts, "shingle")
            .withColumn(
                "share_left",
                (total_weight - F.zeroifnull(F.sum(weight).over(preceding)))
                / total_weight,
            )
            .filter(F.col("share_left") >= self.threshold)
            .select(anchor.alias("anchor"), "n_shingles")
            .distinct()
        )

    def _regions(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the spans of ``words`` covering all windows that contain an anchor, each under three windows long."""
        shingles = docs.select("doc_id", _words().alias("words")).select(
            "doc_id", F.posexplode(self._runs())
        )
        shingle_hashes = shingles.select(
            "doc_id", "pos", F.xxhash64("col").alias("anchor")
        )
        anchors = stage(self._anchors(items))
        if not fits_broadcast(anchors):
            # Prefilter with a Bloom filter so the join does not shuffle every shingle in the corpus.
            shingle_hashes = stage(
                apply_bloom_filter(shingle_hashes, anchors, "anchor")
            )
        hits = join_on(shingle_hashes, anchors, ["anchor"], "inner")
        spans = hits.groupBy(
            "doc_id", "n_shingles", F.expr("pos DIV n_shingles").alias("tile")
        ).agg(
            F.greatest(F.min("pos") - F.col("n_shingles") + 1, F.lit(0)).alias(
                "first_word"
            ),
            (F.max("pos") + F.col("n_shingles") + self.shingle_words - 1).alias(
                "end_word"
            ),
        )
        span_struct = F.struct("n_shingles", "first_word", "end_word")
        spans_by_doc = stage(
            spans.groupBy("doc_id").agg(F.collect_list(span_struct).alias("stretches"))
        )

        def add_span_words(span: Column) -> Column:
            words = F.slice(
                "words", span["first_word"] + 1, span["end_word"] - span["first_word"]
            )
            return span.withField("words", words)

        return (
            join_on(docs, spans_by_doc, ["doc_id"], "inner")
            .select("doc_id", "stretches", F.explode(F.array(_words())).alias("words"))
            .select("doc_id", F.inline(F.transform("stretches", add_span_words)))
            .withColumn("words_hash", F.xxhash64("words"))
            .select(*REGION_KEYS, "words")
            .distinct()
        )

    def _within_radius(self, windows: DataFrame, items: DataFrame) -> DataFrame:
        """Return each equal-length (window, item) pair within the Hamming radius, exactly once."""
        blocks = [
            range(block, FINGERPRINT_BITS, self.n_blocks)
            for block in range(self.n_blocks)
        ]
        block_radius = self.radius // self.n_blocks
        bit_flips = [
            f"({block}, {_mask(bits)}, {_mask(flipped)})"
            for block, bits in enumerate(blocks)
            for n_flipped in range(block_radius + 1)
            for flipped in combinations(bits, n_flipped)
        ]
        index = (
            fingerprint_windows(items, ["item", "n_shingles"])
            .selectExpr(
                "*", f"inline(array({', '.join(bit_flips)})) AS (block, mask, flip)"
            )
            .selectExpr(
                "n_shingles",
                "block",
                "(fingerprint ^ flip) & mask AS part",
                "item",
                "fingerprint AS wanted",
            )
        )
        block_exprs = ", ".join(f"fingerprint & {_mask(bits)}" for bits in blocks)
        probes = windows.selectExpr(
            "*", f"posexplode(array({block_exprs})) AS (block, part)"
        )
        is_near = ", ".join(
            f"bit_count((fingerprint ^ wanted) & {_mask(bits)}) <= {block_radius}"
            for bits in blocks
        )
        return (
            join_on(probes, stage(index), ["n_shingles", "block", "part"], "inner")
            .withColumn("hamming", F.expr("bit_count(fingerprint ^ wanted)"))
            .filter(
                f"hamming <= {self.radius} AND array_position(array({is_near}), true) = block + 1"
            )
        )


def fingerprint_windows(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the SimHash ``fingerprint`` of the sliding window at each ``start`` offset in ``shingles``.

    ``keys`` must identify a span and include its window size, ``n_shingles``. Each step adds the contribution of the
    incoming shingle and subtracts that of the outgoing one, so the cost is independent of the window size. A span
    shorter than the window size is treated as a single window.
    """
    outgoing = F.slice(
        F.concat(F.array_repeat(F.lit(""), F.col("n_shingles")), "shingles"),
        1,
        F.size("shingles"),
    )
    steps = (
        spans.repartition(get_shuffle_partitions(spans.sparkSession), *keys)
        .select(*keys, F.col("shingles").alias("enters"), outgoing.alias("leaves"))
        .selectExpr(
            *keys,
            "least(n_shingles, size(enters)) AS filled",
            "posexplode(arrays_zip(enters, leaves))",
        )
        .selectExpr(
            *keys,
            "pos + 1 - filled AS start",
            "xxhash64(col.enters) AS new_hash",
            "length(col.enters) AS new_weight",
            "xxhash64(col.leaves) AS old_hash",
            "length(col.leaves) AS old_weight",
        )
    )
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    sum_template = "sum(new_weight * (2 * getbit(new_hash, {0}) - 1) - old_weight * (2 * getbit(old_hash, {0}) - 1))"
    bit_sums = steps.selectExpr(
        *keys,
        "start",
        *(
            f"{sum_template.format(bit)} {over_clause} AS bit_{bit}"
            for bit in range(FINGERPRINT_BITS)
        ),
    )
    fingerprint = " | ".join(
        f"IF(bit_{bit} > 0, {_mask([bit])}, 0L)" for bit in range(FINGERPRINT_BITS)
    )
    return bit_sums.filter("start >= 0").selectExpr(
        *keys, "start", f"{fingerprint} AS fingerprint"
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _weight(shingles: Column) -> Column:
    return F.length(F.array_join(shingles, ""))


def _mask(bits: Sequence[int]) -> str:
    """Return a SQL bigint literal with the given bits set."""
    return f"({sum(-(2**bit) if bit == FINGERPRINT_BITS - 1 else 2**bit for bit in bits)}L)"
