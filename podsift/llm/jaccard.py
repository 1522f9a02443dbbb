"""Exact Jaccard self-join on word shingles, returning connected components of documents and optional link counts.

1. Documents with identical shingle sets are deduplicated.
2. PartEnum signatures put every candidate pair into a common bucket. Overlapping buckets are merged into
   neighbourhoods, so each text is shuffled about once instead of once per signature.
3. Neighbourhoods are verified exactly, in tiles of bounded size. A large one is first split into blocks that share a
   few pivots, which resolves a group of near-duplicates in linear time. Documents outside its largest component are
   then compared with all its members. Only pairs already known to be in one component are skipped, so no link is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podsift.llm.batches import slice_batches, map_texts, struct_array
from podsift.llm.components import connected_components, local_roots, with_component_id
from podsift.llm.link_counts import count_links
from podsift.llm.partenum import PartEnum
from podsift.llm.shingles import shingle_sets
from podsift.llm.tiles import TILE_KEYS, into_tiles, plan_blocks
from podsift.operators.joins import fits_broadcast, join_on
from podsift.runtime.scratch import stage

# Shingles found in at least this many texts of a batch may be boilerplate. Signatures avoid the most frequent ones.
MIN_DOC_FREQUENCY = 3
MAX_COMMON_SHINGLES = 2**20
COMMON_SLOTS = 2**24
N_PIVOTS = 4
CELLS_PER_PRODUCT = 2**22

IS_LINKABLE = "n_shingles > 0 AND doc_id IS NOT NULL"
ROW_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    Texts are tokenized as in :func:`shingle_sets`. A block is limited to roughly ``block_shingles`` shingles and
    ``block_docs`` documents; these limits bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 2**20
    block_docs: int = 256

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its connected component).

        Null texts and texts without words have no links. Rows with a null id have no links and a null ``component_id``.
        Rows with duplicate ids are all returned.
        """
        texts, summaries = self._described(docs)
        members = stage(_with_canonical_id(summaries))
        neighbours = self._neighbours(texts, summaries, members)
        components = with_component_id(
            members, self._verify(neighbours, texts.drop("text_hash")), "first_copy"
        )
        return components.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return the output of :meth:`classes` plus ``n_links``, the number of other rows each row links to directly.

        Exact duplicates are counted without being compared. All pairs of distinct texts in a neighbourhood are compared
        in bounded tiles, so a group of near-duplicates takes quadratic time here. Links are combined across different
        texts that share an id.
        """
        shingle_words = self.shingle_words
        threshold = self._exact_threshold

        def compare(
            tile_texts: pa.Array, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            adjacency = np.zeros((len(tile_texts),) * 2, bool)
            adjacency[
                similar_pairs(shingle_sets(tile_texts, shingle_words), threshold)
            ] = True
            return (adjacency | adjacency.T)[np.ix_(low, high)]

        texts, summaries = self._described(docs)
        neighbours = self._neighbours(
            texts, summaries, stage(_with_canonical_id(summaries))
        )
        by_digest = summaries.filter(IS_LINKABLE).groupBy("digest")
        canonical_rows = by_digest.agg(
            F.min(F.struct(*ROW_KEYS)).alias("first"), F.count("*").alias("n_copies")
        )
        points = join_on(
            texts,
            stage(canonical_rows.select("first.*", "digest", "n_copies")),
            ROW_KEYS,
            "inner",
        )
        counts = count_links(
            stage(
                points.dropDuplicates(["digest"]).selectExpr(
                    "doc_id node", "text value", "digest", "n_copies"
                )
            ),
            neighbours.selectExpr(
                "doc_id AS node", "neighbourhood AS bucket", "weight"
            ),
            self.block_shingles,
            compare,
        )
        doc_digests = summaries.selectExpr(
            "doc_id", "n_shingles", f"IF({IS_LINKABLE}, digest, NULL) AS digest"
        )
        return join_on(
            doc_digests, stage(counts.filter("n_links > 0")), ["digest"], "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "zeroifnull(n_links) AS n_links",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose id is null or the smallest in its connected component, preserving all columns."""
        return join_on(
            docs,
            self.classes(docs).filter("doc_id != component_id").select("doc_id"),
            ["doc_id"],
            "anti",
        )

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _described(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the texts keyed by ``ROW_KEYS`` and their staged summaries from :func:`_summarize_shingle_sets`."""
        texts = docs.select(
            F.col("doc_id").cast("bigint"),
            "text",
            F.xxhash64("text").alias("text_hash"),
        )
        return texts, stage(
            texts.select(
                *ROW_KEYS, _summarize_shingle_sets(self.shingle_words).alias("set")
            ).select(*ROW_KEYS, "set.*")
        )

    def _neighbours(
        self, texts: DataFrame, summaries: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Return ``neighbourhood``, ``doc_id`` and ``weight`` for the canonical documents.

        Any two linked documents share a neighbourhood.
        """
        canonical = join_on(
            texts,
            members.filter("NOT (doc_id <=> first_copy)").select(*ROW_KEYS),
            ROW_KEYS,
            "anti",
        )
        canonical = canonical.filter("doc_id IS NOT NULL").select("doc_id", "text")
        weight = F.greatest(
            F.max("n_shingles"), F.lit(self.block_shingles // self.block_docs)
        )
        weights = members.groupBy("doc_id").agg(weight.alias("weight"))
        scheme = PartEnum(self._exact_threshold)
        signatures = _signatures(
            canonical, self.shingle_words, scheme, _common_slots(summaries)
        )
        return stage(
            _assign_neighbourhoods(_bucket_representatives(signatures)).join(
                weights, "doc_id"
            )
        )

    def _verify(self, neighbours: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify candidate pairs within each neighbourhood and return the resulting connected components."""
        pivots = F.array(
            *(
                F.min_by("doc_id", F.xxhash64("doc_id", F.lit(seed)))
                for seed in range(N_PIVOTS)
            )
        )
        n_blocks = F.ceil(F.sum("weight") / self.block_shingles)
        sizes = neighbours.groupBy("neighbourhood").agg(
            n_blocks.alias("n_blocks"), pivots.alias("pivots")
        )
        oversized = stage(sizes.filter("n_blocks > 1"))
        hashed_block = F.array(
            F.pmod(F.xxhash64("doc_id"), F.coalesce("n_blocks", F.lit(1)))
        )
        pivot_blocks = F.when(
            F.array_contains("pivots", F.col("doc_id")),
            F.sequence(F.lit(0), F.col("n_blocks") - 1),
        )
        diagonal_tiles = (
            join_on(neighbours, oversized, ["neighbourhood"], "left")
            .select(
                "neighbourhood",
                "doc_id",
                F.explode(pivot_blocks.otherwise(hashed_block)).alias("low_block"),
            )
            .selectExpr(
                "neighbourhood AS bucket",
                "doc_id",
                "low_block",
                "low_block AS high_block",
            )
        )
        if oversized.isEmpty():
            return connected_components(self._links_within(diagonal_tiles, texts))
        if not fits_broadcast(neighbours):
            # Filter to the candidates once; otherwise both passes would shuffle the whole corpus to fetch their texts.
            texts = stage(
                join_on(texts, neighbours.select("doc_id"), ["doc_id"], "semi")
            )
        components = connected_components(self._links_within(diagonal_tiles, texts))
        oversized_members = join_on(
            neighbours, oversized.select("neighbourhood"), ["neighbourhood"], "semi"
        )
        remaining_tiles = self._tiles_of_outsiders(
            stage(with_component_id(oversized_members, components, "doc_id"))
        )
        return connected_components(
            self._links_within(remaining_tiles, texts).union(components)
        )

    def _tiles_of_outsiders(self, neighbours: DataFrame) -> DataFrame:
        """Build tiles that pair each member outside its neighbourhood's largest component with all other members."""
        members = neighbours.selectExpr(
            "neighbourhood AS bucket", "doc_id", "weight", "component_id AS core"
        )
        with_plans = join_on(
            members,
            stage(plan_blocks(members, self.block_shingles)),
            ["bucket"],
            "inner",
        )
        return into_tiles(with_plans, "doc_id").select("doc_id", *TILE_KEYS)

    def _links_within(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return (node, root) edges that span each tile's verified components, without emitting all pairs."""
        shingle_words = self.shingle_words
        threshold = self._exact_threshold

        def find_spanning_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            doc_ids = tile["doc_id"].to_numpy()
            sets = shingle_sets(tile["text"].combine_chunks(), shingle_words)
            roots = doc_ids[local_roots(len(sets), *similar_pairs(sets, threshold))]
            return pa.table(
                {"node": doc_ids[roots != doc_ids], "root": roots[roots != doc_ids]}
            )

        tiled_texts = join_on(texts, stage(tiles), ["doc_id"], "inner")
        return tiled_texts.groupBy(*TILE_KEYS).applyInArrow(
            find_spanning_edges, "node bigint, root bigint"
        )


def similar_pairs(
    sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of non-empty sets that meet the Jaccard threshold, compared as exact integers."""
    sizes = np.array([len(elements) for elements in sets])
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    _, element_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    n_shared = np.bincount(set_ids[is_shared], minlength=len(sets))
    is_candidate = (n_shared * threshold.denominator >= sizes * threshold.numerator) & (
        sizes > 0
    )
    mask = is_shared & is_candidate[set_ids]
    candidates, row = np.unique(set_ids[mask], return_inverse=True)
    elements, column = np.unique(element_ids[mask], return_inverse=True)

    overlap = np.zeros((len(candidates), len(candidates)), np.int64)
    chunk_size = max(CELLS_PER_PRODUCT // max(len(candidates), 1), 1)
    for start in range(0, len(elements), chunk_size):
        in_chunk = (column >= start) & (column < start + chunk_size)
        incidence = np.zeros(
            (len(candidates), min(chunk_size, len(elements) - start)), np.float32
        )
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    union = sizes[candidates, None] + sizes[candidates] - overlap
    left, right = np.nonzero(
        np.triu(overlap * threshold.denominator >= union * threshold.numerator, 1)
    )
    return candidates[left], candidates[right]


def _summarize_shingle_sets(shingle_words: int) -> Column:
    """Return each shingle set's size and digest. The first row of a batch also lists the batch's frequent shingles."""

    def summarize(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        digests = [xxhash.xxh3_128_digest(elements) for elements in sets]
        distinct_sets = list(dict(zip(digests, sets, strict=True)).values())
        shingles, n_texts = np.unique(np.concatenate(distinct_sets), return_counts=True)
        is_frequent = n_texts >= MIN_DOC_FREQUENCY
        slot_counts = struct_array(
            slot=(shingles[is_frequent] % COMMON_SLOTS).astype(np.int32),
            n_texts=n_texts[is_frequent],
        )
        return struct_array(
            n_shingles=np.array([len(elements) for elements in sets]),
            digest=pa.array(digests),
            repeats=pa.ListArray.from_arrays(
                [0] + [len(slot_counts)] * len(sets), slot_counts
            ),
        )

    schema = "n_shingles bigint, digest binary, repeats array<struct<slot: int, n_texts: bigint>>"
    return map_texts("text", lambda: summarize, schema)


def _signatures(
    docs: DataFrame, shingle_words: int, scheme: PartEnum, common_slots: np.ndarray
) -> DataFrame:
    """Return ``signature``, ``doc_id`` and ``salt`` for each document's PartEnum signatures.

    Boilerplate-only signatures may be hot keys, so they are salted with the document id.
    """
    broadcast_slots = docs.sparkSession.sparkContext.broadcast(common_slots)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_common = np.zeros(COMMON_SLOTS, bool)
        is_common[broadcast_slots.value] = True
        for batch in slice_batches(batches):
            sets = zip(
                batch["doc_id"].to_pylist(),
                shingle_sets(batch["text"], shingle_words),
                strict=True,
            )
            rows = [
                (doc_id, *scheme.sign(shingles, ~is_common[shingles % COMMON_SLOTS]))
                for doc_id, shingles in sets
                if len(shingles)
            ]
            if rows:
                doc_ids, signatures, may_be_hot = zip(*rows, strict=True)
                doc_ids = np.repeat(
                    doc_ids, [len(doc_signatures) for doc_signatures in signatures]
                )
                salts = pa.array(doc_ids, mask=~np.concatenate(may_be_hot))
                yield pa.record_batch(
                    {
                        "signature": np.concatenate(signatures),
                        "doc_id": doc_ids,
                        "salt": salts,
                    }
                )

    return docs.mapInArrow(
        compute_signatures, "signature bigint, doc_id bigint, salt bigint"
    )


def _with_canonical_id(summaries: DataFrame) -> DataFrame:
    """Add ``first_copy``: the smallest id with the same shingle set, or null if the row is not linkable."""
    is_linkable = F.expr(IS_LINKABLE)
    digest_counts = (
        summaries.filter(is_linkable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    rows = join_on(
        summaries.drop("repeats"),
        stage(digest_counts.filter("n > 1").drop("n")),
        ["digest"],
        "left",
    )
    return rows.select(
        *ROW_KEYS,
        "n_shingles",
        F.when(is_linkable, F.coalesce("first", "doc_id")).alias("first_copy"),
    )


def _common_slots(summaries: DataFrame) -> np.ndarray:
    """Return the most frequent shingles' hash slots, in whole log2 frequency bands up to ``MAX_COMMON_SHINGLES``."""
    slot_counts = (
        summaries.select(F.inline("repeats"))
        .groupBy("slot")
        .agg(F.sum("n_texts").alias("n_texts"))
    )
    by_magnitude = stage(
        slot_counts.select("slot", F.floor(F.log2("n_texts")).alias("magnitude"))
    )
    min_magnitude, n_slots = 64, 0
    for magnitude, count in sorted(
        by_magnitude.groupBy("magnitude").count().collect(), reverse=True
    ):
        if (n_slots := n_slots + count) <= MAX_COMMON_SHINGLES:
            min_magnitude = magnitude
    return (
        by_magnitude.filter(F.col("magnitude") >= min_magnitude)
        .select("slot")
        .toArrow()["slot"]
        .to_numpy()
    )


def _bucket_representatives(signatures: DataFrame) -> DataFrame:
    """Return distinct pairs of ``doc_id`` and ``leader`` (the smallest id in one of its buckets), minus self-pairs."""
    with_representative = signatures.withColumn(
        "leader", F.min("doc_id").over(Window.partitionBy("signature", "salt"))
    )
    candidates = stage(
        with_representative.filter("salt IS NOT NULL OR leader < doc_id")
    )
    salted = candidates.filter("salt IS NOT NULL").select("signature", "doc_id")
    representatives = stage(
        salted.groupBy("signature").agg(F.min("doc_id").alias("leader"))
    )
    pairs = candidates.unionByName(
        join_on(salted, representatives, ["signature"], "left"),
        allowMissingColumns=True,
    )
    return stage(pairs.filter("leader < doc_id").select("doc_id", "leader").distinct())


def _assign_neighbourhoods(representatives: DataFrame) -> DataFrame:
    """Assign each bucket to one neighbourhood: its representative's smallest representative, or its own if none."""
    min_representatives = stage(
        representatives.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "home")
    )
    assignments = join_on(representatives, min_representatives, ["leader"], "left")
    members = F.explode(F.array("doc_id", "leader")).alias("doc_id")
    return assignments.select(
        F.coalesce("home", "leader").alias("neighbourhood"), members
    ).distinct()
