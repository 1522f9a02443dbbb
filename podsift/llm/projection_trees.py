"""A forest of random-projection spill trees (Dasgupta and Freund, 2008; Liu et al., 2004), built on Spark.

A node splits its unit vectors along a random direction, and vectors near the threshold go to both children. Each pass
builds several levels under every open node: a task chooses split thresholds from a bounded sample, then all the node's
rows are routed through them. Directions are seeded by node id, so only thresholds are stored. Nodes with the same rows,
such as the roots of a group, form one cell: they share a sample, and each row is read once for all of them.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podsift.layout import DEFAULT_SEED
from podsift.llm.batches import group_indices_by_key
from podsift.operators.joins import join_on
from podsift.runtime.scratch import stage

LEVELS_PER_PASS = 6
N_SPLITS = 2**LEVELS_PER_PASS - 1
CANDIDATE_SPLITS = 64
# Split a node only if at most this fraction of its pairs remains. No split of a tight cluster meets this limit.
MAX_PAIRS_LEFT = 0.9


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension and return them as rows of a float64 matrix."""
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class ProjectionForest:
    """Parameters and split logic for a forest of random-projection spill trees.

    ``spill`` is the half-width of the overlap, in standard deviations of a random unit vector's projection.

    For uniformly distributed vectors, about 1 in 18 splits separates a pair with cosine similarity 0.93. With ten
    trees, recall for such pairs is 99.9% at depth 10 (250,000 vectors per group) and 97% at depth 20 (100 million).
    Recall is higher for more similar pairs.
    """

    n_trees: int = 10
    leaf_rows: int = 512
    spill: float = 0.1
    sample_rows: int = 4_096
    seed: int = DEFAULT_SEED

    @property
    def block_rows(self) -> int:
        """The leaf size limit, allowing for variance from sampled splits. A larger leaf could not be split."""
        return 2 * self.leaf_rows

    def project(self, node: int, unit_vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors onto the direction of each subtree slot. Slot p has children 2p + 1 and 2p + 2."""
        return unit_vectors @ np.random.default_rng(node % 2**64).standard_normal(
            (unit_vectors.shape[1], N_SPLITS)
        )

    def walk(
        self, projections: np.ndarray, splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and their final subtree slots. Spilled rows reach several slots; NaN means no split."""
        rows = np.arange(len(projections))
        slots = np.zeros(len(projections), np.int64)
        for _ in range(LEVELS_PER_PASS):
            values = projections[rows, slots]
            split = splits[slots]
            is_leaf = np.isnan(split)
            left = values <= split + self.spill
            right = values >= split - self.spill
            rows = np.concatenate([rows[is_leaf], rows[left], rows[right]])
            slots = np.concatenate(
                [slots[is_leaf], 2 * slots[left] + 1, 2 * slots[right] + 2]
            )
        return rows, slots

    def _children(
        self, slot: int, rows: np.ndarray, values: np.ndarray, split: float
    ) -> list[tuple[int, np.ndarray]]:
        sides = rows[values <= split + self.spill], rows[values >= split - self.spill]
        return [
            (2 * slot + 1 + side, child_rows)
            for side, child_rows in enumerate(sides)
            if len(child_rows)
        ]

    def choose_cuts(self, projections: np.ndarray, n_rows: int) -> list[float]:
        """Choose the split that minimizes remaining pairs at each slot: near the median, but outside tight clusters."""
        splits = [math.nan] * N_SPLITS
        stack = [(0, np.arange(len(projections)))]
        while stack:
            slot, rows = stack.pop()
            if slot >= N_SPLITS or len(rows) * n_rows <= self.leaf_rows * len(
                projections
            ):
                continue
            values = np.sort(projections[rows, slot])
            candidates = np.linspace(values[0], values[-1], CANDIDATE_SPLITS)
            n_left = np.searchsorted(values, candidates + self.spill, "right")
            n_right = len(rows) - np.searchsorted(
                values, candidates - self.spill, "left"
            )
            pair_fractions = (n_left**2 + n_right**2) / len(rows) ** 2
            if pair_fractions.min() <= MAX_PAIRS_LEFT:
                splits[slot] = float(candidates[pair_fractions.argmin()])
                stack += self._children(
                    slot, rows, projections[rows, slot], splits[slot]
                )
        return splits


def assign_leaves(
    points: DataFrame,
    forest: ProjectionForest,
    trees: Iterable[int],
    guides: str = "true",
) -> DataFrame:
    """Assign each point to leaves in every tree listed in ``trees``, returning ``point`` and ``leaf``.

    Expects staged rows with a unique ``point``, an ``embedding`` and a ``group``. Leaves never span groups. Only rows
    matching the SQL predicate ``guides`` are used to choose splits.
    """
    roots = F.array(
        *(F.xxhash64("group", F.lit(forest.seed), F.lit(tree)) for tree in trees)
    )
    point_cols = "point", "embedding", F.expr(guides).alias("is_guide")
    rows = points.select(
        *point_cols, F.col("group").alias("cell"), roots.alias("nodes")
    )
    passes = []
    while True:
        rows = join_on(
            rows, _choose_splits(rows.filter("is_guide"), forest), ["cell"], "left"
        )
        # Sort by cell below the roots: there are many cells, and each batch regenerates the directions of its cells.
        passes.append(
            stage(_route(rows.sortWithinPartitions("cell") if passes else rows, forest))
        )
        frontier = (
            passes[-1]
            .filter("is_open")
            .selectExpr("point", "node AS cell", "array(node) AS nodes")
        )
        if frontier.isEmpty():
            return (
                reduce(DataFrame.unionByName, passes)
                .filter("NOT is_open")
                .selectExpr("point", "node AS leaf")
            )
        rows = points.select(*point_cols).join(frontier, "point")


def _choose_splits(guides: DataFrame, forest: ProjectionForest) -> DataFrame:
    """Compute and stage ``cuts`` for each ``cell`` larger than a leaf: its ``nodes``' thresholds as packed doubles."""

    def choose_cell_splits(sample: pa.Table) -> pa.Table:
        vectors = normalize_vectors(sample["embedding"].combine_chunks())
        n_rows = sample["n_rows"][0].as_py()
        splits = [
            forest.choose_cuts(forest.project(node, vectors), n_rows)
            for node in sample["nodes"][0].as_py()
        ]
        return pa.table(
            {"cell": sample["cell"][:1], "cuts": [np.array(splits).tobytes()]}
        )

    large_cells = (
        guides.groupBy("cell")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > forest.leaf_rows)
    )
    is_sampled = F.pmod(F.xxhash64("embedding", "cell"), "n_rows") < forest.sample_rows
    samples = (
        join_on(guides, stage(large_cells), ["cell"], "inner")
        .filter(is_sampled)
        .groupBy("cell")
    )
    return stage(samples.applyInArrow(choose_cell_splits, "cell bigint, cuts binary"))


def _route(rows: DataFrame, forest: ProjectionForest) -> DataFrame:
    """Route each row through the subtrees of its nodes. Rows that reach the pass's last level are marked open."""

    def route_cell(
        cell: pa.RecordBatch, packed_splits: bytes | None
    ) -> Iterator[np.ndarray]:
        points = cell["point"].to_numpy()
        nodes = cell["nodes"][0].as_py()
        vectors = normalize_vectors(cell["embedding"])
        all_splits = (
            np.frombuffer(packed_splits)
            if packed_splits
            else np.full(len(nodes) * N_SPLITS, math.nan)
        )
        for node, splits in zip(nodes, all_splits.reshape(-1, N_SPLITS), strict=True):
            row_indices, slots = forest.walk(forest.project(node, vectors), splits)
            yield np.stack([points[row_indices], np.full_like(slots, node), slots])

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.drop_columns("cuts")
            assignments = []
            for row_indices in group_indices_by_key(batch["cell"].to_numpy()):
                assignments += route_cell(
                    vectors.take(row_indices), batch["cuts"][row_indices[0]].as_py()
                )
            yield pa.record_batch(
                list(np.hstack(assignments)), names=["point", "node", "place"]
            )

    routed = rows.mapInArrow(route_batches, "point bigint, node bigint, place bigint")
    return routed.selectExpr(
        "point", "xxhash64(node, place) AS node", f"place >= {N_SPLITS} AS is_open"
    )
