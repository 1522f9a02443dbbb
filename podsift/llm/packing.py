"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from podsift.layout import DataError
from podsift.llm.batches import slice_batches, lengths_to_offsets
from podsift.llm.tokens import broadcast_encoder
from podsift.runtime.scratch import stage

ID_BYTES = 4
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class BestFitPacker:
    """Best-fit bin packer that assigns each piece to a sequence with room in all three capacities.

    Residuals and demands are normalized by capacity. The ``norm`` rule minimizes the weighted squared residual after
    placement, and ``dot`` minimizes the weighted dot product of demand and residual. ``attention`` defaults to the cost
    of one full-length piece. If it is set lower, a piece that exceeds it on its own gets a separate sequence.
    """

    tokens: int = 4_096
    documents: int = 512
    attention: int | None = None
    rule: Literal["norm", "dot"] = "dot"
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if self.rule not in ("norm", "dot") or self.capacity.min() < 1:
            raise ValueError(
                "capacities must be positive, and the rule 'norm' or 'dot'"
            )

    @property
    def capacity(self) -> np.ndarray:
        """The capacity vector: tokens, documents and attention cost."""
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place pieces in the given order and return each piece's zero-based sequence index and token offset."""
        demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
        scale = np.array(self.weights) / self.capacity.astype(float) ** 2
        residuals = np.repeat(self.capacity[:, None], len(lengths), axis=1)
        sequences = np.empty_like(lengths)
        offsets = np.empty_like(lengths)
        n_open = 0
        for index, demand in enumerate(demands[:, :, None]):
            feasible = np.flatnonzero((residuals[:, :n_open] >= demand).all(axis=0))
            if len(feasible):
                free = residuals[:, feasible].astype(float)
                best = feasible[
                    (
                        scale
                        @ (
                            (free - demand) ** 2
                            if self.rule == "norm"
                            else free * demand
                        )
                    ).argmin()
                ]
            else:
                best, n_open = n_open, n_open + 1
            sequences[index], offsets[index] = best, self.tokens - residuals[0, best]
            residuals[:, best] -= demand[:, 0]
        return sequences, offsets


def cut_pieces(
    docs: DataFrame, max_tokens: int, end_id: int, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split only documents longer than ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (packed
    little-endian uint32). A null or empty text produces only ``end_id``. Each row of ``docs`` is treated as a separate
    document, even if its id is null or duplicated.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def split_documents(
        doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        tokens = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // max_tokens)
        doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        piece_index = (
            np.arange(len(doc_index)) - lengths_to_offsets(n_pieces)[doc_index]
        )
        length = np.minimum(
            doc_lengths[doc_index] - piece_index * max_tokens, max_tokens
        )
        buffers = [
            None,
            pa.py_buffer((lengths_to_offsets(length) * ID_BYTES).astype(np.int32)),
            pa.py_buffer(tokens),
        ]
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_index * max_tokens,
                "length": length,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
            }
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield split_documents(
                batch["doc_id"], *encoder.value.encode(batch["text"].fill_null(""))
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_batches, PIECES_SCHEMA
    )


def pack(
    pieces: DataFrame,
    packer: BestFitPacker = BestFitPacker(),
    pieces_per_shard: int = 4_096,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from 0. Other columns are preserved.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard``, so each shard has the corpus's length
    distribution and wastes little more than its last sequence. Pieces are placed longest first, with ties broken by
    ``doc_id`` and ``piece``, so task retries are deterministic. Raises ``DataError`` for a null or out-of-range length.
    """
    staged = stage(pieces.drop("sequence_id", "offset"))
    has_valid_length = F.col("length").between(1, packer.tokens)
    n_pieces, n_valid = staged.agg(F.count("*"), F.count_if(has_valid_length)).first()
    if n_valid < n_pieces:
        raise DataError(
            f"{n_pieces - n_valid} pieces do not have from 1 to {packer.tokens} tokens"
        )
    n_shards = max(math.ceil(n_pieces / pieces_per_shard), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        table = pa.Table.from_struct_array(shard["row"])
        table = table.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequences, offsets = packer.place(table["length"].to_numpy().astype(np.int64))
        sequence_ids = sequences * n_shards + shard["shard"][0].as_py()
        return table.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    # Null ids would all hash to the same value, so fall back to the staged file name and row index.
    doc_key = F.coalesce(
        "doc_id", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    sharded = staged.select(
        F.pmod(F.xxhash64(doc_key, "piece"), F.lit(n_shards)).alias("shard"),
        F.struct("*").alias("row"),
    )
    output_schema = (
        StructType(staged.schema.fields[:])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, output_schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``lengths``, in offset order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
