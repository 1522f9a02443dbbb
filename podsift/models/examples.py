"""Model-ready datasets and their partitioning into shards for training."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podsift.functions.sql import aggregate, select_columns, quote
from podsift.layout import IS_TEST, IS_TRAIN, IS_VAL, SPLIT, DataError
from podsift.models.shards import Shard, count_shards
from podsift.operators.labels import class_names
from podsift.operators.matrices import add_up, reduce_partitions
from podsift.operators.preparation import PreparedData
from podsift.runtime.scratch import stage


@dataclass(frozen=True)
class TrainingSet:
    """Labelled train and validation ``rows``, also cached as serialized ``blocks`` with one partition per shard."""

    rows: DataFrame
    blocks: DataFrame
    n_shards: int
    n_train: int
    n_inputs: int
    n_classes: int

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def train(self) -> DataFrame:
        """The training rows, with ``row_key``, ``label_code`` and ``features`` columns."""
        return self.rows.filter("is_train")

    def checksum(self) -> int:
        """Return an order-independent checksum of the rows for change detection."""
        return self.rows.selectExpr(
            "bit_xor(xxhash64(row_key, is_train, label_code, features))"
        ).first()[0]

    def over_shards(
        self,
        map_fn: Callable[[Shard], tuple],
        reduce_fn: Callable[[Any, Any], tuple] = add_up,
    ) -> tuple:
        """Apply ``map_fn`` to each shard on the executors and combine the results with ``reduce_fn``, in one pass."""

        def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            return (tuple(map_fn(shard)) for shard in _unpack_shard(batches))

        return reduce_partitions(self.blocks, map_partition, reduce_fn, self.n_shards)

    def map_shards(
        self, map_fn: Callable[[Shard], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``map_fn`` to each shard and return the resulting batches as a DataFrame."""
        return self.blocks.mapInArrow(
            lambda batches: map(map_fn, _unpack_shard(batches)), schema
        )


@dataclass(frozen=True)
class Examples:
    """A staged dataset of row ID, split, ``label_code`` and ``features``. Split sizes count only labelled rows."""

    rows: DataFrame
    row_id: str
    classes: list[str]
    n_inputs: int
    n_train: int
    n_val: int
    n_test: int

    @classmethod
    def of(
        cls, df: DataFrame, row_id: str, classes: Sequence[str], n_inputs: int
    ) -> "Examples":
        """Stage the required columns. ``classes`` maps label codes to names; ``n_inputs`` is the feature count."""
        df = stage(select_columns(df, row_id, SPLIT, "label_code", "features"))
        split_filters = {"n_train": IS_TRAIN, "n_val": IS_VAL, "n_test": IS_TEST}
        aggs = {
            name: f"count(label_code) FILTER (WHERE {condition})"
            for name, condition in split_filters.items()
        }
        return cls(
            df, row_id, list(classes), n_inputs, *aggregate(df, [], aggs).first()
        )

    @classmethod
    def from_prepared(cls, prepared: PreparedData) -> "Examples":
        """Stage the model-ready rows of a prepared dataset."""
        classes = class_names(prepared.codes, prepared.layout.label)
        return cls.of(
            prepared.rows(),
            prepared.layout.row_id,
            classes,
            len(prepared.space.outputs),
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the underlying DataFrame."""
        return self.rows.sparkSession

    def labelled(self, *splits: str) -> DataFrame:
        """Return the labelled rows of the given splits, with ``label_code`` copied to ``true_code``."""
        labelled_df = self.rows.filter(self.rows[SPLIT].isin(*splits)).filter(
            "label_code IS NOT NULL"
        )
        return labelled_df.selectExpr("*", "label_code AS true_code")

    @contextmanager
    def training_set(self) -> Iterator[TrainingSet]:
        """Shard, serialize and cache the train and validation rows, and unpersist them on exit."""
        if not self.n_train:
            raise DataError("there are no labelled train rows")
        n_shards = count_shards(self.n_train, self.n_val)
        keyed_df = self.labelled("train", "val").selectExpr(
            *training_columns(self.row_id)
        )
        partitioned_df = keyed_df.repartitionById(
            n_shards, F.expr(f"int(pmod(row_key, {n_shards}))")
        )
        blocks_df = (
            partitioned_df.sortWithinPartitions("row_key")
            .mapInArrow(_pack_batches, "block binary")
            .persist()
        )
        try:
            blocks_df.count()
            yield TrainingSet(
                keyed_df,
                blocks_df,
                n_shards,
                self.n_train,
                self.n_inputs,
                len(self.classes),
            )
        finally:
            blocks_df.unpersist()


def training_columns(row_id: str) -> list[str]:
    """Return the SQL expressions that project labelled examples to the shard schema."""
    return [
        f"xxhash64({quote(row_id)}) AS row_key",
        f"{IS_TRAIN} AS is_train",
        "label_code",
        "features",
    ]


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch({"block": [Shard.of(batch).pack()]}) for batch in batches)


def _unpack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Deserialize a partition's blocks into one shard. Yield nothing if the partition is empty."""
    blocks = (block.as_buffer() for batch in batches for block in batch["block"])
    if (first_block := next(blocks, None)) is not None:
        yield Shard.unpack(chain([first_block], blocks))
