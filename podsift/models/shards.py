"""Task-local training data, stored as NumPy arrays in shards of bounded size."""

import math
import pickle
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from podsift.operators.matrices import add_up, as_matrix

ROWS_FOR_ONE_SHARD = 1_000
MAX_SHARD_ROWS = 500_000


class Shard(NamedTuple):
    """One task's training and validation rows, each sorted by row key. Keys are stored for training rows only."""

    row_keys: np.ndarray
    inputs: np.ndarray
    codes: np.ndarray
    val_inputs: np.ndarray
    val_codes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Shard":
        """Build a shard from a batch with ``row_key``, ``is_train``, ``label_code`` and ``features`` columns."""
        keys = batch["row_key"].to_numpy()
        inputs = as_matrix(batch["features"])
        labels = batch["label_code"].to_numpy()
        is_train = batch["is_train"].to_numpy(zero_copy_only=False)
        return cls(
            keys[is_train],
            inputs[is_train],
            labels[is_train],
            inputs[~is_train],
            labels[~is_train],
        )

    @classmethod
    def unpack(cls, blocks: Iterable[bytes]) -> "Shard":
        """Deserialize and concatenate blocks from :meth:`pack`, one at a time to avoid a second copy in memory."""
        buffers = [bytearray() for _ in cls._fields]
        for arrays in map(pickle.loads, blocks):
            for buffer, array in zip(buffers, arrays):
                buffer += array.tobytes()
        return cls(
            *(
                np.frombuffer(buffer, a.dtype).reshape(-1, *a.shape[1:])
                for buffer, a in zip(buffers, arrays)
            )
        )

    def pack(self) -> bytes:
        """Serialize the arrays to one binary value, avoiding per-row overhead between Spark and Python."""
        return pickle.dumps(tuple(self))

    @property
    def key(self) -> int:
        """An identifier for the shard, used to seed its random number generator."""
        return abs(int(self.row_keys.max(initial=0)))


class ShardedDataset(Protocol):
    """A local or distributed training dataset that supports map-reduce passes over its shards."""

    n_inputs: int
    n_classes: int

    def over_shards(
        self,
        map_fn: Callable[[Shard], tuple],
        reduce_fn: Callable[[Any, Any], tuple] = add_up,
    ) -> tuple:
        """Apply ``map_fn`` to each shard and combine the results with ``reduce_fn`` (default: sum), in one pass."""


def count_shards(n_train: int, n_val: int) -> int:
    """Return the shard count, which doubles as the training rows quadruple, until shards reach ``MAX_SHARD_ROWS``.

    Sharding depends only on the data, not on the cluster or the caller, so a seed reproduces the same model anywhere.
    """
    base_count = 2 ** max(1, int(math.log(n_train / ROWS_FOR_ONE_SHARD, 4)))
    return max(base_count, math.ceil((n_train + n_val) / MAX_SHARD_ROWS))


@dataclass(frozen=True)
class HeldShards:
    """A small in-memory training set for a single task, sharded the same way as a distributed one."""

    shards: Sequence[Shard]
    n_inputs: int
    n_classes: int

    @classmethod
    def of(cls, batch: pa.RecordBatch, n_classes: int) -> "HeldShards":
        """Shard a batch with the columns required by :meth:`Shard.of`. The batch does not need to be sorted."""
        batch, n_train = batch.sort_by("row_key"), batch["is_train"].true_count
        shard_ids = batch["row_key"].to_numpy() % count_shards(
            n_train, len(batch) - n_train
        )
        shards = [
            Shard.of(batch.filter(shard_ids == shard_id))
            for shard_id in np.unique(shard_ids)
        ]
        return cls(shards, shards[0].inputs.shape[1], n_classes)

    def over_shards(
        self,
        map_fn: Callable[[Shard], tuple],
        reduce_fn: Callable[[Any, Any], tuple] = add_up,
    ) -> tuple:
        """Apply ``map_fn`` to each shard and combine the results with ``reduce_fn``, in one pass."""
        return reduce(reduce_fn, (tuple(map_fn(shard)) for shard in self.shards))
