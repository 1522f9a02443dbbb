"""Test shard packing and unpacking with synthetic data."""

import numpy as np
import pytest

from podsift.models.shards import Shard
from tests.comparison import measure_peak_bytes


@pytest.mark.parametrize("n_val", [0, 7])
def test_unpack_restores_shard_and_allocates_only_one_copy(n_val):
    keys = np.arange(50_000)
    features = np.random.default_rng(0).random((50_000, 10))
    labels = (keys % 7).astype(np.int32)
    shard = Shard(keys, features, labels, features[:n_val], labels[:n_val])
    blocks = [
        Shard(*arrays).pack()
        for arrays in zip(*(np.array_split(array, 50) for array in shard))
    ]
    for actual, expected in zip(Shard.unpack(blocks), shard):
        np.testing.assert_array_equal(actual, expected, strict=True)
    assert measure_peak_bytes(lambda: Shard.unpack(blocks)) < 1.3 * sum(
        array.nbytes for array in shard
    )
