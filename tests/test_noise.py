"""Tests that noise follows the specified distribution and depends only on the seed and row."""

import math

import numpy as np
import pytest
from podsift.plans import noise
from tests.comparison import to_indexed_pandas


def assert_count_near(count, expected):
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 3


def positive_rows(spark):
    return spark.range(300).selectExpr(
        "id", "'test' AS split_name", "array(2D, 3D, double(id + 4)) AS features"
    )


def test_gaussian_noise_is_normal_and_independent(spark, data_dir):
    cells = to_indexed_pandas(
        noise.gaussian_noise(spark, data_dir), "sample_id", "component"
    )
    noise_values = (cells.noisy_value - cells.clean_value).unstack().to_numpy()
    tolerance_scale = 1 / math.sqrt(noise_values.size)
    assert noise_values.shape[1] == 10
    assert abs(noise_values.mean()) < 0.5 * tolerance_scale
    assert abs(noise_values.std() - 0.1) < 0.4 * tolerance_scale
    assert abs((np.abs(noise_values) < 0.1).mean() - 0.6827) < 2.5 * tolerance_scale
    assert np.abs(np.corrcoef(noise_values.T) - np.eye(10)).max() < 5 / math.sqrt(
        len(noise_values)
    )


def test_salt_and_pepper_rates_match_sampling_with_replacement(spark, data_dir):
    for _, cells in to_indexed_pandas(noise.salt_pepper_noise(spark, data_dir)).groupby(
        "split_name"
    ):
        probability = 1 - (1 - 1 / len(cells)) ** math.ceil(0.05 * len(cells) / 2)
        assert_count_near((cells.hit == "pepper").sum(), len(cells) * probability)
        assert_count_near(
            (cells.hit == "salt").sum(), len(cells) * probability * (1 - probability)
        )
        extremes = cells.hit.map(
            {"salt": cells.clean_value.max(), "pepper": cells.clean_value.min()}
        )
        assert cells.noisy_value.equals(extremes.fillna(cells.clean_value))


def test_dropout_zeroes_cells_independently_and_preserves_other_values(spark, data_dir):
    cells = to_indexed_pandas(noise.dropout_noise(spark, data_dir))
    assert cells.noisy_value.equals(cells.clean_value.where(~cells.is_dropped, 0))
    assert_count_near(cells.is_dropped.sum(), 0.1 * len(cells))
    has_dropout = cells.groupby("sample_id").is_dropped.any()
    assert_count_near((~has_dropout).sum(), 0.9**10 * len(has_dropout))
