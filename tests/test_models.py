"""Tests for the classifiers on small synthetic problems with known solutions."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from podsift.functions.draws import uniform
from podsift.layout import DataError
from podsift.models.base import fit
from podsift.models.examples import Examples
from podsift.models.network import Network
from podsift.plans.inputs import saved_network
from podsift.runtime.scratch import stage
from podsift.runtime.session import create_small_df
from podsift.sources.tables import read_table
from tests.comparison import to_indexed_pandas


def make_examples(
    spark, features, labels, splits=("train", "train", "train", "val", "test")
) -> Examples:
    rows = [
        (n, splits[n % len(splits)], int(label), list(row))
        for n, (row, label) in enumerate(zip(features, labels))
    ]
    df = create_small_df(
        spark, rows, "id int, split_name string, label_code int, features array<double>"
    )
    return Examples.of(
        df, "id", [str(label) for label in range(max(labels) + 1)], len(features[0])
    )


def collect_split_arrays(
    examples: Examples, split: str = "train"
) -> tuple[np.ndarray, np.ndarray]:
    pdf = to_indexed_pandas(examples.labelled(split))
    return np.stack(pdf.features), pdf.label_code.to_numpy()


@pytest.fixture(scope="module")
def rings(spark):
    """Return a dataset of three concentric rings, which are not linearly separable."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 1_500)
    angles = rng.uniform(0, 2 * np.pi, 1_500)
    radii = 1 + labels + rng.normal(0, 0.12, 1_500)
    return make_examples(
        spark, np.column_stack([radii * np.cos(angles), radii * np.sin(angles)]), labels
    )


@pytest.fixture(scope="module")
def noise(spark):
    """Return a dataset of 135,000 training rows with uninformative features, so unbounded trees grow very deep."""
    features_sql = ", ".join(uniform(seed, "id") for seed in range(9))
    split_sql = "IF(id < 135000, 'train', 'val') AS split_name"
    df = spark.range(136_000).selectExpr(
        "id",
        split_sql,
        "int(id % 2) AS label_code",
        f"array({features_sql}) AS features",
    )
    return Examples.of(df, "id", ["even", "odd"], 9)


def weighted_gini_impurity(labels: np.ndarray) -> float:
    return len(labels) - (np.bincount(labels) ** 2).sum() / max(len(labels), 1)


def test_every_batch_in_a_step_updates_running_statistics():
    rng = np.random.default_rng(5)
    inputs = rng.normal(size=(3, 8, 2))
    labels = rng.integers(0, 2, (3, 8))
    vectorized_model, sequential_model, gradient = (
        Network.random((2, 4, 2), 0) for _ in range(3)
    )
    vectorized_model.backpropagate(inputs, labels, 0.0, rng, gradient)
    for batch in range(3):
        sequential_model.backpropagate(
            inputs[[batch]], labels[[batch]], 0.0, rng, gradient
        )
    np.testing.assert_allclose(vectorized_model.numbers, sequential_model.numbers)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(2)
    model = Network.random((3, 5, 4, 4, 2), 0)
    inputs = rng.normal(size=(2, 9, 3))
    labels = rng.integers(0, 2, (2, 9))

    def loss_and_gradient(params):
        network = Network(model.widths, params.copy())
        gradient = Network(model.widths, np.zeros_like(params))
        return (
            network.backpropagate(
                inputs, labels, 0.3, np.random.default_rng(3), gradient
            )
            / 18,
            gradient.numbers,
        )

    steps = 1e-6 * np.eye(len(model.numbers))
    numerical_gradient = [
        (
            loss_and_gradient(model.numbers + h)[0]
            - loss_and_gradient(model.numbers - h)[0]
        )
        / 2e-6
        for h in steps
    ]
    np.testing.assert_allclose(
        loss_and_gradient(model.numbers)[1], numerical_gradient, atol=1e-6
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda tensors_df: tensors_df.where("tensor_name != 'norm2.var'"),
        lambda tensors_df: tensors_df.selectExpr(
            "tensor_name",
            "dims",
            "IF(tensor_name = 'norm2.var', slice(numbers, 1, 5), numbers) AS numbers",
        ),
    ],
)
def test_loading_corrupt_saved_network_raises(spark, small_dir, tmp_path, damage):
    damage(read_table(spark, small_dir, "saved_network")).write.parquet(
        str(tmp_path / "saved_network.parquet")
    )
    with pytest.raises(DataError, match="norm2.var"):
        saved_network(spark, str(tmp_path))
