"""Tests for the shuffle and memory costs of forest training and inference on synthetic data."""

from contextlib import ExitStack
from dataclasses import replace

import pytest

from podsift.functions.draws import uniform
from podsift.models.examples import Examples
from podsift.runtime.scratch import SHUFFLE_CLEANUP_KEY, releasing_shuffles


@pytest.fixture(scope="module")
def examples(spark):
    """Return a three-class dataset whose labels are independent of its four features."""
    features_sql = ", ".join(uniform(seed, "id") for seed in range(4))
    split_sql = "IF(id < 2000, 'train', 'val') AS split_name"
    df = spark.range(2_300).selectExpr(
        "id",
        split_sql,
        "int(id % 3) AS label_code",
        f"array({features_sql}) AS features",
    )
    return Examples.of(df, "id", ["a", "b", "c"], 4)


@pytest.fixture(scope="module")
def data(examples):
    with examples.training_set() as training_set:
        yield training_set


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(
    spark, set_for_test
):
    set_for_test(SHUFFLE_CLEANUP_KEY, "false")
    with ExitStack() as first_context:
        first_context.enter_context(releasing_shuffles(spark))
        with releasing_shuffles(spark):
            first_context.close()
            assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def make_synthetic_examples(
    spark, n_rows: int, n_features: int, n_classes: int
) -> Examples:
    """Generate training examples whose label is mostly determined by the first feature."""
    features_sql = ", ".join(uniform(seed, "id") for seed in range(n_features))
    label_sql = f"int(IF(id % 5 = 0, {uniform(99, 'id')}, {uniform(0, 'id')}) * {n_classes}) AS label_code"
    df = spark.range(n_rows).selectExpr(
        "id", "'train' AS split_name", label_sql, f"array({features_sql}) AS features"
    )
    return Examples.of(df, "id", list(map(str, range(n_classes))), n_features)
