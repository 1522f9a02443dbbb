"""Jobs that inject simulated sensor noise into the prepared samples and report the effect on each value."""

from pyspark.sql import DataFrame, SparkSession

from podsift.beans import BEANS
from podsift.functions.sql import with_columns
from podsift.layout import DEFAULT_SEED
from podsift.operators.noise import Noise, noised_cells
from podsift.operators.preparation import prepare
from podsift.plans.inputs import read_repartitioned_samples

__all__ = ["dropout_noise", "gaussian_noise", "salt_pepper_noise"]


def gaussian_noise(
    spark: SparkSession, data_dir: str, intensity: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add independent Gaussian noise to every prepared value to simulate sensor drift.

    Returns one row per sample and component. ``intensity`` is the standard deviation of the noise.
    """
    return _load_noisy_samples(
        spark, data_dir, Noise("gaussian", intensity), seed
    ).drop("hit")


def salt_pepper_noise(
    spark: SparkSession,
    data_dir: str,
    intensity: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set random prepared values to the minimum or maximum of their split to simulate flipped signals.

    Returns one row per sample and component. ``intensity`` is the approximate fraction of values replaced, half with
    the maximum (salt) and half with the minimum (pepper).
    """
    return _load_noisy_samples(spark, data_dir, Noise("salt_pepper", intensity), seed)


def dropout_noise(
    spark: SparkSession, data_dir: str, intensity: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set random prepared values to zero to simulate sensor failure.

    Returns one row per sample and component. ``intensity`` is the dropout probability of each value. The remaining
    values are not rescaled.
    """
    noisy_df = _load_noisy_samples(
        spark, data_dir, Noise("feature_dropout", intensity), seed
    )
    return with_columns(noisy_df, {"hit": "hit = 'dropped'"}).withColumnRenamed(
        "hit", "is_dropped"
    )


def _load_noisy_samples(
    spark: SparkSession, data_dir: str, noise: Noise, seed: int
) -> DataFrame:
    prepared = prepare(read_repartitioned_samples(spark, data_dir), BEANS)
    return noised_cells(
        prepared.space.transform(prepared.clipped), noise, BEANS.row_id, seed
    )
