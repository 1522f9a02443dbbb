"""Input table readers and loaders shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from podsift.beans import BEANS, FEATURES, VARIETIES
from podsift.functions.sql import select_columns
from podsift.layout import IS_TRAIN
from podsift.models.examples import Examples
from podsift.models.saved_network import SavedNetwork
from podsift.operators.cleaning import clean_table
from podsift.operators.preparation import prepare
from podsift.sources.tables import read_repartitioned, read_table


def read_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled measurements."""
    return read_table(spark, data_dir, "shape_samples")


def read_repartitioned_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same rows as :func:`read_raw_samples`, repartitioned for jobs that make several expensive passes."""
    return read_repartitioned(spark, data_dir, "shape_samples")


def load_cleaned_samples(
    spark: SparkSession, data_dir: str, complete: bool = False
) -> DataFrame:
    """Load the samples, clean their labels and features, and impute missing values with per-split medians."""
    return clean_table(
        read_repartitioned_samples(spark, data_dir).drop("lot_id"),
        BEANS,
        complete=complete,
    )


def load_cleaned_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training rows of :func:`load_cleaned_samples` without processing the other splits."""
    return clean_table(
        read_repartitioned_samples(spark, data_dir).filter(IS_TRAIN), BEANS, keys=()
    )


def load_sample_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Load the samples as classifier inputs, using the default preprocessing."""
    return Examples.from_prepared(
        prepare(read_repartitioned_samples(spark, data_dir), BEANS)
    )


def read_distinct_scans(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the id, ``extra_columns`` and raw features of the belt scans, deduplicating scans sent more than once."""
    return select_columns(
        read_table(spark, data_dir, "belt_scans"), "scan_id", *extra_columns, *FEATURES
    ).distinct()


def saved_network(spark: SparkSession, data_dir: str) -> SavedNetwork:
    """Load the saved neural network used by the sorting belts."""
    return SavedNetwork.load(
        read_table(spark, data_dir, "saved_network"), BEANS, VARIETIES
    )
