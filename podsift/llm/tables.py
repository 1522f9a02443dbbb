"""Readers for the corpus tables at ``<data_dir>/<name>.parquet``, and fold assignment for train/test splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podsift.llm.batches import SLICE_BYTES
from podsift.runtime import files
from podsift.runtime.session import apply_defaults
from podsift.sources.tables import MIN_BYTES_PER_TASK, ROW_GROUP_BYTES

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows and columns of a corpus table.

    Spark's default Arrow batch of 10,000 rows is large for text data, and both the JVM and Python hold copies of it.
    Unless the session already sets a limit, batches are capped at ``SLICE_BYTES``, the amount a task processes at once.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents. Row groups are not splittable, so repartition tables too small to have one per core."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    n_files, n_bytes = files.get_file_count_and_size(
        spark, f"{data_dir}/documents.parquet"
    )
    n_tasks = min(n_cores, n_bytes // MIN_BYTES_PER_TASK)
    return (
        docs.repartition(n_tasks)
        if n_files < n_tasks and n_bytes < n_cores * ROW_GROUP_BYTES
        else docs
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold
