"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from podsift.functions.sql import quote

MAX_CONCURRENT_JOBS = 6

SESSION_DEFAULTS = {
    # The JVM does not JIT-compile larger methods, and whole-stage codegen for 16 repaired columns easily exceeds this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Duplicates can arrive arbitrarily late, so deduplication state never expires. RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Jobs run many stages over the same wide rows. These two settings let the stages reuse generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, memory and shared directory come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("podsift").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``SESSION_DEFAULTS`` that are not already set. These settings do not affect results."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def map_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Call ``job`` on each item in a bounded thread pool, so cores left idle by one job can be used by others.

    The threads inherit the caller's context, job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run zero-argument callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(materialized_df: DataFrame, row_id: str) -> DataFrame:
    """Repartition by ``row_id`` if there are fewer partitions than cores. Use before expensive per-row work."""
    n_cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    if materialized_df.rdd.getNumPartitions() >= n_cores:
        return materialized_df
    return materialized_df.repartition(n_cores, quote(row_id))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted parameters, using Arrow to avoid a Python worker."""
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)
