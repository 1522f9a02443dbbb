"""Scratch storage for intermediate results, kept in a shared directory so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from podsift.runtime.files import resolve_hadoop_path
from podsift.runtime.session import create_small_df

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
# Per-session stack of previous shuffle cleanup settings, one for each active releasing_shuffles block.
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the application's directory under ``spark.checkpoint.dir``, which must be set except in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="podsift-"))
        return sc.getCheckpointDir()


def make_unique_dir_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def allocate_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, registered for cleanup by the enclosing :func:`temporary_scratch`, if any."""
    scratch_dir = make_unique_dir_path(spark, prefix)
    _register_cleanup(spark, scratch_dir)
    return scratch_dir


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the intermediate results of this block or decorated job on exit. They must not be read afterwards."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within this block, so Spark deletes a query's shuffle files as soon as it ends.

    If blocks overlap across threads, the last to exit restores the session's original setting.
    """
    with _setup_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _setup_lock:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, _saved_settings[spark].pop())


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back. Use for large results that later steps filter or prune."""
    spark = rows.sparkSession
    staging_dir = allocate_scratch_dir(spark, "stage")
    rows.write.parquet(staging_dir, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(staging_dir)


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and preserving its partitions."""
    get_shared_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _register_cleanup(
        rows.sparkSession,
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    return checkpointed


def collect_or_checkpoint(rows: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a typically small DataFrame on the driver, or checkpoint it if it exceeds ``max_rows``."""
    head = rows.take(max_rows + 1)
    if len(head) > max_rows:
        return pin(rows)
    return create_small_df(
        rows.sparkSession,
        (row.asDict(recursive=True).values() for row in head),
        rows.schema,
    )


def _register_cleanup(spark: SparkSession, scratch_dir: str) -> None:
    if cleanup := _cleanup_stack.get():
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        cleanup.callback(fs.delete, hadoop_path, True)
