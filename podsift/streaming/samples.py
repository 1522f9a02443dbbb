"""Streaming deduplication and leakage removal for samples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from podsift.beans import BEANS, FEATURES
from podsift.functions.sql import count_matching_columns
from podsift.layout import SPLIT, Layout
from podsift.operators.cleaning import repair_rows
from podsift.operators.hygiene import curate
from podsift.runtime.scratch import temporary_scratch
from podsift.sources.outputs import Output, Table
from podsift.sources.tables import stream_table
from podsift.streaming.runner import finish, start

__all__ = ["stream_curate_samples"]

CURATED_SAMPLES = "curated_samples"


def stream_curate_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicate training rows and leaked holdout rows from the sample stream, regardless of arrival order.

    Missing values are not imputed, because the median would change with every batch. An accepted row is removed if
    later data shows it to be a duplicate or a leak. Maintains ``curated_samples``; read it with :func:`curated_table`.
    """
    output = Output(spark, out_dir)
    table = curated_table(output, BEANS)
    samples = repair_rows(
        stream_table(spark, data_dir, "shape_samples").drop("lot_id"), BEANS
    )
    finish(start(samples, output, CURATED_SAMPLES, partial(merge_arrivals, table)))
    with temporary_scratch():
        table.compact_if_doubled()
    null_count_expr = f"{count_matching_columns(FEATURES, '{c} IS NULL')} AS n_gaps"
    return table.read().selectExpr("sample_id", SPLIT, "class_label", null_count_expr)


def curated_table(output: Output, layout: Layout) -> Table:
    """Return the curated samples table, which removes duplicates and leaks across commits on read or compaction.

    Curating each batch and then their union is equivalent to curating the full dataset: a removed row is never
    restored, and any row it would supersede is also superseded by its replacement. Arrival order is thus irrelevant.
    """
    return output.table(CURATED_SAMPLES, condense=partial(curate, layout=layout))


def merge_arrivals(table: Table, arrivals: DataFrame, batch_id: int) -> None:
    """Curate and append a micro-batch without looking up existing rows, so cost depends only on the batch size."""
    if not table.has_batch(batch_id):
        table.append(table.condense(arrivals), batch_id)
