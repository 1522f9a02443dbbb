"""Streaming jobs that update metrics and result stores as scores and runs arrive."""

from pyspark.sql import DataFrame, SparkSession

from podsift.layout import SPLIT
from podsift.operators import metrics
from podsift.operators.results import describe_store
from podsift.plans.evaluation import (
    HAS_VALID_SCORES,
    HAS_GROUND_TRUTH,
    IS_NETWORK,
    MODEL_KEYS,
    N_CLASSES,
)
from podsift.sources.outputs import Output
from podsift.sources.result_store import ResultStore
from podsift.sources.tables import stream_table
from podsift.streaming.runner import finish, first_arrivals, start

__all__ = ["stream_classification_metrics", "stream_upsert_results"]


def stream_classification_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each evaluation's metrics from running counts, and quarantine rows lacking valid scores or ground truth.

    The metrics are cumulative and match ``classification_metrics`` over all rows seen so far. Maintains ``metrics`` and
    ``ungraded_scores``.
    """
    output = Output(spark, out_dir)
    keys = [*MODEL_KEYS, SPLIT]
    metrics_table = output.table("metrics", keys=keys)
    quarantine_table = output.table("ungraded_scores")
    score_log = stream_table(spark, data_dir, "score_log")
    is_valid = f"({HAS_VALID_SCORES} AND {HAS_GROUND_TRUTH})"
    predictions = metrics.predict_from_scores(
        score_log.filter(is_valid), N_CLASSES, IS_NETWORK
    )
    valid_df = first_arrivals(
        predictions.select("score_id", *keys, "true_code", "prediction"), "score_id"
    )
    invalid_df = first_arrivals(score_log.filter(f"NOT {is_valid}"), "score_id")
    finish(
        start(
            metrics.classification_metrics(valid_df, keys, N_CLASSES),
            output,
            "metrics",
            metrics_table.append,
            "update",
        ),
        start(invalid_df, output, "ungraded_scores", quarantine_table.append),
    )
    return metrics_table.read()


def stream_upsert_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming runs into each study's result store, handling late, duplicate and corrupt records.

    Runs are applied in order of finish time rather than arrival, so the final store matches the output of
    ``upsert_results``.
    """
    store = ResultStore(Output(spark, out_dir))
    finish(
        start(
            stream_table(spark, data_dir, "run_documents"),
            store.output,
            "result_store",
            store.merge,
        )
    )
    return describe_store(store.entries())
