"""Streaming jobs over the live belt scan feed. Each scan is counted once, even if it arrives late or is duplicated."""

from pyspark.sql import DataFrame, SparkSession

from podsift.beans import BEANS, FEATURES
from podsift.functions.sql import (
    aggregate,
    count_matching_columns,
    with_columns,
    column_expressions,
    select_columns,
    melt,
)
from podsift.layout import IS_TRAIN
from podsift.operators.cleaning import parse_numeric, repair_rows
from podsift.operators.preparation import TrainStatistics
from podsift.plans.inputs import saved_network, read_repartitioned_samples
from podsift.plans.scoring import IS_REJECTED, review_queue, classify_scans
from podsift.sources import fitted
from podsift.sources.outputs import Output
from podsift.sources.tables import stream_table
from podsift.streaming.runner import finish, first_arrivals, maintain, start

__all__ = [
    "stream_clean_scans",
    "stream_feature_profile",
    "stream_hourly_rejections",
    "stream_score_scans",
]

_MICROS_PER_HOUR = 3_600_000_000


def stream_clean_scans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming scans using medians and clip bounds that are fitted once on the training split and persisted.

    Maintains ``clean_scans`` with one row per scan. ``n_filled`` is the number of features imputed with the median.
    """
    output = Output(spark, out_dir)
    statistics = fitted.load_statistics(output)
    if statistics is None:
        train_df = repair_rows(
            read_repartitioned_samples(spark, data_dir).filter(IS_TRAIN), BEANS
        )
        statistics = TrainStatistics.fit(train_df, FEATURES)
        fitted.save_statistics(output, statistics)
    repaired_df = repair_rows(
        _stream_distinct_scans(spark, data_dir, "scanner", "scanned_at"), BEANS
    )
    with_null_counts_df = with_columns(
        repaired_df, {"n_filled": count_matching_columns(FEATURES, "{c} IS NULL")}
    )
    return maintain(statistics.apply(with_null_counts_df), output, "clean_scans").read()


def stream_score_scans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify incoming scans and route low-confidence ones, with their raw features, to manual review.

    Maintains ``sorted_scans`` and ``scans_to_review`` and returns their union, with ``route`` identifying the source.
    """
    output = Output(spark, out_dir)
    accepted_table = output.table("sorted_scans")
    review_table = output.table("scans_to_review")
    output_columns = [
        "scan_id",
        "lot_id",
        "confidence",
        "prediction",
        "predicted_label",
    ]

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_table.append(
            select_columns(batch_df.filter(f"NOT {IS_REJECTED}"), *output_columns),
            batch_id,
        )
        review_table.append(review_queue(batch_df), batch_id)

    scored_df = classify_scans(
        _stream_distinct_scans(spark, data_dir, "lot_id"),
        saved_network(spark, data_dir),
    )
    finish(start(scored_df, output, "routed_scans", route_batch))
    accepted_df = accepted_table.read().selectExpr(*output_columns, "'sorted' AS route")
    return accepted_df.union(
        review_table.read().selectExpr(*output_columns, "'review' AS route")
    )


def stream_hourly_rejections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate scan count, confidence and rejection rate per scanner and UTC hour of event time, including late scans.

    Falls back to ``received_at`` when ``scanned_at`` is null. Maintains ``hourly_rejections``.
    """
    network = saved_network(spark, data_dir)
    scored_df = network.classify(
        network.with_inputs(
            _stream_distinct_scans(
                spark, data_dir, "scanner", "scanned_at", "received_at"
            )
        )
    )
    event_micros = "unix_micros(coalesce(scanned_at, received_at))"
    with_hour_df = with_columns(
        scored_df,
        {
            "hour_start": f"timestamp_micros({event_micros} - pmod({event_micros}, {_MICROS_PER_HOUR}))"
        },
    )
    aggregations = {
        "n_scans": "count(*)",
        "n_rejected": f"count_if({IS_REJECTED})",
        "rejection_rate": f"count_if({IS_REJECTED}) / count(*)",
        "mean_confidence": "avg(confidence)",
    }
    group_keys = ("scanner", "hour_start")
    return maintain(
        aggregate(with_hour_df, group_keys, aggregations),
        Output(spark, out_dir),
        "hourly_rejections",
        group_keys,
    ).read()


def stream_feature_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the running null count, mean, standard deviation, min and max of each feature per scanner.

    Values are parsed but not repaired, so camera faults stay visible. Maintains ``feature_profile``.
    """
    parsed_df = parse_numeric(
        _stream_distinct_scans(spark, data_dir, "scanner"), FEATURES
    )
    aggregations = {
        "n_values": "count(value)",
        "n_missing": "count_if(value IS NULL)",
        "mean_value": "avg(value)",
        "std_value": "stddev_samp(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    group_keys = ("scanner", "feature")
    profile_df = aggregate(
        melt(parsed_df, ["scanner"], column_expressions(FEATURES, "{c}")),
        group_keys,
        aggregations,
    )
    return maintain(
        profile_df, Output(spark, out_dir), "feature_profile", group_keys
    ).read()


def _stream_distinct_scans(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return first_arrivals(
        select_columns(
            stream_table(spark, data_dir, "belt_scans"),
            "scan_id",
            *extra_columns,
            *FEATURES,
        ),
        "scan_id",
    )
