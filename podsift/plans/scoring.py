"""Batch inference jobs that use the saved network without retraining it."""

from pyspark.sql import DataFrame, SparkSession

from podsift.beans import BEANS, FEATURES, VARIETIES
from podsift.functions.scores import REJECTED
from podsift.functions.sql import (
    aggregate,
    with_columns,
    column_expressions,
    literal,
    struct,
)
from podsift.layout import DEFAULT_SEED, IS_TEST
from podsift.models import assessment
from podsift.models.examples import Examples
from podsift.models.saved_network import SavedNetwork
from podsift.plans.inputs import read_distinct_scans, read_raw_samples, saved_network
from podsift.runtime.scratch import stage, temporary_scratch
from podsift.runtime.session import run_concurrently, create_small_df
from podsift.sources.outputs import Output

__all__ = [
    "lot_class_mix",
    "saved_network_robustness",
    "score_scans",
    "scoring_throughput",
]

IS_REJECTED = f"prediction = {REJECTED}"
PREDICTION_COLUMNS = (
    "confidence",
    "unfiltered_prediction",
    "prediction",
    "predicted_label",
)


@temporary_scratch()
def score_scans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify every belt scan and write low-confidence scans with their raw features for manual review.

    Imputation and scaling parameters come from the saved network, so each scan is scored independently. Returns
    ``scan_scores``, one row per scan, and also writes ``review_queue``.
    """
    scans = read_distinct_scans(spark, data_dir, "lot_id")
    scored = stage(classify_scans(scans, saved_network(spark, data_dir), detailed=True))
    output = Output(spark, out_dir)
    probability_exprs = [
        f"probabilities[{code}] AS p{code}" for code in range(len(VARIETIES))
    ]
    scores = scored.selectExpr("scan_id", *probability_exprs, *PREDICTION_COLUMNS)
    return output.write_all(
        {"scan_scores": scores, "review_queue": review_queue(scored)}
    )["scan_scores"]


def lot_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each harvest lot's predicted variety distribution, most frequent variety and rejection rate.

    Returns one row per lot and outcome, where an outcome is a variety or ``Rejected``.
    """
    network = saved_network(spark, data_dir)
    scored = network.classify(
        network.with_inputs(read_distinct_scans(spark, data_dir, "lot_id"))
    )
    outcomes = with_columns(
        scored, {"outcome": "coalesce(predicted_label, 'Rejected')"}
    )
    outcome_stats = aggregate(
        outcomes,
        ["lot_id", "outcome"],
        {"n_scans": "count(*)", "mean_confidence": "avg(confidence)"},
    )
    rank_expr = "row_number() OVER (PARTITION BY lot_id ORDER BY outcome = 'Rejected', n_scans DESC, outcome)"
    return outcome_stats.selectExpr(
        "lot_id",
        "outcome",
        "n_scans",
        "n_scans / sum(n_scans) OVER (PARTITION BY lot_id) AS lot_share",
        "mean_confidence",
        f"outcome != 'Rejected' AND {rank_expr} = 1 AS is_main",
    )


def scoring_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the throughput of one full scoring pass in scans per second.

    Returns one row. The timing includes Spark job startup but excludes loading the network and preparing its inputs.
    """
    network = saved_network(spark, data_dir)
    inputs = network.with_inputs(read_distinct_scans(spark, data_dir))
    metrics = assessment.time_scoring(
        network, inputs, mean_confidence="avg(confidence)"
    )
    schema = ", ".join(
        f"{name} {'bigint' if name.startswith('n_') else 'double'}" for name in metrics
    )
    return create_small_df(spark, [metrics.values()], schema)


@temporary_scratch()
def saved_network_robustness(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure the saved network's accuracy on the labelled test samples under fifteen noise settings.

    Returns one row per setting. No rejection threshold is applied, and noise is added to the network's scaled inputs.
    """
    network = saved_network(spark, data_dir)
    inputs = network.with_inputs(read_raw_samples(spark, data_dir).filter(IS_TEST))
    # Unknown labels are encoded as -1, which the network never predicts without rejection.
    encoded = with_columns(
        inputs,
        {"label_code": f"int(array_position({literal(VARIETIES)}, class_label)) - 1"},
    )
    test_set = Examples.of(encoded, BEANS.row_id, VARIETIES, len(FEATURES))
    clean_accuracy, noisy_accuracies = run_concurrently(
        spark,
        lambda: assessment.accuracy_on_test(network, test_set),
        lambda: assessment.accuracy_under_noise(network, test_set, seed=seed),
    )
    schema = "noise_kind string, intensity double, n_test bigint, clean_accuracy double, accuracy double"
    return create_small_df(
        spark,
        [
            (*setting, test_set.n_test, clean_accuracy, accuracy)
            for setting, accuracy in noisy_accuracies.items()
        ],
        schema,
    )


def classify_scans(
    scans: DataFrame, network: SavedNetwork, detailed: bool = False
) -> DataFrame:
    """Classify a batch or stream of raw scans. Rejected scans retain their original features in ``raw``."""
    scored = network.classify(
        network.with_inputs(
            with_columns(scans, {"raw": struct(column_expressions(FEATURES, "{c}"))})
        ),
        detailed,
    )
    return with_columns(scored, {"raw": f"IF({IS_REJECTED}, raw, NULL)"}).drop(
        "features"
    )


def review_queue(scored_scans: DataFrame) -> DataFrame:
    """Return the rejected rows from :func:`classify_scans` with their unfiltered predictions and raw features."""
    return scored_scans.filter(IS_REJECTED).select(
        "scan_id", "lot_id", *PREDICTION_COLUMNS, "raw.*"
    )
