"""Run the default experiment on many datasets of highly skewed sizes.

Datasets with a small row count are fitted in a single task per model, so a million of them need only one Spark job.
Large datasets run sequentially, each on the whole cluster. Both paths run the same computation on the same shards.
"""

import time
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from podsift.functions.scores import REJECTED
from podsift.functions.sql import with_columns, literal
from podsift.layout import SPLIT
from podsift.models.examples import Examples, training_columns
from podsift.models.experiment import Experiment
from podsift.models.forest_scoring import HeldForest
from podsift.models.neural import NeuralNet
from podsift.models.shards import HeldShards
from podsift.models.svm import Svm
from podsift.models.trees import BIN_SHARES, Splitter
from podsift.operators.joins import join_on
from podsift.operators.matrices import as_matrix
from podsift.operators.quantiles import interpolate_quantiles
from podsift.operators.results import (
    ENTRY_KEYS,
    MODEL_NAMES,
    to_strict_json,
    build_section,
    build_evaluation_entries,
    compute_speed_metrics,
)
from podsift.runtime.limits import MAX_SINGLE_TASK_EXPERIMENT_ROWS
from podsift.runtime.scratch import stage
from podsift.runtime.session import get_shuffle_partitions, create_small_df

_OUTCOMES_SCHEMA = f"""study_id bigint, model_name string, {SPLIT} string, true_code int, unfiltered_prediction int,
    prediction int, n_alike bigint, sections string"""

# Result of a single-task fit: (class scoring function, rejection threshold, extra sections for the result entry).
_FitResult = tuple[Callable[[np.ndarray], np.ndarray], float, dict]


def run_studies(examples: DataFrame, studies: DataFrame, row_id: str) -> DataFrame:
    """Run the three default models on each study and return ``study_id``, ``model_name`` and ``entry_json``.

    ``examples`` holds the staged, labelled rows: ``study_id``, row ID, split, ``label_code`` and ``features``.
    ``studies`` holds ``n_rows`` and ``n_classes`` for each study to run. Every study must have train and test rows.
    """
    spark = examples.sparkSession
    is_small = f"n_rows <= {MAX_SINGLE_TASK_EXPERIMENT_ROWS.of(spark)}"
    entries_df = _run_inside_tasks(
        examples, studies.filter(is_small).select("study_id", "n_classes"), row_id
    )
    large_studies = studies.filter(f"NOT {is_small}")
    if large_studies.isEmpty():
        return entries_df
    df = stage(
        join_on(examples, large_studies.select("study_id"), ["study_id"], "semi"),
        ["study_id"],
    )
    results = []
    for study in large_studies.toLocalIterator():
        study_df = df.filter(f"study_id = {study.study_id}")
        classes = list(map(str, range(study.n_classes)))
        doc = Experiment(test_noise=False).run(
            Examples.of(study_df, row_id, classes, len(study_df.first().features))
        )
        for model_name, entry in doc.items():
            del entry["classes"]
            results.append((study.study_id, model_name, to_strict_json(entry)))
    return entries_df.union(create_small_df(spark, results, entries_df.schema))


def _run_inside_tasks(
    examples: DataFrame, studies: DataFrame, row_id: str
) -> DataFrame:
    svm, network, forest = Experiment().classifiers()
    model_specs = {
        svm.name: (svm.params, partial(_fit_svm, svm)),
        network.name: (network.params, partial(_fit_network, network)),
        forest.name: (
            forest.params,
            partial(_fit_forest, forest.n_trees, forest.depth, forest.seed),
        ),
    }

    def fit_and_evaluate(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        return _count_outcomes(batch, *model_specs[batch["model_name"][0].as_py()])

    model_name_expr = f"explode({literal(MODEL_NAMES)}) AS model_name"
    df = join_on(examples, studies, ["study_id"], "inner")
    df = df.selectExpr(
        "study_id", "n_classes", SPLIT, *training_columns(row_id), model_name_expr
    )
    grouped = df.repartition(
        get_shuffle_partitions(df.sparkSession), *ENTRY_KEYS
    ).groupBy(*ENTRY_KEYS)
    outcomes_df = stage(grouped.applyInArrow(fit_and_evaluate, _OUTCOMES_SCHEMA))

    max_classes = studies.selectExpr("coalesce(max(n_classes), 1)").first()[0]
    metrics_df = build_evaluation_entries(
        outcomes_df, ENTRY_KEYS, max_classes, "n_alike"
    ).select("*", "entry.*")
    sections_df = outcomes_df.filter("sections IS NOT NULL").select(
        *ENTRY_KEYS, "sections"
    )
    trimmed_matrix = "transform(slice(confusion_matrix, 1, n_classes), line -> slice(line, 1, n_classes))"
    quality_exprs = {
        "quality": f"to_json(struct(metrics, overfitting, {trimmed_matrix} AS confusion_matrix))"
    }
    joined_df = with_columns(
        metrics_df.join(sections_df, list(ENTRY_KEYS)).join(studies, "study_id"),
        quality_exprs,
    )
    merged_json = (
        "concat(left(sections, length(sections) - 1), ', ', substr(quality, 2))"
    )
    return joined_df.selectExpr(*ENTRY_KEYS, f"{merged_json} AS entry_json")


def _count_outcomes(
    batch: pa.RecordBatch, params: dict, fit_fn: Callable[[HeldShards], _FitResult]
) -> pa.Table:
    """Fit a model and count (label, prediction) pairs per split. Only the first row has the ``sections`` JSON."""
    is_test = pc.equal(batch[SPLIT], "test").to_numpy(zero_copy_only=False)
    inputs = as_matrix(batch["features"])
    fit_start = time.perf_counter()
    score_fn, threshold, sections = fit_fn(
        HeldShards.of(batch.filter(~is_test), batch["n_classes"][0].as_py())
    )
    fit_end = time.perf_counter()
    scores = np.zeros((len(batch), batch["n_classes"][0].as_py()))
    scores[is_test] = score_fn(inputs[is_test])
    speed = compute_speed_metrics(
        1_000 * (time.perf_counter() - fit_end), int(is_test.sum())
    )
    scores[~is_test] = score_fn(inputs[~is_test])

    predictions = scores.argmax(axis=1).astype(np.int32)
    cols = {name: batch[name] for name in (*ENTRY_KEYS, SPLIT)} | {
        "true_code": batch["label_code"],
        "unfiltered_prediction": predictions,
        "prediction": np.where(scores.max(axis=1) < threshold, REJECTED, predictions),
    }
    counts = (
        pa.table(cols)
        .group_by(list(cols))
        .aggregate([([], "count_all")])
        .rename_columns([*cols, "n_alike"])
    )
    sections = {
        "best_params": params,
        "speed": build_section("speed", speed),
        **sections,
    }
    sections_json = to_strict_json(sections | {"training_seconds": fit_end - fit_start})
    return counts.append_column(
        "sections", [[sections_json] + [None] * (len(counts) - 1)]
    )


def _fit_svm(svm: Svm, data: HeldShards) -> _FitResult:
    return svm.fit(data).votes, 0.0, {}


def _fit_network(network: NeuralNet, data: HeldShards) -> _FitResult:
    model = network.fit(data)
    return model.network.probabilities, model.threshold, {"loss_history": model.losses}


def _fit_forest(n_trees: int, depth: int, seed: int, data: HeldShards) -> _FitResult:
    row_keys, inputs, labels, *_ = map(np.concatenate, zip(*data.shards))
    bin_edges = np.array(
        [
            [*interpolate_quantiles(np.sort(values), BIN_SHARES), np.inf]
            for values in inputs.T
        ]
    )
    splitter = Splitter(bin_edges, data.n_classes, depth, seed)
    nodes = splitter.grow_trees(
        range(n_trees), row_keys, splitter.records(inputs, labels)
    )
    return HeldForest(nodes).probabilities, 0.0, {}
