"""Jobs that write, read, merge and report the JSON results of experiment runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from podsift.beans import VARIETIES
from podsift.functions.sql import aggregate
from podsift.layout import SPLIT
from podsift.operators import results
from podsift.plans.evaluation import MODEL_KEYS, N_CLASSES, read_labelled_predictions
from podsift.runtime.scratch import stage, temporary_scratch
from podsift.sources.outputs import Output
from podsift.sources.result_store import DEFAULT_STUDY, ResultStore, read_document_files
from podsift.sources.tables import read_repartitioned

__all__ = [
    "compare_models",
    "early_stopping_review",
    "noise_curve_summary",
    "read_results",
    "results_chart_data",
    "upsert_results",
    "write_results",
]

EARLY_STOPPING_PATIENCES = (5, 10, 12)


@temporary_scratch()
def write_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per evaluation in the score log, then read back and return the entries.

    Each entry holds a model's test metrics and confusion matrix, plus overfitting metrics if it has training rows.
    Writes ``evaluation_documents``.
    """
    predictions_df = read_labelled_predictions(spark, data_dir).filter(
        f"{SPLIT} != 'val'"
    )
    entries_df = results.build_evaluation_entries(predictions_df, MODEL_KEYS, N_CLASSES)
    document_expr = "map_from_entries(sort_array(collect_list((model_name, entry))))"
    table = Output(spark, out_dir).table("evaluation_documents", file_format="json")
    stored_df = table.replace(
        aggregate(entries_df, ["eval_id"], {"document": document_expr})
    )
    flattened_df = results.flatten_sections(
        stored_df.selectExpr("eval_id", "explode(document) AS (model_name, entry)")
    )
    metric_columns = [
        "accuracy",
        "weighted_f1",
        "rejection_rate",
        "train_accuracy",
        "risk",
    ]
    return flattened_df.selectExpr(
        *MODEL_KEYS, *metric_columns, "to_json(entry.confusion_matrix) AS matrix_json"
    )


def read_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the stored documents to one row per run and model, and quarantine malformed documents.

    A truncated document produces no rows and is appended to the ``unreadable_runs`` table. Missing sections produce
    nulls.
    """
    documents_df = stage(_load_run_documents(spark, data_dir))
    ResultStore(Output(spark, out_dir)).quarantine.append(
        results.get_malformed_runs(documents_df)
    )
    section_columns = [
        name for section in results.SECTIONS.values() for name in section.values()
    ]
    size_exprs = [
        "array_size(entry.confusion_matrix) AS n_classes",
        "array_size(entry.loss_history.train) AS n_epochs",
    ]
    entries_df = results.with_sections(results.explode_run_entries(documents_df))
    return entries_df.selectExpr(
        "run_id", "model_name", "study_id", *section_columns, *size_exprs
    ).distinct()


@temporary_scratch()
def upsert_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    json_path: str | None = None,
    study_id: int = DEFAULT_STUDY,
) -> DataFrame:
    """Upsert runs into the result store and return one row per stored entry.

    A single-model run replaces that model's entry, and a full run replaces its whole study. If ``json_path`` is given,
    its result files are merged as full runs of ``study_id``; otherwise the uploaded runs are merged. Runs are applied
    in order of completion time, so the merge is idempotent.
    """
    runs_df = (
        read_document_files(spark, json_path, study_id)
        if json_path
        else _read_uploaded_runs(spark, data_dir)
    )
    store = ResultStore(Output(spark, out_dir))
    store.merge(runs_df)
    return results.describe_store(store.entries())


@temporary_scratch()
def compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the metric-by-model comparison table for every study that has all three models.

    Writes and returns ``comparison``, with one row per study and metric and a numeric or string value for each model.
    """
    return Output(spark, out_dir).write(
        "comparison", results.compare_models(_load_current_entries(spark, data_dir))
    )


@temporary_scratch()
def results_chart_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the data for the five comparison charts, one table per chart.

    If ``store_dir`` is given, it must contain an existing result store. Otherwise a store is built from all uploaded
    runs. Returns the union of the chart tables.
    """
    output = Output(spark, out_dir)
    store = (
        ResultStore(Output(spark, store_dir))
        if store_dir
        else merge_uploaded_runs(spark, data_dir, output)
    )
    chart_tables = results.build_chart_tables(stage(store.entries()), VARIETIES)
    return reduce(DataFrame.union, output.write_all(chart_tables).values())


def noise_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the stored noise curves across all studies to compare model robustness to each noise type.

    Returns one row per model, noised split and noise setting. Entries from superseded runs are excluded.
    """
    return results.noise_curve_summary(_load_current_entries(spark, data_dir))


def early_stopping_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping on each stored loss history, reporting the epoch count and best loss per patience value.

    Returns one row per run and patience value, including superseded runs. Monitors the validation loss, falling back
    to the training loss if it is unavailable.
    """
    ann_entries_df = results.explode_run_entries(
        _load_run_documents(spark, data_dir)
    ).filter("model_name = 'ANN'")
    return results.replay_early_stopping(
        ann_entries_df, ["run_id"], EARLY_STOPPING_PATIENCES
    )


def merge_uploaded_runs(
    spark: SparkSession, data_dir: str, output: Output
) -> ResultStore:
    """Merge all uploaded runs into the result store at ``output`` and return the store."""
    store = ResultStore(output)
    store.merge(_read_uploaded_runs(spark, data_dir))
    return store


def _read_uploaded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "run_documents")


def _load_run_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.parse_run_documents(_read_uploaded_runs(spark, data_dir))


def _load_current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.get_current_entries(
        results.build_changelog(_load_run_documents(spark, data_dir))
    )
