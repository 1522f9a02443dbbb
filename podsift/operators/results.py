"""Result document schemas, run merge logic, and report tables built from result entries.

A run's document is a JSON object mapping model names to entries. Each entry is stored verbatim in ``entry_json``.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from podsift.functions.json import parse_json_object, quote_numbers
from podsift.functions.numeric import finite
from podsift.functions.sql import (
    aggregate,
    array,
    with_columns,
    select_columns,
    literal,
    melt,
    quote,
    struct,
)
from podsift.layout import IS_TEST, SPLIT
from podsift.operators import metrics
from podsift.operators.joins import null_safe_join
from podsift.runtime.scratch import pin

MODEL_NAMES = ("SVM", "ANN", "RF")
FULL_RUN_MODE = "all"
ENTRY_KEYS = ("study_id", "model_name")

# JSON key to column name mappings for each flat section of an entry.
SECTIONS = {
    "metrics": {
        "Accuracy": "accuracy",
        "Precision": "weighted_precision",
        "Recall": "weighted_recall",
        "F1-score": "weighted_f1",
        "Rejection Rate": "rejection_rate",
        "Filtered Accuracy": "filtered_accuracy",
    },
    "overfitting": {
        "Train Acc": "train_accuracy",
        "Test Acc": "test_accuracy",
        "Absolute Diff": "gap",
        "Relative Diff": "relative_gap",
        "Overfitting Risk": "risk",
    },
    "speed": {
        "Total Time (ms)": "total_ms",
        "ms/sample": "ms_per_row",
        "FPS": "rows_per_second",
    },
}
_EXCLUDED_FROM_COMPARISON = (
    "Test Acc",
    "Relative Diff",
    "Total Time (ms)",
    "Overfitting Risk",
)


def _build_section_schema(section: str) -> str:
    fields = (
        f"{quote(key)}: {'string' if name == 'risk' else 'double'}"
        for key, name in SECTIONS[section].items()
    )
    return f"struct<{', '.join(fields)}>"


_CURVES_SCHEMA_TEMPLATE = "map<string, array<struct<intensity: {0}, accuracy: {0}>>>"
ENTRY_SCHEMA = f"""struct<
    metrics: {_build_section_schema("metrics")},
    overfitting: {_build_section_schema("overfitting")},
    speed: {_build_section_schema("speed")},
    confusion_matrix: array<array<bigint>>,
    classes: array<string>,
    robustness_gradients: {_CURVES_SCHEMA_TEMPLATE.format("double")},
    train_noise: {_CURVES_SCHEMA_TEMPLATE.format("double")},
    loss_history: struct<train: array<double>, val: array<double>>>"""
_RAW_ENTRY_SCHEMA = f"struct<best_params: map<string, string>, train_noise: {_CURVES_SCHEMA_TEMPLATE.format('string')}>"


def to_strict_json(document: Mapping) -> str:
    """Serialize a document or entry to strict JSON. Non-finite numbers, such as a diverged loss, become null."""
    return json.dumps(json.loads(json.dumps(document), parse_constant=lambda _: None))


def build_section(section: str, values: Mapping[str, object]) -> dict:
    """Build one of the flat ``SECTIONS`` from values keyed by column name."""
    return {key: values[column] for key, column in SECTIONS[section].items()}


def format_params(params: Mapping[str, object]) -> str:
    """Format parameters as ``name=value`` pairs, matching the ``params`` column of :func:`with_sections`."""
    return ", ".join(f"{name}={value}" for name, value in params.items())


def compute_speed_metrics(total_ms: float, n_rows: int) -> dict:
    """Return the total time, per-row latency and throughput of a scoring pass."""
    ms_per_row = total_ms / n_rows if n_rows else None
    return {
        "total_ms": total_ms,
        "ms_per_row": ms_per_row,
        "rows_per_second": ms_per_row and 1_000 / ms_per_row,
    }


def build_full_runs(entries: DataFrame) -> DataFrame:
    """Combine each study's entries into one full run. A study with only a null entry gets an empty document."""
    members_expr = """array_join(sort_array(collect_list(concat('"', model_name, '": ', entry_json))), ', ')"""
    documents = aggregate(
        entries, ["study_id"], {"json_text": f"concat('{{', {members_expr}, '}}')"}
    )
    return with_columns(documents, {"run_mode": literal(FULL_RUN_MODE)})


def parse_run_documents(runs: DataFrame) -> DataFrame:
    """Parse ``json_text`` into an ``entries`` map keyed by model name.

    Malformed documents get null ``entries`` and are the only ones to retain ``json_text``.
    """
    parsed = with_columns(runs, {"entries": parse_json_object("json_text")})
    return with_columns(parsed, {"json_text": "IF(entries IS NULL, json_text, NULL)"})


def get_malformed_runs(documents: DataFrame) -> DataFrame:
    """Return the distinct runs from :func:`parse_run_documents` whose text is not a single complete JSON object."""
    return documents.filter("entries IS NULL").drop("entries").distinct()


def explode_run_entries(documents: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_run_documents` into one row per run and entry."""
    return (
        _explode_entries(documents, "map_entries(entries)")
        .filter("model_name IS NOT NULL")
        .drop("index")
    )


def build_changelog(documents: DataFrame) -> DataFrame:
    """Build the result store changelog: entry upserts, plus a reset marker (null model name) for full runs.

    The marker is a tombstone for all older entries in the study. Retaining it makes merging runs idempotent and
    order-independent.
    """
    changes = _explode_entries(
        documents, "concat(map_entries(entries), array(NULL))"
    ).filter("index IS NOT NULL")
    return get_latest_changes(
        changes.filter(f"run_mode IN ('{FULL_RUN_MODE}', model_name)")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each study's latest change per model and latest reset, ordered by ``finished_at``, then ``run_id``."""
    latest = aggregate(
        changes,
        ENTRY_KEYS,
        {"latest": "max(struct(finished_at, run_id, run_mode, entry_json))"},
    )
    return latest.select(*ENTRY_KEYS, "latest.*")


def get_current_entries(changes: DataFrame) -> DataFrame:
    """Return the latest entry per study and model, excluding entries older than the study's last reset."""
    version_expr = "struct(finished_at, run_id)"
    last_reset_expr = f"max(IF(model_name IS NULL, {version_expr}, NULL)) OVER (PARTITION BY study_id)"
    flagged = with_columns(
        get_latest_changes(changes),
        {"_is_cleared": f"coalesce({version_expr} < {last_reset_expr}, false)"},
    )
    return flagged.filter("model_name IS NOT NULL AND NOT _is_cleared").drop(
        "_is_cleared"
    )


def with_sections(entries: DataFrame) -> DataFrame:
    """Add the parsed ``entry`` struct, a column for each flat section field, and a formatted ``params`` string."""
    parse_exprs = {
        "entry": f"from_json(entry_json, {literal(ENTRY_SCHEMA)})",
        "as_written": f"from_json({quote_numbers('entry_json')}, {literal(_RAW_ENTRY_SCHEMA)})",
    }
    pair_expr = "concat(param.key, '=', coalesce(param.value, 'None'))"
    pairs_expr = f"transform(map_entries(as_written.best_params), param -> {pair_expr})"
    return flatten_sections(
        with_columns(
            with_columns(entries, parse_exprs),
            {"params": f"nullif(array_join({pairs_expr}, ', '), '')"},
        )
    )


def flatten_sections(df: DataFrame) -> DataFrame:
    """Add a column for each field of the flat sections present in the ``entry`` schema."""
    present_sections = [
        section for section in SECTIONS if section in df.schema["entry"].dataType.names
    ]
    field_paths = {
        name: f"entry.{section}.{quote(key)}"
        for section in present_sections
        for key, name in SECTIONS[section].items()
    }
    return with_columns(df, field_paths)


def describe_store(entries: DataFrame) -> DataFrame:
    """Return each stored entry's source run, accuracy and whether it has training-noise curves."""
    summary = with_columns(
        with_sections(entries), {"has_train_noise": "entry.train_noise IS NOT NULL"}
    )
    return select_columns(
        summary,
        *ENTRY_KEYS,
        "run_id",
        "run_mode",
        "finished_at",
        "accuracy",
        "has_train_noise",
    )


def build_evaluation_entries(
    predictions: DataFrame, keys: Sequence[str], n_classes: int, weight: str = "1L"
) -> DataFrame:
    """Build an ``entry`` with metrics and a confusion matrix for each group that has test rows.

    The overfitting section is populated only if the group also has train rows.
    """

    def nest_section(metrics_df: DataFrame, section: str) -> DataFrame:
        return select_columns(
            with_columns(metrics_df, {section: struct(SECTIONS[section])}),
            *keys,
            section,
        )

    group_keys = [*keys, SPLIT, "true_code", "unfiltered_prediction", "prediction"]
    counts = pin(aggregate(predictions, group_keys, {"n_alike": f"sum({weight})"}))
    test_counts = counts.filter(IS_TEST)
    sections = nest_section(
        metrics.classification_metrics(test_counts, keys, n_classes, "n_alike"),
        "metrics",
    )
    overfitting = nest_section(
        metrics.overfitting_gap(counts, keys, "n_alike"), "overfitting"
    )
    sections = null_safe_join(sections, overfitting, keys, "left")
    sections = null_safe_join(
        sections,
        metrics.confusion_counts(test_counts, keys, n_classes, "n_alike"),
        keys,
        "left",
    )
    return select_columns(
        with_columns(
            sections,
            {"entry": "struct(metrics, overfitting, matrix AS confusion_matrix)"},
        ),
        *keys,
        "entry",
    )


def compare_models(entries: DataFrame) -> DataFrame:
    """Pivot studies that have all three models to one row per ``metric``, with numeric and text columns per model."""
    numeric_metrics = {
        key: name
        for fields in SECTIONS.values()
        for key, name in fields.items()
        if key not in _EXCLUDED_FROM_COMPARISON
    }
    numeric_metrics["Filtered Accuracy"] = (
        "IF(model_name = 'ANN', filtered_accuracy, NULL)"
    )
    text_metrics = {
        "best_params": "params",
        "Overfitting Risk": "risk",
        "train_noise_gaussian": _curve_text_expr("gaussian"),
        "train_noise_salt_pepper": _curve_text_expr("salt_pepper"),
    }
    metric_exprs = {
        metric: struct({"value": expr, "text": "string(NULL)"})
        for metric, expr in numeric_metrics.items()
    }
    metric_exprs |= {
        metric: struct({"value": "double(NULL)", "text": expr})
        for metric, expr in text_metrics.items()
    }
    model_entries = with_sections(
        entries.filter(f"array_contains({literal(MODEL_NAMES)}, model_name)")
    )
    pivot_exprs = {
        f"{model.lower()}_{field}": f"max(value.{field}) FILTER (WHERE model_name = '{model}')"
        for field in ("value", "text")
        for model in ("SVM", "RF", "ANN")
    }
    comparison = aggregate(
        melt(model_entries, ENTRY_KEYS, metric_exprs, "metric"),
        ["study_id", "metric"],
        {"n_models": "count(*)", **pivot_exprs},
    )
    return comparison.filter(f"n_models = {len(MODEL_NAMES)}").drop("n_models")


def build_chart_tables(
    entries: DataFrame, default_classes: Sequence[str]
) -> dict[str, DataFrame]:
    """Build a table of points (``series``, ``point_no``, ``x``, ``y``) for each comparison chart.

    ``default_classes`` provides the class labels for entries that do not list their own.
    """
    parsed = with_sections(entries)

    def select_points(
        df: DataFrame, series: str, point_no: str, x: str, y: str
    ) -> DataFrame:
        point_exprs = [
            f"{series} AS series",
            f"{point_no} AS point_no",
            f"double({x}) AS x",
            f"{finite(y)} AS y",
        ]
        return df.selectExpr(*ENTRY_KEYS, *point_exprs).filter("y IS NOT NULL")

    def build_bar_points(heights: Mapping[str, str]) -> DataFrame:
        return select_points(
            melt(parsed, ENTRY_KEYS, heights, "bar"), "bar", "1", "NULL", "value"
        )

    histories = melt(
        parsed,
        ENTRY_KEYS,
        {"train": "entry.loss_history.train", "val": "entry.loss_history.val"},
        "split",
    )
    losses = histories.selectExpr("*", "posexplode(value) AS (index, loss)")
    matrix_exprs = {
        "matrix": "entry.confusion_matrix",
        "classes": f"coalesce(entry.classes, {literal(default_classes)})",
    }
    cells = metrics.confusion_cells(with_columns(parsed, matrix_exprs), ENTRY_KEYS)
    curves = _explode_curve_points(parsed, "entry.robustness_gradients")
    charts = {
        "overfitting": build_bar_points(
            {"train": "train_accuracy", "test": "test_accuracy"}
        ),
        "speed": build_bar_points({"fps": "rows_per_second"}),
        "robustness": select_points(
            curves, "noise_kind", "index + 1", "point.intensity", "point.accuracy"
        ),
        "loss": select_points(losses, "split", "index + 1", "index + 1", "loss"),
        "confusion": select_points(
            cells, "true_label", "predicted_code + 1", "n_rows", "row_share"
        ),
    }
    point_columns = ("series", "point_no", "x", "y")
    return {
        f"chart_{name}": df.selectExpr(
            *ENTRY_KEYS, f"'{name}' AS chart", *point_columns
        )
        for name, df in charts.items()
    }


def noise_curve_summary(entries: DataFrame) -> DataFrame:
    """Aggregate accuracy and its drop from the noise-free baseline by model, noised split, noise kind and intensity."""
    curve_paths = {"test": "entry.robustness_gradients", "train": "entry.train_noise"}
    curves = melt(
        with_sections(entries),
        ["model_name", "test_accuracy"],
        curve_paths,
        "noised_split",
    )
    points = (
        _explode_curve_points(curves, "value")
        .select("*", "point.*")
        .dropna(subset=["intensity", "accuracy"])
    )
    agg_exprs = {
        "n_points": "count(*)",
        "mean_accuracy": "avg(accuracy)",
        "min_accuracy": "min(accuracy)",
        "max_accuracy": "max(accuracy)",
        "mean_drop": "avg(test_accuracy - accuracy)",
    }
    return aggregate(
        points, ["model_name", "noised_split", "noise_kind", "intensity"], agg_exprs
    )


def replay_early_stopping(
    entries: DataFrame, keys: Sequence[str], patience_values: Sequence[int]
) -> DataFrame:
    """Simulate early stopping for each loss history and patience value, returning the stop epoch and best epoch."""
    has_val = "size(entry.loss_history.val) > 0"
    monitor_exprs = {
        "watched": f"IF({has_val}, 'val', 'train')",
        "losses": f"IF({has_val}, entry.loss_history.val, entry.loss_history.train)",
    }
    histories = (
        select_columns(
            with_columns(with_sections(entries), monitor_exprs), *keys, *monitor_exprs
        )
        .filter("size(losses) > 0")
        .distinct()
    )
    initial_state = struct(
        {"epoch": "0", "best_epoch": "0", "best_loss": "double('inf')"}
    )
    next_state = struct(
        {
            "epoch": "fit.epoch + 1",
            "best_epoch": "IF(fit.epoch = 0 OR loss < fit.best_loss, fit.epoch + 1, fit.best_epoch)",
            "best_loss": "least(loss, fit.best_loss)",
        }
    )
    replay_expr = f"aggregate(losses, {initial_state}, (fit, loss) -> IF(fit.epoch - fit.best_epoch < patience, {next_state}, fit))"
    trials = with_columns(
        histories, {"patience": f"explode({array(map(str, patience_values))})"}
    )
    return with_columns(trials, {"outcome": replay_expr}).selectExpr(
        *map(quote, keys),
        "patience",
        "watched",
        "size(losses) AS n_epochs",
        "outcome.epoch AS stop_epoch",
        "outcome.epoch - outcome.best_epoch >= patience AS was_stopped",
        "outcome.best_epoch",
        f"{finite('outcome.best_loss')} AS best_loss",
    )


def _explode_entries(documents: DataFrame, entries_expr: str) -> DataFrame:
    """Explode entries into ``model_name`` and ``entry_json`` rows.

    Uses an outer explode because an inner one makes Spark filter for entries first, parsing every document twice.
    """
    exploded = documents.selectExpr(
        "*", f"posexplode_outer({entries_expr}) AS (index, member)"
    )
    flattened = with_columns(
        exploded, {"model_name": "member.key", "entry_json": "member.value"}
    )
    return flattened.drop("entries", "json_text", "member")


def _explode_curve_points(df: DataFrame, curves_expr: str) -> DataFrame:
    curves = df.selectExpr("*", f"explode({curves_expr}) AS (noise_kind, points)")
    return curves.selectExpr("*", "posexplode(points) AS (index, point)")


def _curve_text_expr(noise_kind: str) -> str:
    format_expr = "concat(format_number(double(point.accuracy), '0.0000'), '(', point.intensity, ')')"
    point_expr = f"nvl2(point.accuracy, {format_expr}, NULL)"
    points_expr = f"transform(try_element_at(as_written.train_noise, {literal(noise_kind)}), point -> {point_expr})"
    return f"nullif(array_join({points_expr}, ' / '), '')"
