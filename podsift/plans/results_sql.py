"""DuckDB reference queries for the stored-results jobs. Tests compare the Spark output against them."""

from podsift.operators.results import SECTIONS
from podsift.plans.cleaning_sql import render_per_column, union_per_column
from podsift.plans.evaluation_sql import (
    CLASSIFICATION_METRICS,
    CONFUSION_CELLS,
    CLASS_NAMES_SQL,
    OVERFITTING_GAPS,
)

_SECTION_COLUMNS = ", ".join(
    f"""(entry ->> '$.{section}."{key}"')::{"VARCHAR" if column == "risk" else "DOUBLE"} AS {column}"""
    for section, columns in SECTIONS.items()
    for key, column in columns.items()
)

_STORE_CTE = f"""
WITH runs AS MATERIALIZED (
    SELECT DISTINCT * REPLACE (replace(json_text, 'Infinity', 'null') AS json_text) FROM run_documents
    WHERE json_valid(json_text) AND regexp_matches(json_text, '^\\s*[{{]')),
entries AS (
    SELECT *, {_SECTION_COLUMNS}
    FROM (SELECT *, json_text -> model_name AS entry
        FROM (SELECT *, unnest(json_keys(json_text)) AS model_name FROM runs))),
changes AS (FROM entries WHERE run_mode IN ('all', model_name)),
replacements AS (
    SELECT study_id, finished_at, run_id, model_name FROM changes
    UNION ALL SELECT study_id, finished_at, run_id, NULL FROM runs WHERE run_mode = 'all'),
store AS (
    FROM changes kept WHERE NOT EXISTS (
        FROM replacements later
        WHERE later.study_id = kept.study_id AND coalesce(later.model_name = kept.model_name, true)
            AND (later.finished_at, later.run_id) > (kept.finished_at, kept.run_id))),
curves AS (
    SELECT *, unnest(json_keys(entry -> section)) AS noise_kind
    FROM (SELECT *, unnest(['robustness_gradients', 'train_noise']) AS section FROM store)),
points AS (
    SELECT study_id, model_name, test_accuracy, section, noise_kind, point_no, point ->> 'intensity' AS intensity,
        (point ->> 'accuracy')::DOUBLE AS accuracy
    FROM (SELECT *, unnest(items) AS point, generate_subscripts(items, 1) AS point_no
        FROM (SELECT *, (entry -> section -> noise_kind)::JSON[] AS items FROM curves)))"""

STORED_EVALUATIONS = f"""
WITH lines AS (
    SELECT eval_id, model_name, true_code, list(n_rows ORDER BY predicted_code) AS line
    FROM ({CONFUSION_CELLS}) GROUP BY ALL),
matrices AS (
    SELECT eval_id, model_name, to_json(list(line ORDER BY true_code))::VARCHAR AS matrix_json FROM lines GROUP BY ALL)
SELECT eval_id, model_name, accuracy, weighted_f1, rejection_rate, train_accuracy, risk, matrix_json
FROM ({CLASSIFICATION_METRICS}) JOIN matrices USING (eval_id, model_name)
    LEFT JOIN ({OVERFITTING_GAPS}) USING (eval_id, model_name)
WHERE split_name = 'test'"""

FLAT_RESULTS = f"""{_STORE_CTE}
SELECT run_id, model_name, study_id, {", ".join(column for columns in SECTIONS.values() for column in columns.values())},
    len((entry -> 'confusion_matrix')::JSON[])::INT AS n_classes,
    len((entry -> '$.loss_history.train')::JSON[])::INT AS n_epochs
FROM entries"""

CURRENT_ENTRIES = f"""{_STORE_CTE}
SELECT study_id, model_name, run_id, run_mode, finished_at, accuracy,
    (entry ->> 'train_noise') IS NOT NULL AS has_train_noise
FROM store"""

_MODEL_PIVOT_COLUMNS = ", ".join(
    f"max({column}) FILTER (model_name = '{model}') AS {model.lower()}_{column}"
    for column in ("value", "text")
    for model in ("SVM", "RF", "ANN")
)
_NOISE_TEXT = """string_agg(printf('%.4f(%s)', accuracy, intensity), ' / ' ORDER BY point_no)
    FILTER (noise_kind = '{c}') AS {c}"""

MODEL_COMPARISON = f"""{_STORE_CTE},
noise AS (
    SELECT study_id, model_name, {render_per_column(_NOISE_TEXT, ["gaussian", "salt_pepper"])}
    FROM points WHERE section = 'train_noise' GROUP BY ALL),
settings AS (
    SELECT study_id, model_name, string_agg(key || '=' || coalesce(value ->> '$', 'None'), ', ' ORDER BY id) AS params
    FROM store, json_each(entry, '$.best_params') GROUP BY ALL),
cells AS (
    SELECT study_id, model_name, unnest([
        {{metric: 'Accuracy', value: accuracy, text: NULL::VARCHAR}}, ('Precision', weighted_precision, NULL),
        ('Recall', weighted_recall, NULL), ('F1-score', weighted_f1, NULL), ('Rejection Rate', rejection_rate, NULL),
        ('Filtered Accuracy', if(model_name = 'ANN', filtered_accuracy, NULL), NULL), ('ms/sample', ms_per_row, NULL),
        ('FPS', rows_per_second, NULL), ('Train Acc', train_accuracy, NULL), ('Absolute Diff', gap, NULL),
        ('Overfitting Risk', NULL, risk), ('best_params', NULL, params), ('train_noise_gaussian', NULL, gaussian),
        ('train_noise_salt_pepper', NULL, salt_pepper)], recursive := true)
    FROM store LEFT JOIN noise USING (study_id, model_name) LEFT JOIN settings USING (study_id, model_name)
    WHERE model_name IN ('SVM', 'RF', 'ANN'))
SELECT study_id, metric, {_MODEL_PIVOT_COLUMNS} FROM cells GROUP BY study_id, metric HAVING count(*) = 3"""

_LOSS_POINTS = """SELECT study_id, model_name, 'loss', '{c}', generate_subscripts(losses, 1),
        generate_subscripts(losses, 1), unnest(losses)
    FROM (SELECT *, (entry -> '$.loss_history.{c}')::DOUBLE[] AS losses FROM store WHERE model_name = 'ANN')"""

CHART_POINTS = f"""{_STORE_CTE},
lines AS (
    SELECT study_id, model_name, {CLASS_NAMES_SQL}[generate_subscripts(matrix, 1)] AS name, unnest(matrix) AS line
    FROM (SELECT *, (entry -> 'confusion_matrix')::BIGINT[][] AS matrix FROM store)),
charts(study_id, model_name, chart, series, point_no, x, y) AS (
    {union_per_column("SELECT study_id, model_name, 'overfitting', '{c}', 1, NULL, {c}_accuracy FROM store", ["train", "test"])}
    UNION ALL SELECT study_id, model_name, 'speed', 'fps', 1, NULL, rows_per_second FROM store
    UNION ALL SELECT study_id, model_name, 'robustness', noise_kind, point_no, intensity::DOUBLE, accuracy
        FROM points WHERE section = 'robustness_gradients'
    UNION ALL {union_per_column(_LOSS_POINTS, ["train", "val"])}
    UNION ALL SELECT study_id, model_name, 'confusion', name, generate_subscripts(line, 1), unnest(line),
        unnest(line) / greatest(list_sum(line), 1) FROM lines)
SELECT * REPLACE (point_no::INT AS point_no) FROM charts WHERE y IS NOT NULL"""

NOISE_CURVE_SUMMARY = f"""{_STORE_CTE}
SELECT model_name, if(section = 'train_noise', 'train', 'test') AS noised_split, noise_kind,
    intensity::DOUBLE AS intensity, count(*) AS n_points, avg(accuracy) AS mean_accuracy,
    min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy, avg(test_accuracy - accuracy) AS mean_drop
FROM points WHERE intensity IS NOT NULL AND accuracy IS NOT NULL GROUP BY ALL"""

EARLY_STOPS = f"""{_STORE_CTE},
histories AS (
    SELECT run_id, if(json_array_length(entry, '$.loss_history.val') > 0, 'val', 'train') AS watched,
        (entry -> 'loss_history' -> watched)::DOUBLE[] AS losses
    FROM entries WHERE model_name = 'ANN'),
epochs AS (
    SELECT *, list_min(losses[:epoch]) AS best_loss, list_position(losses, best_loss) AS best_epoch
    FROM (SELECT *, generate_subscripts(losses, 1)::INT AS epoch FROM histories))
SELECT run_id, patience, watched, len(losses)::INT AS n_epochs, epoch AS stop_epoch,
    epoch - best_epoch >= patience AS was_stopped, best_epoch, best_loss
FROM (SELECT *, unnest([5, 10, 12]) AS patience FROM epochs) WHERE was_stopped OR epoch = n_epochs
QUALIFY row_number() OVER (PARTITION BY run_id, patience ORDER BY epoch) = 1"""
