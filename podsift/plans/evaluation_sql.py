"""DuckDB reference queries for the evaluation jobs. Tests compare their results with the Spark output."""

from podsift.beans import VARIETIES
from podsift.plans.cleaning_sql import render_per_column

CLASS_NAMES_SQL = str(list(VARIETIES))
PROBABILITY_COLUMNS = render_per_column("softmax[{c} + 1] AS p{c}", "0123456")


def predicted(source: str, are_logits: str = "true") -> str:
    """Return SQL that derives softmax, confidence, and unfiltered and thresholded predictions from ``scores``."""
    return f"""(SELECT *, [exp(s - list_max(scores)) FOR s IN scores] AS weights,
        if({are_logits}, [w / list_sum(weights) FOR w IN weights], NULL) AS softmax, list_max(softmax) AS confidence,
        list_position(scores, list_max(scores)) - 1 AS unfiltered_prediction,
        if(confidence < 0.4, -1, unfiltered_prediction) AS prediction FROM {source})"""


_VALID_SCORES = "(SELECT DISTINCT * FROM score_log WHERE len(scores) = 7 AND len([s FOR s IN scores IF isfinite(s)]) = 7)"
_PREDICTED = predicted(_VALID_SCORES, "model_name = 'ANN'")
_GROUP_KEYS = "eval_id, model_name, split_name"

_EVALUATION_CTE = f"""
WITH graded AS (
    SELECT *, unfiltered_prediction = true_code AS is_right FROM {_PREDICTED} WHERE true_code BETWEEN 0 AND 6),
against_each AS (SELECT *, unnest(range(7))::INT AS class_code FROM graded),
class_counts AS (
    SELECT {_GROUP_KEYS}, class_code, count(*) FILTER (true_code = class_code) AS n_true,
        count(*) FILTER (prediction = class_code) AS n_predicted,
        count(*) FILTER (true_code = class_code AND prediction = class_code) AS n_correct,
        count(*) FILTER (true_code = class_code AND prediction = -1) AS n_rejected
    FROM against_each GROUP BY ALL),
classes AS (
    SELECT *, if(n_correct = 0, 0, n_correct / n_predicted) AS class_precision,
        if(n_correct = 0, 0, n_correct / n_true) AS class_recall,
        if(n_correct = 0, 0, 2 * class_precision * class_recall / (class_precision + class_recall)) AS class_f1
    FROM class_counts)"""

PREDICTIONS = f"""
SELECT score_id, {_GROUP_KEYS}, true_code, {PROBABILITY_COLUMNS}, confidence, unfiltered_prediction, prediction
FROM {_PREDICTED}"""

CLASSIFICATION_METRICS = f"""{_EVALUATION_CTE}
SELECT {_GROUP_KEYS}, sum(n_true)::BIGINT AS n_rows, sum(n_correct) / n_rows AS accuracy,
    {render_per_column("sum(n_true * class_{c}) / n_rows AS weighted_{c}", ["precision", "recall", "f1"])},
    sum(n_rejected) / n_rows AS rejection_rate,
    if(sum(n_predicted) = 0, 0, sum(n_correct) / sum(n_predicted)) AS filtered_accuracy
FROM classes GROUP BY {_GROUP_KEYS}"""

PER_CLASS_METRICS = f"""{_EVALUATION_CTE},
mistakes AS (
    SELECT {_GROUP_KEYS}, true_code AS class_code, prediction AS mistaken_for FROM graded
    WHERE prediction NOT IN (-1, true_code) GROUP BY {_GROUP_KEYS}, true_code, prediction
    QUALIFY row_number() OVER (PARTITION BY {_GROUP_KEYS}, true_code ORDER BY count(*) DESC, prediction) = 1)
SELECT * EXCLUDE (split_name) FROM classes LEFT JOIN mistakes USING ({_GROUP_KEYS}, class_code) WHERE split_name = 'test'"""

CONFUSION_CELLS = f"""{_EVALUATION_CTE},
cells AS (
    SELECT eval_id, model_name, class_code AS truth, guess,
        count(*) FILTER (true_code = class_code AND prediction = guess) AS n_rows
    FROM (SELECT *, unnest(range(7))::INT AS guess FROM against_each WHERE split_name = 'test') GROUP BY ALL)
SELECT eval_id, model_name, truth AS true_code, guess AS predicted_code, {CLASS_NAMES_SQL}[truth + 1] AS true_label,
    {CLASS_NAMES_SQL}[guess + 1] AS predicted_label, n_rows,
    if(n_rows = 0, 0, n_rows / sum(n_rows) OVER (PARTITION BY eval_id, model_name, truth)) AS row_share
FROM cells"""

OVERFITTING_GAPS = f"""{_EVALUATION_CTE}
SELECT eval_id, model_name, {render_per_column("count(*) FILTER (split_name = '{c}') AS n_{c}", ["train", "test"])},
    {render_per_column("count(*) FILTER (split_name = '{c}' AND is_right) / n_{c} AS {c}_accuracy", ["train", "test"])},
    train_accuracy - test_accuracy AS gap, if(train_accuracy = 0, 0, gap / train_accuracy) AS relative_gap,
    if(gap > 0.08, 'High', 'Low') AS risk
FROM graded GROUP BY eval_id, model_name HAVING n_train > 0 AND n_test > 0"""

THRESHOLD_SWEEP = f"""{_EVALUATION_CTE}
SELECT eval_id, split_name, threshold, count(*) AS n_rows, avg((confidence < threshold)::INT) AS rejection_rate,
    avg((confidence >= threshold AND is_right)::INT) AS accuracy,
    coalesce(avg(is_right::INT) FILTER (confidence >= threshold), 0) AS filtered_accuracy
FROM (SELECT *, unnest([0.2, 0.4, 0.6, 0.8, 0.9])::DOUBLE AS threshold FROM graded WHERE model_name = 'ANN')
GROUP BY ALL"""

CROSS_ENTROPY = f"""{_EVALUATION_CTE}
SELECT eval_id, split_name, count(*) AS n_rows,
    avg(ln(list_sum(weights)) + (list_max(scores) - scores[true_code + 1])) AS mean_loss, avg(is_right::INT) AS accuracy
FROM graded WHERE model_name = 'ANN' GROUP BY ALL"""
