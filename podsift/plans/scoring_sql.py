"""DuckDB reference queries for scoring with the saved network. Tests compare the Spark output against them."""

from podsift.plans.cleaning_sql import FEATURE_COLUMNS_SQL, DISTINCT_SCANS, repaired
from podsift.plans.evaluation_sql import CLASS_NAMES_SQL, PROBABILITY_COLUMNS, predicted


def _tensor_sql(name: str) -> str:
    return f"(SELECT numbers FROM saved_network WHERE tensor_name = '{name}')"


def _layer_sql(layer: int, row_id: str) -> str:
    """Build the CTEs that compute a layer's output vectors from the previous layer's output."""
    norm_params = ("mean", "var", "gain", "shift") if layer < 4 else ()
    norm_columns = "".join(
        f", {_tensor_sql(f'norm{layer}.{param}')}[unit] AS {param}"
        for param in norm_params
    )
    output_expr = "list_dot_product(weights, vector) + bias"
    if norm_params:
        output_expr = (
            f"greatest(0, ({output_expr} - mean) / sqrt(var + 0.00001) * gain + shift)"
        )
    return f"""
    units{layer} AS MATERIALIZED (
        SELECT unit, numbers[(unit - 1) * dims[2] + 1 : unit * dims[2]] AS weights,
            {_tensor_sql(f"layer{layer}.bias")}[unit] AS bias {norm_columns}
        FROM (SELECT *, unnest(generate_series(1, dims[1])) AS unit FROM saved_network
            WHERE tensor_name = 'layer{layer}.weight')),
    after{layer} AS (
        SELECT {row_id}, list({output_expr} ORDER BY unit) AS vector FROM after{layer - 1}, units{layer} GROUP BY ALL)"""


def score_rows_sql(source: str, row_id: str) -> str:
    """Build a subquery that adds the saved network's softmax, confidence, predictions and label to raw rows."""
    fill, mean, scale = (
        f"{_tensor_sql(f'input.{param}')}[place]" for param in ("fill", "mean", "scale")
    )
    return f"""(
    WITH after0 AS (
        SELECT {row_id},
            list(greatest(-3, least(3, (coalesce(value, {fill}) - {mean}) / {scale})) ORDER BY place) AS vector
        FROM (SELECT {row_id}, unnest([{FEATURE_COLUMNS_SQL}]) AS value, unnest(range(1, 17)) AS place FROM {repaired(source)})
        GROUP BY {row_id}),
    {", ".join(_layer_sql(layer, row_id) for layer in (1, 2, 3, 4))}
    SELECT *, {CLASS_NAMES_SQL}[prediction + 1] AS predicted_label
    FROM {source} JOIN {predicted(f"(SELECT {row_id}, vector AS scores FROM after4)")} USING ({row_id}))"""


SCORED_SCANS = score_rows_sql(DISTINCT_SCANS, "scan_id")

SCAN_SCORES = f"""
SELECT scan_id, {PROBABILITY_COLUMNS}, confidence, unfiltered_prediction, prediction, predicted_label
FROM {SCORED_SCANS}"""

LOT_CLASS_MIX = f"""
WITH mix AS (
    SELECT lot_id, predicted_label, count(*) AS n_scans, avg(confidence) AS mean_confidence
    FROM {SCORED_SCANS} GROUP BY ALL)
SELECT lot_id, coalesce(predicted_label, 'Rejected') AS outcome, n_scans, n_scans / sum(n_scans) OVER lot AS lot_share,
    mean_confidence,
    coalesce(predicted_label = arg_min(predicted_label, (-n_scans, predicted_label)) OVER lot, false) AS is_main
FROM mix WINDOW lot AS (PARTITION BY lot_id)"""
