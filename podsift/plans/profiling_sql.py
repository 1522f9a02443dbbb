"""DuckDB reference queries for the exact profiling jobs. Tests compare their results with the Spark output."""

from collections.abc import Sequence

from podsift.beans import FEATURES
from podsift.plans.cleaning_sql import (
    IMPUTED_SAMPLES,
    NORMALIZED_LABEL_EXPR,
    LABEL_NORMALIZED_SAMPLES,
    NULL_FEATURE_COUNT,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    render_per_column,
    parse_features_sql,
    union_per_column,
)


def cells(source: str, columns: Sequence[str] = FEATURES) -> str:
    """Return SQL that unpivots ``columns`` into ``feature`` and ``value``, with one row per non-null value."""
    return f"(UNPIVOT {source} ON {render_per_column('{c}', columns)} INTO NAME feature VALUE value)"


def add_outlier_bounds_sql(source: str, partition_by: str) -> str:
    """Return SQL that adds quartiles and IQR outlier bounds to unpivoted rows, per partition and feature."""
    window = f"OVER (PARTITION BY {partition_by}, feature)"
    return f"""(SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM (
        SELECT *, {render_per_column(f"quantile_cont(value, {{c}} / 4) {window} AS q{{c}}", "123")} FROM {source}))"""


def density_curves(columns: Sequence[str]) -> str:
    """Return SQL for the exact (unbinned) kernel density estimates of the cleaned ``columns`` per split."""
    return f"""
    WITH cells AS {cells(IMPUTED_SAMPLES, columns)},
    curves AS (
        SELECT split_name, feature, min(value) AS low, max(value) AS high,
            stddev_samp(value) * pow(count(*), -0.2) AS h
        FROM cells GROUP BY ALL HAVING low < high),
    points AS (
        SELECT *, low - 3 * h + point_no * (high - low + 6 * h) / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point_no FROM curves))
    SELECT split_name, feature, point_no, x, avg(exp(-pow((x - value) / h, 2) / 2) / h / sqrt(2 * pi())) AS density,
        h AS bandwidth
    FROM points JOIN cells USING (split_name, feature) GROUP BY ALL"""


LABEL_SPELLINGS = f"""
SELECT *, count(*) OVER splits AS n_spellings, count(DISTINCT class_label) OVER splits AS n_classes
FROM (SELECT split_name, class_label AS raw_label, {NORMALIZED_LABEL_EXPR} AS class_label, count(*) AS n_rows
    FROM shape_samples WHERE class_label IS NOT NULL GROUP BY ALL)
WINDOW splits AS (PARTITION BY split_name)"""

_MISSING_COUNT_TEMPLATE = """SELECT split_name, '{c}' AS column_name, count(*) FILTER ({c} IS NULL %s) AS n_missing, count(*) AS n_rows
    FROM shape_samples GROUP BY split_name HAVING n_missing > 0"""

MISSING_COUNTS = f"""
{union_per_column(_MISSING_COUNT_TEMPLATE % "OR isnan({c}::DOUBLE)", NUMERIC_FEATURES)}
UNION ALL {union_per_column(_MISSING_COUNT_TEMPLATE % "", [*TEXT_FEATURES, "class_label"])}"""

UNIT_SUFFIXES = f"""
WITH cells AS (
    {union_per_column("SELECT sample_id, split_name, '{c}' AS column_name, {c} AS text FROM shape_samples", TEXT_FEATURES)}),
texts AS (SELECT split_name, column_name, text, count(*) AS n, min(sample_id) AS first_id FROM cells GROUP BY ALL)
SELECT split_name, column_name, coalesce(sum(n) FILTER (text LIKE '%cm%'), 0)::BIGINT AS n_polluted,
    {render_per_column("(list(text ORDER BY first_id) FILTER (text LIKE '%cm%'))[{c}] AS example_{c}", "12345")}
FROM texts GROUP BY split_name, column_name"""

RAW_OUTLIERS = f"""
SELECT split_name, feature, q1, q3, count(*) AS n_outliers
FROM {add_outlier_bounds_sql(cells(parse_features_sql("shape_samples"), NUMERIC_FEATURES), "split_name")}
WHERE value NOT BETWEEN low AND high GROUP BY ALL"""

CLASS_BALANCE = f"""
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY split_name) AS split_share,
    rank() OVER (PARTITION BY split_name ORDER BY class_label)::INT AS label_rank
FROM (SELECT split_name, class_label, count(*) AS n_rows FROM {LABEL_NORMALIZED_SAMPLES} WHERE class_label IS NOT NULL GROUP BY ALL)"""

CORRELATIONS = f"""
WITH cells AS (FROM {cells(IMPUTED_SAMPLES)} WHERE split_name = 'train')
SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.value, b.value), 'nan') AS pearson_r
FROM cells a JOIN cells b USING (sample_id) GROUP BY ALL"""

DENSITY_CURVES = density_curves(["area", "perimeter", "roundness", "solidity"])

_LABELLED_TRAIN = (
    f"(FROM {IMPUTED_SAMPLES} WHERE split_name = 'train' AND class_label IS NOT NULL)"
)

CLASS_BOXES = f"""
SELECT class_label, feature, count(*) AS n_rows, q1, q2, q3,
    least(q1, min(value) FILTER (value >= low)) AS whisker_low,
    greatest(q3, max(value) FILTER (value <= high)) AS whisker_high,
    count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
FROM {add_outlier_bounds_sql(cells(_LABELLED_TRAIN, ["area", "roundness", "solidity", "aspect_ratio"]), "class_label")}
GROUP BY class_label, feature, q1, q2, q3"""

_LOT_AREAS = f"""(SELECT *, 'area' AS feature, abs(area) AS value, {NORMALIZED_LABEL_EXPR} AS clean_label
    FROM {parse_features_sql("(SELECT *, compactness LIKE '%cm%' AS has_unit FROM shape_samples)")})"""

LOT_QUALITY = f"""
SELECT lot_id, count(*) AS n_rows, count(*) FILTER (clean_label IS NULL) AS n_unlabelled,
    count(*) FILTER (clean_label != class_label) AS n_respelled, count(*) FILTER (area < 0) AS n_negative_area,
    count(*) FILTER (has_unit) AS n_unit_suffix, count(*) FILTER ({NULL_FEATURE_COUNT} > 0) AS n_incomplete,
    median(value) AS median_area, count(*) FILTER (value NOT BETWEEN low AND high) AS n_area_outliers
FROM {add_outlier_bounds_sql(_LOT_AREAS, "lot_id")} GROUP BY lot_id"""
