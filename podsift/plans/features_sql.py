"""DuckDB reference queries for the non-PCA feature jobs. Tests compare their results with the Spark output."""

from collections.abc import Sequence

from podsift.beans import FEATURES
from podsift.plans.cleaning_sql import (
    IMPUTED_SAMPLES,
    FEATURE_COLUMNS_SQL,
    NORMALIZED_LABEL_EXPR,
    LABEL_NORMALIZED_SAMPLES,
    DISTINCT_SCANS,
    clipped,
    impute_medians_sql,
    finite,
    render_per_column,
    repaired,
)
from podsift.plans.curation_sql import FLAGGED_SAMPLES


def standardize_sql(
    source: str,
    partition_by: str = "true",
    columns: Sequence[str] = FEATURES,
    among: str = "true",
) -> str:
    """Return SQL that standardizes ``columns`` within each partition.

    The mean and population standard deviation are computed from the rows that match the ``among`` predicate.
    """
    window = f"FILTER ({among}) OVER (PARTITION BY {partition_by})"
    scale_expr = (
        f"if(min({{c}}) {window} = max({{c}}) {window}, 1, stddev_pop({{c}}) {window})"
    )
    return f"(SELECT * REPLACE ({render_per_column(f'({{c}} - avg({{c}}) {window}) / {scale_expr} AS {{c}}', columns)}) FROM {source})"


def label_code(partition_by: str = "true") -> str:
    """Return a SQL expression that encodes each label as its zero-based dense rank within its partition."""
    rank_expr = f"dense_rank() OVER (PARTITION BY {partition_by} ORDER BY class_label NULLS LAST)"
    return f"if(class_label IS NULL, NULL, {rank_expr} - 1)::INT AS label_code"


_CLIPPED_CURATED_SAMPLES = clipped(
    f"(FROM {FLAGGED_SAMPLES} WHERE is_kept)", "split_name"
)

STANDARDIZED_SAMPLES = f"""
SELECT sample_id, split_name, {FEATURE_COLUMNS_SQL} FROM {standardize_sql(_CLIPPED_CURATED_SAMPLES, among="split_name = 'train'")}"""

FEATURE_VECTORS = f"""
SELECT 'shape_samples' AS origin, sample_id AS row_id, [{FEATURE_COLUMNS_SQL}] AS features, class_label FROM {IMPUTED_SAMPLES}
UNION ALL SELECT 'belt_scans', scan_id, [{FEATURE_COLUMNS_SQL}], NULL FROM {impute_medians_sql(repaired(DISTINCT_SCANS), "true")}"""

ENCODED_LABELS = f"""
WITH codes AS (
    SELECT DISTINCT class_label, {label_code()} FROM {LABEL_NORMALIZED_SAMPLES} WHERE split_name = 'train' AND class_label IS NOT NULL)
SELECT sample_id, split_name, label_code, codes.class_label AS decoded_label,
    (SELECT count(*) FROM codes)::INT AS n_classes
FROM {LABEL_NORMALIZED_SAMPLES} LEFT JOIN codes USING (class_label)"""

_LINE_ITEM_FEATURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
_LINE_ITEMS = f"""(SELECT * REPLACE ({render_per_column(finite("{c}") + " AS {c}", _LINE_ITEM_FEATURES)}, {NORMALIZED_LABEL_EXPR} AS class_label)
    FROM (SELECT *, l_returnflag AS class_label FROM lineitem))"""

PREPARED_LINE_ITEMS = f"""
SELECT l_orderkey, l_linenumber, {render_per_column("{c}", _LINE_ITEM_FEATURES)}, {label_code()}
FROM {standardize_sql(clipped(impute_medians_sql(_LINE_ITEMS, "true", _LINE_ITEM_FEATURES), "true", _LINE_ITEM_FEATURES), columns=_LINE_ITEM_FEATURES)}"""
