"""DuckDB reference queries for the streaming tables after all input is processed. Tests compare Spark against them."""

from podsift.plans.cleaning_sql import (
    FEATURE_COLUMNS_SQL,
    NULL_FEATURE_COUNT,
    REPAIRED_SAMPLES,
    DISTINCT_SCANS,
    impute_and_clip_with_train_stats_sql,
    parse_features_sql,
    repaired,
    union_per_column,
)
from podsift.plans.curation_sql import CLASS_MEANS, flag_duplicates_and_leakage_sql
from podsift.plans.deliveries_sql import CLEANED_FILES_CTE
from podsift.plans.scoring_sql import SCORED_SCANS

DELIVERED_CLASSES = f"{CLEANED_FILES_CTE} SELECT delivery_id, split_name, {CLASS_MEANS} FROM cleaned GROUP BY ALL"

CURATED_SAMPLES = f"SELECT sample_id, split_name, class_label, {NULL_FEATURE_COUNT} AS n_gaps FROM {flag_duplicates_and_leakage_sql(REPAIRED_SAMPLES)} WHERE is_kept"

_SCANS_AND_SAMPLES = f"(SELECT *, {NULL_FEATURE_COUNT} AS n_filled FROM {repaired(DISTINCT_SCANS)} UNION ALL BY NAME FROM {REPAIRED_SAMPLES})"

CLEAN_SCANS = f"""
SELECT scan_id, scanner, scanned_at, {FEATURE_COLUMNS_SQL}, n_filled
FROM {impute_and_clip_with_train_stats_sql(_SCANS_AND_SAMPLES)} WHERE scan_id IS NOT NULL"""

ROUTED_SCANS = f"""
SELECT scan_id, lot_id, confidence, prediction, predicted_label, if(prediction = -1, 'review', 'sorted') AS route
FROM {SCORED_SCANS}"""

HOURLY_REJECTIONS = f"""
SELECT scanner, to_timestamp(floor(epoch(coalesce(scanned_at, received_at)) / 3600) * 3600) AS hour_start,
    count(*) AS n_scans, count(*) FILTER (prediction = -1) AS n_rejected, avg((prediction = -1)::INT) AS rejection_rate,
    avg(confidence) AS mean_confidence
FROM {SCORED_SCANS} GROUP BY ALL"""

FEATURE_PROFILE = f"WITH scans AS {parse_features_sql(DISTINCT_SCANS)} " + union_per_column(
    """
SELECT scanner, '{c}' AS feature, count({c}) AS n_values, count(*) - count({c}) AS n_missing, avg({c}) AS mean_value,
    stddev_samp({c}) AS std_value, min({c}) AS min_value, max({c}) AS max_value
FROM scans GROUP BY scanner"""
)
