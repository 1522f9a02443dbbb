"""DuckDB reference queries that the tests compare with the output of the curation jobs."""

from podsift.plans.cleaning_sql import IMPUTED_SAMPLES, FEATURE_COLUMNS_SQL


def flag_duplicates_and_leakage_sql(
    source: str, row_id: str = "sample_id", partition_by: str = "true"
) -> str:
    """Build a subquery that adds each row's lowest matching train ID, train match count and ``is_kept`` flag."""
    duplicate_window = f"OVER (PARTITION BY {partition_by}, split_name, {FEATURE_COLUMNS_SQL}, class_label)"
    train_match_window = f"FILTER (split_name = 'train') OVER (PARTITION BY {partition_by}, {FEATURE_COLUMNS_SQL})"
    return f"""(SELECT *, coalesce(first_id = {row_id} AND split_name = 'train' OR first_id IS NULL, true) AS is_kept
        FROM (SELECT *, if(split_name = 'train', min({row_id}) {duplicate_window}, min({row_id}) {train_match_window}) AS first_id,
            if(split_name = 'train', count(*) {duplicate_window}, count(*) {train_match_window}) AS n_equal FROM {source}))"""


FLAGGED_SAMPLES = flag_duplicates_and_leakage_sql(IMPUTED_SAMPLES)
CLASS_MEANS = """coalesce(class_label, 'Unknown') AS class_label, count(*) AS n_rows, avg(area) AS mean_area,
    avg(perimeter) AS mean_perimeter, avg(solidity) AS mean_solidity"""

DUPLICATE_COUNTS = f"""
SELECT split_name, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct, sum(n - 1)::BIGINT AS n_duplicates,
    count(*) FILTER (n > 1) AS n_repeated_groups, max(n) AS largest_group
FROM (SELECT split_name, count(*) AS n FROM {IMPUTED_SAMPLES} GROUP BY split_name, {FEATURE_COLUMNS_SQL}, class_label)
GROUP BY split_name"""

DISTINCT_TRAIN_ROWS = f"""
SELECT sample_id, {FEATURE_COLUMNS_SQL}, class_label, n_equal AS n_copies FROM {FLAGGED_SAMPLES} WHERE split_name = 'train' AND is_kept"""

LEAKED_ROWS = f"""
SELECT sample_id, split_name, first_id AS first_train_id, n_equal AS n_train_matches,
    count(*) OVER (PARTITION BY split_name) AS n_leaked_in_split
FROM {FLAGGED_SAMPLES} WHERE split_name != 'train' AND NOT is_kept"""

HONEST_HOLDOUTS = f"""
SELECT sample_id, split_name, {FEATURE_COLUMNS_SQL}, class_label FROM {FLAGGED_SAMPLES} WHERE split_name != 'train' AND is_kept"""

SPLIT_SIZES = f"""
SELECT split_name, count(*) AS n_raw, count(*) FILTER (NOT is_kept AND split_name = 'train') AS n_duplicates,
    count(*) FILTER (NOT is_kept AND split_name != 'train') AS n_leaked, count(*) FILTER (is_kept) AS n_kept,
    count(class_label) FILTER (is_kept) AS n_labelled, count(DISTINCT class_label) FILTER (is_kept) AS n_classes
FROM {FLAGGED_SAMPLES} GROUP BY split_name"""

CLASS_SUMMARY = f"SELECT split_name, {CLASS_MEANS} FROM {FLAGGED_SAMPLES} WHERE is_kept GROUP BY ALL"
