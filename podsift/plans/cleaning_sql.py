"""DuckDB reference queries that the tests compare with the output of the cleaning jobs."""

from collections.abc import Sequence

from podsift.beans import FEATURES, LABEL_TYPOS


def render_per_column(
    template: str, columns: Sequence[str] = FEATURES, separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``{c}`` with the column name, and join the results."""
    return separator.join(template.replace("{c}", name) for name in columns)


def union_per_column(template: str, columns: Sequence[str] = FEATURES) -> str:
    """Render a query template for each column and combine the queries with UNION ALL."""
    return render_per_column(template, columns, " UNION ALL ")


def finite(expr: str) -> str:
    """Build SQL that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def extract_number_sql(expr: str) -> str:
    """Build SQL that strips non-numeric characters from a string and parses the rest as a finite number or null."""
    return finite(f"TRY_CAST(regexp_replace({expr}, '[^0-9.-]', '', 'g') AS DOUBLE)")


def parse_features_sql(source: str) -> str:
    """Build a subquery that converts every feature to a finite number or null."""
    numeric_exprs = render_per_column(
        finite("{c}::DOUBLE") + " AS {c}", NUMERIC_FEATURES
    )
    return f"(SELECT * REPLACE ({numeric_exprs}, {render_per_column(extract_number_sql('{c}') + ' AS {c}', TEXT_FEATURES)}) FROM {source})"


def repaired(source: str) -> str:
    """Build a subquery that parses features, fixes negative areas and derives missing solidity and perimeter."""
    return f"""(SELECT * REPLACE (abs(area) AS area, coalesce(solidity, {DERIVED_SOLIDITY}) AS solidity,
        coalesce(perimeter, {DERIVED_PERIMETER}) AS perimeter) FROM {parse_features_sql(source)})"""


def impute_medians_sql(
    source: str, partition_by: str, columns: Sequence[str] = FEATURES
) -> str:
    """Build a subquery that imputes nulls with the group median."""
    fill_exprs = render_per_column(
        f"coalesce({{c}}, median({{c}}) OVER (PARTITION BY {partition_by})) AS {{c}}",
        columns,
    )
    return f"(SELECT * REPLACE ({fill_exprs}) FROM {source})"


def clipped(
    source: str,
    partition_by: str,
    columns: Sequence[str] = FEATURES,
    among: str = "true",
) -> str:
    """Build a subquery that clips values to three sample standard deviations around the group mean.

    The bounds are computed from the rows matching the ``among`` predicate.
    """
    window_clause = f"FILTER ({among}) OVER (PARTITION BY {partition_by})"
    low, high = (
        f"avg({{c}}) {window_clause} {sign} 3 * stddev_samp({{c}}) {window_clause}"
        for sign in "-+"
    )
    clip_expr = f"""CASE WHEN min({{c}}) {window_clause} = max({{c}}) {window_clause} THEN {{c}}
        WHEN {{c}} < {low} THEN {low} WHEN {{c}} > {high} THEN {high} ELSE {{c}} END AS {{c}}"""
    return f"(SELECT * REPLACE ({render_per_column(clip_expr, columns)}) FROM {source})"


TEXT_FEATURES = ("solidity", "compactness")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)
FEATURE_COLUMNS_SQL = render_per_column("{c}")
NULL_FEATURE_COUNT = f"({render_per_column('({c} IS NULL)::INT', separator=' + ')})"
DERIVED_SOLIDITY = finite("abs(area) / nullif(convex_area, 0)")
_SQUARED_PERIMETER = "4 * pi() * abs(area) / nullif(roundness, 0)"
DERIVED_PERIMETER = finite(
    f"sqrt(CASE WHEN {_SQUARED_PERIMETER} >= 0 THEN {_SQUARED_PERIMETER} END)"
)

_TRIMMED_LABEL = (
    r"regexp_replace(class_label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"
)
# DuckDB uppercases characters one-to-one, whereas Unicode full case mapping expands the sharp s to "SS".
_UPPERCASED_LABEL = f"upper(replace({_TRIMMED_LABEL}, chr(223), 'SS'))"
_LABEL_TYPO_CASES = " ".join(
    f"WHEN '{typo}' THEN '{correction}'" for typo, correction in LABEL_TYPOS.items()
)
NORMALIZED_LABEL_EXPR = f"CASE {_UPPERCASED_LABEL} WHEN '' THEN NULL {_LABEL_TYPO_CASES} ELSE {_UPPERCASED_LABEL} END"

LABEL_NORMALIZED_SAMPLES = (
    f"(SELECT * REPLACE ({NORMALIZED_LABEL_EXPR} AS class_label) FROM shape_samples)"
)
REPAIRED_SAMPLES = repaired(LABEL_NORMALIZED_SAMPLES)
IMPUTED_SAMPLES = impute_medians_sql(REPAIRED_SAMPLES, "split_name")
DISTINCT_SCANS = "(SELECT DISTINCT * FROM belt_scans)"

CLEAN_SAMPLES = f"SELECT sample_id, split_name, {FEATURE_COLUMNS_SQL}, class_label FROM {IMPUTED_SAMPLES}"

NORMALIZED_LABELS = f"""
SELECT sample_id, clean AS class_label, coalesce(clean, 'Unknown') AS display_label,
    clean IS DISTINCT FROM typed AS was_changed
FROM (SELECT sample_id, class_label AS typed, {NORMALIZED_LABEL_EXPR} AS clean FROM shape_samples)"""

PARSED_NUMBERS = (
    f"SELECT scan_id, solidity, compactness FROM {parse_features_sql(DISTINCT_SCANS)}"
)

REPAIRED_FEATURES = f"""
SELECT sample_id, after.area, after.solidity, after.perimeter, coalesce(before.area < 0, false) AS area_flipped,
    {render_per_column("before.{c} IS NULL AND after.{c} IS NOT NULL AS {c}_rebuilt", ["solidity", "perimeter"])}
FROM {parse_features_sql("shape_samples")} before JOIN {REPAIRED_SAMPLES} after USING (sample_id)"""

SPLIT_MEDIANS = f"WITH repaired AS {REPAIRED_SAMPLES} " + union_per_column("""
SELECT split_name, '{c}' AS feature, count({c}) AS n_present, count(*) - count({c}) AS n_gaps,
    median({c}) AS fill_value
FROM repaired GROUP BY split_name""")

LOT_FILLED_CELLS = f"""
WITH repaired AS {REPAIRED_SAMPLES},
cells AS ({union_per_column("SELECT sample_id, split_name, lot_id, '{c}' AS feature, {c} AS value FROM repaired")}),
offers AS (
    SELECT *, median(value) FILTER (lot_id IS NOT NULL) OVER (PARTITION BY split_name, lot_id, feature) AS of_lot,
        median(value) OVER (PARTITION BY split_name, feature) AS of_split
    FROM cells)
SELECT sample_id, feature, coalesce(of_lot, of_split) AS fill_value,
    CASE WHEN of_lot IS NOT NULL THEN 'lot' WHEN of_split IS NOT NULL THEN 'split' ELSE 'none' END AS fill_source
FROM offers WHERE value IS NULL"""

CLIPPED_SAMPLES = f"""
WITH cleaned AS {IMPUTED_SAMPLES}
SELECT sample_id, after.split_name, {render_per_column("after.{c}")},
    {render_per_column("coalesce(after.{c} != cleaned.{c}, false)::INT", separator=" + ")} AS n_clipped
FROM cleaned JOIN {clipped("cleaned", "split_name")} after USING (sample_id)"""


def impute_and_clip_with_train_stats_sql(source: str) -> str:
    """Build a subquery that imputes and clips repaired rows using statistics from their train split."""
    fill_exprs = render_per_column(
        "coalesce({c}, median({c}) FILTER (split_name = 'train') OVER ()) AS {c}"
    )
    return clipped(
        f"(SELECT * REPLACE ({fill_exprs}) FROM {source})",
        "true",
        among="split_name = 'train'",
    )


TRAIN_CLEANED_SAMPLES = f"SELECT sample_id, split_name, {FEATURE_COLUMNS_SQL} FROM {impute_and_clip_with_train_stats_sql(REPAIRED_SAMPLES)}"

REPAIR_AUDIT = (
    f"WITH p AS {parse_features_sql('shape_samples')}, r AS {REPAIRED_SAMPLES}, f AS {IMPUTED_SAMPLES} "
    + union_per_column("""
SELECT p.split_name, '{c}' AS feature, count(*) FILTER (p.{c} = r.{c}) AS n_kept,
    count(*) FILTER (p.{c} != r.{c}) AS n_sign_fixed, count(r.{c}) FILTER (p.{c} IS NULL) AS n_rebuilt,
    count(f.{c}) FILTER (r.{c} IS NULL) AS n_median_filled, count(*) FILTER (f.{c} IS NULL) AS n_unfilled
FROM p JOIN r USING (sample_id) JOIN f USING (sample_id) GROUP BY p.split_name""")
)
