"""DuckDB reference queries that the tests compare with the output of the CSV jobs."""

from podsift.beans import CSV_HEADERS, FEATURE_HEADERS
from podsift.plans.cleaning_sql import (
    FEATURE_COLUMNS_SQL,
    NORMALIZED_LABEL_EXPR,
    DERIVED_PERIMETER,
    DERIVED_SOLIDITY,
    clipped,
    impute_medians_sql,
    finite,
    render_per_column,
    extract_number_sql,
)
from podsift.plans.curation_sql import flag_duplicates_and_leakage_sql
from podsift.plans.features_sql import label_code, standardize_sql

_FILE_KEYS = "delivery_id, split_name"
_IS_NUMBER = r"regexp_full_match(field, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')"
_IS_INTEGER = r"regexp_full_match(field, '\s*[+-]?[0-9]+\s*')"
_STRIPPED_LINE = (
    r"regexp_replace(line_text, if(line_no = 1, '^\x{FEFF}|\r$', '\r$'), '', 'g')"
)
_UNQUOTED_FIELD = """if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw)"""

_CELLS_CTE = f"""
WITH lines AS (
    SELECT {_FILE_KEYS}, line_no, len(string_split(text, '"')) % 2 = 1 AS is_closed,
        [{_UNQUOTED_FIELD} FOR raw IN regexp_extract_all(text || ',', '((?:"[^"]*"|[^,"])*),', 1)] AS fields
    FROM (SELECT *, {_STRIPPED_LINE} AS text FROM csv_lines) WHERE text != ''),
headers AS (SELECT {_FILE_KEYS}, fields AS names FROM lines WHERE line_no = 1),
data AS (
    SELECT *, coalesce(is_closed AND len(fields) <= len(names), false) AS is_accepted
    FROM lines LEFT JOIN headers USING ({_FILE_KEYS}) WHERE line_no > 1),
named AS (SELECT {_FILE_KEYS}, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS header_name FROM headers),
cells AS (
    SELECT {_FILE_KEYS}, line_no, names, column_no, header_name,
        if(fields[column_no] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, fields[column_no])
            AS field
    FROM data JOIN named USING ({_FILE_KEYS}) WHERE is_accepted)"""

_PIVOTED_FEATURES = ", ".join(
    f"max(number) FILTER (header_name = '{header}') AS {column}"
    for column, header in FEATURE_HEADERS.items()
)
_TYPED_CTE = f"""{_CELLS_CTE},
numbers AS (
    SELECT *, if(bool_and({_IS_NUMBER}) OVER (PARTITION BY {_FILE_KEYS}, column_no),
        {finite("TRY_CAST(field AS DOUBLE)")}, {extract_number_sql("field")}) AS number
    FROM cells WHERE column_no = list_position(names, header_name)),
typed AS (
    SELECT {_FILE_KEYS}, line_no, {_PIVOTED_FEATURES}, max(field) FILTER (header_name = 'Class') AS class_label, names
    FROM numbers GROUP BY ALL)"""

_REPAIRED = f"""(SELECT * EXCLUDE (names) REPLACE (abs(area) AS area, {NORMALIZED_LABEL_EXPR} AS class_label,
    coalesce(solidity, if('Solidity' IN names, {DERIVED_SOLIDITY}, NULL)) AS solidity,
    coalesce(perimeter, if('Perimeter' IN names, {DERIVED_PERIMETER}, NULL)) AS perimeter) FROM typed)"""
CLEANED_FILES_CTE = (
    f"{_TYPED_CTE}, cleaned AS {impute_medians_sql(_REPAIRED, _FILE_KEYS)}"
)

TYPED_ROWS = f"{_TYPED_CTE} SELECT * EXCLUDE (names) FROM typed"

COLUMN_TYPES = f"""{_CELLS_CTE},
counts AS (
    SELECT {_FILE_KEYS}, column_no, header_name, count(line_no) AS n_lines, count(line_no) - count(field) AS n_null,
        count(*) FILTER (NOT {_IS_NUMBER}) AS n_text, count(*) FILTER ({_IS_INTEGER}) AS n_whole
    FROM named LEFT JOIN cells USING ({_FILE_KEYS}, column_no, header_name) GROUP BY ALL)
SELECT {_FILE_KEYS}, column_no, header_name,
    CASE WHEN n_text > 0 THEN 'string' WHEN n_lines > 0 AND n_whole = n_lines THEN 'bigint' ELSE 'double' END
        AS inferred_type,
    n_null, n_text
FROM counts"""

CLEANED_FILES = f"{CLEANED_FILES_CTE} FROM cleaned"

_N_EMPTY_COLUMNS = " + ".join(
    f"(count({column}) = 0 AND '{header}' IN names)::INT"
    for column, header in FEATURE_HEADERS.items()
)
_N_MISSING_COLUMNS = render_per_column(
    "(NOT coalesce('{c}' IN names, false))::INT", list(CSV_HEADERS.values()), " + "
)

DELIVERY_VERDICTS = f"""{CLEANED_FILES_CTE},
expected AS (SELECT DISTINCT delivery_id, unnest(['train', 'val', 'test']) AS split_name FROM csv_lines),
present AS (SELECT DISTINCT {_FILE_KEYS}, {_N_MISSING_COLUMNS} AS n_absent FROM csv_lines LEFT JOIN headers USING ({_FILE_KEYS})),
sizes AS (SELECT {_FILE_KEYS}, count(*) FILTER (is_accepted) AS n_good, count(*) AS n_lines FROM data GROUP BY ALL),
empties AS (SELECT {_FILE_KEYS}, {_N_EMPTY_COLUMNS} AS n_empty FROM cleaned JOIN headers USING ({_FILE_KEYS}) GROUP BY {_FILE_KEYS}, names),
unseen AS (
    SELECT {_FILE_KEYS}, count(class_label) AS n_unseen
    FROM cleaned ANTI JOIN (FROM cleaned WHERE split_name = 'train') USING (delivery_id, class_label) GROUP BY ALL),
counts AS (
    SELECT {_FILE_KEYS}, n_absent IS NOT NULL AS is_present, coalesce(n_good, 0) AS n_rows,
        coalesce(n_lines - n_good, 0) AS n_quarantined, coalesce(n_absent, 0) AS n_absent_columns,
        coalesce(n_empty, 0) AS n_empty_features, coalesce(n_unseen, 0) AS n_unseen_labels
    FROM expected {render_per_column(f"LEFT JOIN {{c}} USING ({_FILE_KEYS})", ["present", "sizes", "empties", "unseen"], " ")})
SELECT *, bool_and(n_rows > 0 AND n_quarantined + n_absent_columns + n_empty_features + n_unseen_labels = 0)
    OVER (PARTITION BY delivery_id) AS delivery_ok
FROM counts"""

LINE_VERDICTS = f"""{CLEANED_FILES_CTE}
SELECT {_FILE_KEYS}, line_no, class_label,
    CASE WHEN is_kept THEN 'kept' WHEN split_name = 'train' THEN 'duplicate' ELSE 'leaked' END AS verdict,
    if(is_kept, NULL, first_id) AS first_train_line
FROM {flag_duplicates_and_leakage_sql("cleaned", "line_no", "delivery_id")}"""

SCALED_TRAIN_FILES = f"""{CLEANED_FILES_CTE}
SELECT delivery_id, line_no, {label_code("delivery_id")}, {FEATURE_COLUMNS_SQL}
FROM {standardize_sql(clipped("(FROM cleaned WHERE split_name = 'train')", "delivery_id"), "delivery_id")}"""
