"""Clean labels and features with row-level repairs, followed by median imputation."""

from collections.abc import Mapping, Sequence
from itertools import compress

from pyspark.sql import DataFrame

from podsift.functions.numeric import finite
from podsift.functions.sql import (
    aggregate,
    with_columns,
    column_expressions,
    literal,
    melt,
    quote,
    struct,
)
from podsift.functions.text import replace_values, extract_number, strip, upper_case
from podsift.layout import SPLIT, DataError, Formula, Layout
from podsift.operators.joins import Lookup
from podsift.operators.quantiles import medians


def normalize_labels(
    df: DataFrame, label: str, corrections: Mapping[str, str]
) -> DataFrame:
    """Strip and upper-case the label and correct known typos. A blank label becomes null."""
    normalized_df = with_columns(
        with_columns(df, column_expressions([label], strip("{c}"))),
        column_expressions([label], upper_case("{c}")),
    )
    return with_columns(
        normalized_df, {label: replace_values(quote(label), {"": None, **corrections})}
    )


def parse_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the columns to double. Placeholders, unparseable strings, NaN and infinities become null."""
    dtypes = dict(df.dtypes)
    cast_exprs = {
        name: (
            extract_number(quote(name))
            if dtypes[name] == "string"
            else f"double({quote(name)})"
        )
        for name in columns
    }
    return with_columns(
        with_columns(df, cast_exprs), column_expressions(columns, finite("{c}"))
    )


def repair_sign(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Take the absolute value of columns that must be non-negative."""
    return with_columns(df, column_expressions(columns, "abs({c})"))


def fill_from_formula(
    df: DataFrame, formula: Formula, condition: str = "true"
) -> DataFrame:
    """Fill nulls in the formula's target column where ``condition`` holds. Non-finite results stay null."""
    fill_expr = f"IF({condition}, {finite(formula.expression)}, NULL)"
    return with_columns(
        df, {formula.target: f"coalesce({quote(formula.target)}, {fill_expr})"}
    )


def repair_rows(
    df: DataFrame, layout: Layout, missing_col: str | None = None
) -> DataFrame:
    """Apply all row-level repairs. These are stateless, so they also work on streaming DataFrames.

    Rules that reference missing columns are skipped. When source files have different headers, ``missing_col``
    names an array column that lists the features missing from each row's file; those are not filled from formulas.
    """
    columns = set(df.columns)
    if layout.label in columns:
        df = normalize_labels(df, layout.label, layout.respellings)
    df = parse_numeric(df, [name for name in layout.features if name in columns])
    df = repair_sign(df, [name for name in layout.non_negative if name in columns])
    for formula in layout.formulas:
        if columns.issuperset([formula.target, *formula.inputs]):
            is_in_source = (
                f"NOT array_contains({missing_col}, {literal(formula.target)})"
                if missing_col
                else "true"
            )
            df = fill_from_formula(df, formula, is_in_source)
    return df


def fit_medians(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> Lookup:
    """Build a lookup of each column's per-group median for imputation."""
    return Lookup(medians(df, keys, columns), keys)


def fill_nulls(df: DataFrame, fill_values: Lookup) -> DataFrame:
    """Replace nulls with their group's fill value."""
    return fill_values.rewrite(df, "coalesce({c}, {fact})")


def require_fill_values(fill_values: Lookup) -> None:
    """Raise ``DataError``, listing the affected features, if any group has a null fill value."""
    missing_df = fill_values.facts.filter(
        " OR ".join(column_expressions(fill_values.columns, "{c} IS NULL").values())
    )
    if not missing_df.isEmpty():
        has_nulls = aggregate(
            missing_df,
            [],
            column_expressions(fill_values.columns, "bool_or({c} IS NULL)"),
        ).first()
        names = ", ".join(compress(fill_values.columns, has_nulls))
        raise DataError(f"features without any value in some split: {names}")


def clean_table(
    df: DataFrame,
    layout: Layout,
    keys: Sequence[str] = (SPLIT,),
    complete: bool = False,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Apply row-level repairs, then impute the remaining nulls with the exact per-group median.

    A feature that is entirely null in a group stays null, or raises ``DataError`` if ``complete`` is set. ``only``
    restricts imputation to the given features.
    """
    repaired_df = repair_rows(df, layout)
    fill_values = fit_medians(
        repaired_df,
        [name for name in only or layout.features if name in df.columns],
        keys,
    )
    if complete and (keys or not df.isEmpty()):
        require_fill_values(fill_values)
    return fill_nulls(repaired_df, fill_values)


def audit_repairs(
    raw_df: DataFrame, layout: Layout, keys: Sequence[str] = (SPLIT,)
) -> DataFrame:
    """Count the unchanged, sign-corrected, recomputed, median-imputed and unfilled values per group and feature."""
    features = layout.features
    parsed_df = with_columns(
        parse_numeric(raw_df, features),
        {"_read": struct(column_expressions(features, "{c}"))},
    )
    agg_expr = struct(
        {
            "read": "count(_read.{c})",
            "flipped": "count_if(_read.{c} != {c})",
            "repaired": "count({c})",
        }
    )
    counts_df = aggregate(
        repair_rows(parsed_df, layout),
        keys,
        {"n_rows": "count(*)", **column_expressions(features, agg_expr)},
    )
    return melt(
        counts_df, [*keys, "n_rows"], column_expressions(features, "{c}")
    ).selectExpr(
        *map(quote, keys),
        "feature",
        "value.read - value.flipped AS n_kept",
        "value.flipped AS n_sign_fixed",
        "value.repaired - value.read AS n_rebuilt",
        "IF(value.repaired > 0, n_rows - value.repaired, 0) AS n_median_filled",
        "IF(value.repaired > 0, 0, n_rows) AS n_unfilled",
    )
