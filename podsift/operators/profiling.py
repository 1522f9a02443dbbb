"""Descriptive statistics for raw or cleaned data.

Operators with a ``weight`` parameter also accept pre-aggregated input, where the weight is the source row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from podsift.functions.sql import (
    aggregate,
    array,
    with_columns,
    column_expressions,
    select_columns,
    to_long_format,
    literal,
    melt,
    quote,
)
from podsift.layout import Layout
from podsift.operators.cleaning import normalize_labels
from podsift.operators.joins import attach, null_safe_join
from podsift.operators.labels import MAX_MODEL_CLASSES, assign_label_codes
from podsift.operators.projection import FeatureSpace, Moments
from podsift.operators.quantiles import compute_quantiles
from podsift.runtime.scratch import collect_or_checkpoint, pin, stage
from podsift.runtime.session import create_small_df

QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5
EXPLAINED_VARIANCE_TARGET = 0.95


def get_numeric_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` that have a numeric type."""
    return [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]


def missing_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Count nulls and NaNs per group and column, omitting zero counts. Non-null strings never count as missing."""
    float_columns = [
        name
        for name, type_name in df.dtypes
        if name in columns and type_name in ("double", "float")
    ]
    is_missing = column_expressions(columns, "{c} IS NULL") | column_expressions(
        float_columns, "{c} IS NULL OR isnan({c})"
    )
    count_exprs = {
        name: f"sum(IF({condition}, {weight}, 0L))"
        for name, condition in is_missing.items()
    }
    counts_df = aggregate(df, keys, {"n_rows": f"sum({weight})", **count_exprs})
    long_df = melt(
        counts_df, [*keys, "n_rows"], column_expressions(columns, "{c}"), "column_name"
    ).filter("value > 0")
    return select_columns(
        long_df.withColumnRenamed("value", "n_missing"),
        *keys,
        "column_name",
        "n_missing",
        "n_rows",
    )


def label_spellings(
    df: DataFrame, keys: Sequence[str], layout: Layout, weight: str = "1L"
) -> DataFrame:
    """Return each raw label spelling and its normalized label, with the group's distinct spelling and class counts."""
    label = quote(layout.label)
    raw_counts_df = aggregate(
        df.filter(f"{label} IS NOT NULL"),
        [*keys, layout.label],
        {"n_rows": f"sum({weight})"},
    )
    spellings_df = pin(
        normalize_labels(
            with_columns(raw_counts_df, {"raw_label": label}),
            layout.label,
            layout.respellings,
        )
    )
    totals_df = aggregate(
        spellings_df,
        keys,
        {"n_spellings": "count(*)", "n_classes": f"count(DISTINCT {label})"},
    )
    joined_df = attach(spellings_df, totals_df, keys, "_totals")
    return joined_df.select(
        *map(quote, keys), "raw_label", label, "n_rows", "_totals.*"
    )


def token_pollution(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    row_id: str,
    token: str,
    weight: str = "1L",
    n_examples: int = 5,
) -> DataFrame:
    """Count values containing ``token`` per group and text column, with the first distinct examples by row ID."""
    group_keys = [*keys, "column_name"]
    match_exprs = column_expressions(
        columns, f"IF(contains({{c}}, {literal(token)}), string({{c}}), NULL)"
    )
    long_df = melt(
        with_columns(df, {"_weight": weight}),
        [*keys, row_id, "_weight"],
        match_exprs,
        "column_name",
    )
    value_counts_df = pin(
        aggregate(
            long_df,
            [*group_keys, "value"],
            {"n_rows": "sum(_weight)", "first_id": f"min({quote(row_id)})"},
        )
    )
    match_counts_df = aggregate(
        value_counts_df, group_keys, {"n_polluted": "sum(IF(value IS NULL, 0, n_rows))"}
    )
    # Spark applies the top-N limit within each partition before shuffling for this window.
    row_number = F.row_number().over(
        Window.partitionBy(*map(quote, group_keys)).orderBy("first_id", "value")
    )
    examples_df = (
        value_counts_df.filter("value IS NOT NULL")
        .withColumn("place", row_number)
        .filter(f"place <= {n_examples}")
    )
    example_exprs = {
        f"example_{n}": f"max(IF(place = {n}, value, NULL))"
        for n in range(1, n_examples + 1)
    }
    return null_safe_join(
        match_counts_df,
        aggregate(examples_df, group_keys, example_exprs),
        group_keys,
        "left",
    )


def class_balance(
    df: DataFrame, keys: Sequence[str], label: str, weight: str = "1L"
) -> DataFrame:
    """Return each label's row count, proportion of labelled rows and rank in label sort order, per group."""
    labelled_count_expr = f"sum(IF({quote(label)} IS NULL, 0L, {weight}))"
    counts_df = collect_or_checkpoint(
        aggregate(df, [*keys, label], {"n_rows": labelled_count_expr}),
        MAX_MODEL_CLASSES,
    )
    ranked_df = attach(
        assign_label_codes(counts_df, label, keys),
        aggregate(counts_df, keys, {"n": "sum(n_rows)"}),
        keys,
        "_group",
    )
    proportions_df = with_columns(
        ranked_df, {"split_share": "n_rows / _group.n", "label_rank": "label_code + 1"}
    )
    return proportions_df.drop("_group", "label_code")


def outlier_bound_exprs(q1: str = "q1", q3: str = "q3") -> dict[str, str]:
    """Build SQL expressions for the IQR outlier bounds, ``low_fence`` and ``high_fence``."""
    margin_expr = f"{literal(IQR_MULTIPLIER)} * ({q3} - {q1})"
    return {"low_fence": f"{q1} - {margin_expr}", "high_fence": f"{q3} + {margin_expr}"}


def unpivot_with_outlier_bounds(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rank_error: float = 0.0,
    carried: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Unpivot non-null values to (``feature``, ``value``) rows with their group's quartiles and outlier bounds."""
    quartiles_df = compute_quantiles(df, keys, columns, QUARTILES, rank_error, sizes)
    quartile_arrays_df = quartiles_df.selectExpr(
        *map(quote, keys), f"{array(map(quote, columns))} AS by_column"
    )
    long_df = to_long_format(
        attach(df, quartile_arrays_df, keys, "_quartiles"),
        [*carried, *keys, "_quartiles"],
        columns,
    )
    values_df = long_df.filter("_value IS NOT NULL").selectExpr(
        *map(quote, [*carried, *keys]),
        f"{literal(columns)}[_column] AS feature",
        "_value AS value",
        *(
            f"_quartiles.by_column[_column][{index}] AS q{index + 1}"
            for index in range(3)
        ),
    )
    return with_columns(values_df, outlier_bound_exprs())


def box_statistics(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the value count, quartiles, whiskers and outlier counts per group and feature.

    ``long_df`` is the output of :func:`unpivot_with_outlier_bounds`.
    """
    agg_exprs = {
        "n_values": "count(*)",
        **column_expressions(["q1", "q2", "q3"], "max({c})"),
        "whisker_low": "least(min(value) FILTER (WHERE value >= low_fence), max(q1))",
        "whisker_high": "greatest(max(value) FILTER (WHERE value <= high_fence), max(q3))",
        "n_below": "count_if(value < low_fence)",
        "n_above": "count_if(value > high_fence)",
    }
    return aggregate(long_df, [*keys, "feature"], agg_exprs)


def outlier_counts(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the value count, quartiles and total outlier count per group and feature.

    ``long_df`` is the output of :func:`unpivot_with_outlier_bounds`.
    """
    counts_df = with_columns(
        box_statistics(long_df, keys), {"n_outliers": "n_below + n_above"}
    )
    return select_columns(
        counts_df, *keys, "feature", "n_values", "q1", "q2", "q3", "n_outliers"
    )


def compute_box_stats_and_outliers(
    long_df: DataFrame, keys: Sequence[str], row_id: str
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`box_statistics` and the values strictly outside the outlier bounds.

    Each outlier forms its own group in a partial aggregation, so one scan produces both results.
    """
    outlier_key_exprs = column_expressions(
        [row_id], "IF(value < low_fence OR value > high_fence, {c}, NULL)"
    )
    outlier_key_exprs["outlier"] = (
        "IF(value < low_fence OR value > high_fence, value, NULL)"
    )
    partial_stats_df = stage(
        box_statistics(
            with_columns(long_df, outlier_key_exprs), [*keys, *outlier_key_exprs]
        )
    )
    merge_exprs = {
        "n_rows": "sum(n_values)",
        **column_expressions(["q1", "q2", "q3", "whisker_low"], "min({c})"),
        "whisker_high": "max(whisker_high)",
        **column_expressions(["n_below", "n_above"], "sum({c})"),
    }
    outliers_df = with_columns(
        partial_stats_df.filter("outlier IS NOT NULL"),
        {"value": "outlier", **outlier_bound_exprs()},
    )
    return aggregate(partial_stats_df, [*keys, "feature"], merge_exprs), select_columns(
        outliers_df, row_id, *keys, "feature", "value", *outlier_bound_exprs()
    )


def build_correlation_table(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return Pearson's r for each ordered pair of columns, or null if either is constant or has missing values."""
    pairs = [
        (feature_a, feature_b, None if math.isnan(r) else r)
        for feature_a, row in zip(moments.columns, moments.correlations().tolist())
        for feature_b, r in zip(moments.columns, row)
    ]
    return create_small_df(
        spark, pairs, "feature_a string, feature_b string, pearson_r double"
    )


def variance_shares(spaces_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute explained variance ratios per group and component from the ``variances`` column.

    Each row also includes the cumulative ratio and whether it reaches ``EXPLAINED_VARIANCE_TARGET``.
    """
    cumsum_template = (
        "aggregate(slice(variances, 1, {}), 0D, (total, part) -> total + part)"
    )
    total_expr = cumsum_template.format("size(variances)")
    return spaces_df.selectExpr(
        *map(quote, keys), "variances", "posexplode(variances) AS (index, variance)"
    ).selectExpr(
        *map(quote, keys),
        "index + 1 AS component",
        f"try_divide(variance, {total_expr}) AS variance_share",
        f"try_divide({cumsum_template.format('index + 1')}, {total_expr}) AS cumulative_share",
        f"cumulative_share >= {literal(EXPLAINED_VARIANCE_TARGET)} AS reaches_95",
    )


def build_pca_loadings_table(spark: SparkSession, space: FeatureSpace) -> DataFrame:
    """Return the feature loadings and variance of each retained principal component."""
    loadings = [
        (component, feature, loading, variance)
        for component, (axis, variance) in enumerate(
            zip(space.axes, space.variances), start=1
        )
        for feature, loading in zip(space.features, axis)
    ]
    return create_small_df(
        spark,
        loadings,
        "component int, feature string, loading double, component_variance double",
    )
