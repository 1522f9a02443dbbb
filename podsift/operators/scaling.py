"""Clipping and standardization, fitted per group or globally in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from podsift.functions.numeric import clamp
from podsift.functions.sql import aggregate_columns, literal, struct
from podsift.operators.joins import Lookup

# Floating-point error can make a constant column's mean differ from its value. Comparing min and max is exact.
_IS_NON_CONSTANT = "min({c}) < max({c})"


def fit_clip_bounds(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), sigmas: float = 3.0
) -> Lookup:
    """Compute ``low`` and ``high`` as mean +/- ``sigmas`` sample standard deviations; null for constant columns."""
    margin_expr = f"{literal(sigmas)} * stddev_samp({{c}})"
    bounds_expr = struct(
        {"low": f"avg({{c}}) - {margin_expr}", "high": f"avg({{c}}) + {margin_expr}"}
    )
    return Lookup(
        aggregate_columns(
            df, keys, columns, f"IF({_IS_NON_CONSTANT}, {bounds_expr}, NULL)"
        ),
        keys,
    )


def clip(df: DataFrame, bounds: Lookup) -> DataFrame:
    """Clip each value to its group's bounds."""
    return bounds.rewrite(df, clamp("{c}", "{fact}.low", "{fact}.high"))


def clip_sigma(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Clip values to three standard deviations around the group mean. Outliers are included when fitting the bounds."""
    return clip(df, fit_clip_bounds(df, columns, keys))


def fit_scaling(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> Lookup:
    """Compute each column's ``mean`` and ``scale`` (population standard deviation, or 1 for a constant column)."""
    stats_expr = struct(
        {
            "mean": f"IF({_IS_NON_CONSTANT}, avg({{c}}), min({{c}}))",
            "scale": f"IF({_IS_NON_CONSTANT}, stddev_pop({{c}}), 1D)",
        }
    )
    return Lookup(aggregate_columns(df, keys, columns, stats_expr), keys)


def standardize(df: DataFrame, scaling: Lookup) -> DataFrame:
    """Center and scale each value using its group's statistics."""
    return scaling.rewrite(df, "try_divide({c} - {fact}.mean, {fact}.scale)")
