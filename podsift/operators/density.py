"""Gaussian kernel density estimation (KDE), with the bandwidth set by Scott's rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from podsift.functions.sql import (
    aggregate,
    array,
    with_columns,
    select_columns,
    to_long_format,
    literal,
    quote,
    to_wide_format,
)
from podsift.operators.joins import Lookup, null_safe_join

CURVE_POINTS = 200
MARGIN_BANDWIDTHS = 3
TAIL_ERROR = 1e-11
BINS_PER_BANDWIDTH = 16


def density_curves(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    exact: bool = True,
    spreads: DataFrame | None = None,
) -> DataFrame:
    """Estimate the density on an evenly spaced grid per group and ``feature``. Constant features are omitted.

    Each value's kernel is evaluated only within its cutoff radius. Unless ``exact`` is set, values are first aggregated
    into bins much narrower than the bandwidth, which keeps the error well below 1% of the peak density. To save a scan,
    pass precomputed ``spreads``: ``n``, ``low``, ``high`` and sample ``deviation`` per group and 0-based ``_column``.
    """
    curve_keys = [*keys, "_column"]
    long_df = to_long_format(df, keys, columns).filter("_value IS NOT NULL")
    stats_aggs = {
        "n": "count(*)",
        "low": "min(_value)",
        "high": "max(_value)",
        "deviation": "stddev_samp(_value)",
    }
    grids = _fit_grids(
        aggregate(long_df, curve_keys, stats_aggs) if spreads is None else spreads,
        keys,
        columns,
    )

    def with_grid(values_df: DataFrame) -> DataFrame:
        return with_columns(
            grids.attach(values_df, "_grids"), {"grid": "_grids.by_column[_column]"}
        ).drop("_grids")

    values_df = with_columns(with_grid(long_df), {"weight": "1L"})
    if not exact:
        binned_df = with_columns(
            values_df,
            {
                "bin": f"floor((_value - grid.start) / grid.bandwidth * {BINS_PER_BANDWIDTH})"
            },
        )
        bin_aggs = {
            "_value": "max(grid.start) + avg(_value - grid.start)",
            "weight": "count(*)",
        }
        values_df = with_grid(aggregate(binned_df, [*curve_keys, "bin"], bin_aggs))

    first_idx = (
        "greatest(0, int(floor((_value - grid.reach - grid.start) / grid.step)))"
    )
    last_idx = f"least({CURVE_POINTS - 1}, int(floor((_value + grid.reach - grid.start) / grid.step)))"
    exploded_df = with_columns(
        values_df,
        {"point_no": f"explode(nvl2(grid, sequence({first_idx}, {last_idx}), NULL))"},
    )
    distances_df = with_columns(
        exploded_df,
        {"z": "(grid.start + point_no * grid.step - _value) / grid.bandwidth"},
    )
    sums_df = aggregate(
        distances_df,
        [*curve_keys, "point_no"],
        {"total": "sum(weight * exp(-0.5D * z * z))"},
    )

    curves_df = grids.facts.selectExpr(
        "*", "posexplode(by_column) AS (_column, grid)"
    ).filter("grid IS NOT NULL")
    points_df = with_columns(
        curves_df, {"point_no": f"explode(sequence(0, {CURVE_POINTS - 1}))"}
    )
    output_exprs = {
        "feature": f"{literal(columns)}[_column]",
        "point_no": "point_no",
        "x": "grid.start + point_no * grid.step",
        "density": "coalesce(total, 0D) / (grid.n * grid.bandwidth * sqrt(2 * pi()))",
        "bandwidth": "grid.bandwidth",
    }
    return select_columns(
        with_columns(
            null_safe_join(points_df, sums_df, [*curve_keys, "point_no"], "left"),
            output_exprs,
        ),
        *keys,
        *output_exprs,
    )


def _fit_grids(
    spreads: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> Lookup:
    """Build a per-group lookup of ``by_column`` grids with ``n``, ``bandwidth``, ``start``, ``step`` and ``reach``.

    The minimum value's contribution to the first grid point is a lower bound on the peak density. The kernel cutoff
    radius, ``reach``, is chosen so that the total truncation error is less than ``TAIL_ERROR`` times that bound.
    """
    non_constant_df = spreads.filter("low < high AND deviation > 0")
    grid_exprs = {
        "bandwidth": "deviation * pow(n, -0.2D)",
        "start": f"low - {MARGIN_BANDWIDTHS} * bandwidth",
        "step": f"(high + {MARGIN_BANDWIDTHS} * bandwidth - start) / {CURVE_POINTS - 1}",
        "reach": f"bandwidth * sqrt({MARGIN_BANDWIDTHS**2} + 2 * ln(n / {literal(TAIL_ERROR)}))",
        "_value": "struct(n, bandwidth, start, step, reach)",
    }
    wide_df = to_wide_format(with_columns(non_constant_df, grid_exprs), keys, columns)
    return Lookup(
        wide_df.selectExpr(
            *map(quote, keys), f"{array(map(quote, columns))} AS by_column"
        ),
        keys,
    )
