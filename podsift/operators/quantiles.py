"""Exact and approximate quantiles for groups of any size. Approximate quantiles use a sketch and a single scan.

Spark's ``percentile`` holds every distinct value of a group in one buffer. To limit memory use, exact quantiles are
computed by counting the rows in each group first and choosing a strategy based on size:

- Small groups are sorted in a single buffer.
- Medium groups are split by column, and each column's values are shuffled as packed doubles and sorted separately.
- Very large groups are reduced to a histogram to locate the bins containing the target ranks. Only those bins are
  refined, at increasing precision, until few values remain. Every other bin is represented by one weighted value.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from podsift.functions.numeric import clamp
from podsift.functions.sql import (
    aggregate,
    array,
    rename_by_position,
    with_columns,
    column_expressions,
    select_columns,
    to_long_format,
    literal,
    quote,
    quote_all,
    to_wide_format,
)
from podsift.operators.joins import join_on
from podsift.runtime.limits import MAX_SORTED_COLUMN_ROWS, MAX_SORTED_GROUP_ROWS
from podsift.runtime.scratch import pin, stage

APPROX_RANK_ERROR = 0.001
SKETCHES_PER_CORE = 4

# Number of significant bits used for binning at each refinement level. A double has 53.
_BIN_PRECISIONS = (12, 24, 36, 46)
# Once this fraction of groups is large, using one strategy for all groups is cheaper than scanning small ones separately.
_LARGE_GROUP_SHARE_THRESHOLD = 0.25


def compute_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute an array of quantiles, one per probability, for each group and column.

    Values must be finite; nulls are ignored. Quantiles are exact and linearly interpolated unless ``rank_error``, the
    allowed error as a fraction of the group size, is nonzero. Pass precomputed group ``sizes`` (the key columns and
    ``n_rows``) to skip the counting scan.
    """
    rows = with_columns(
        select_columns(rows, *keys, *columns),
        column_expressions(columns, "double({c})"),
    )
    if rank_error:
        return aggregate(
            coalesce_for_sketching(rows),
            keys,
            column_expressions(
                columns, approx_quantiles_expr("{c}", probabilities, rank_error)
            ),
        )
    spark = rows.sparkSession
    sizes = aggregate(rows, keys, {"n_rows": "count(*)"}) if sizes is None else sizes
    is_large = f"n_rows > {MAX_SORTED_GROUP_ROWS.of(spark)}"
    large_group_share, max_group_size = sizes.selectExpr(
        f"avg(int({is_large}))", "max(n_rows)"
    ).first()
    if not large_group_share:
        return _quantiles_by_group_sort(rows, keys, columns, probabilities)
    large_group_strategy = (
        _quantiles_by_column_sort
        if max_group_size <= MAX_SORTED_COLUMN_ROWS.of(spark)
        else _quantiles_by_bin_refinement
    )
    if large_group_share >= _LARGE_GROUP_SHARE_THRESHOLD:
        return large_group_strategy(rows, keys, columns, probabilities)
    large_groups_df = pin(select_columns(sizes.filter(is_large), *keys))
    return _quantiles_by_group_sort(
        join_on(rows, large_groups_df, keys, "left_anti"), keys, columns, probabilities
    ).unionByName(
        large_group_strategy(
            join_on(rows, large_groups_df, keys, "left_semi"),
            keys,
            columns,
            probabilities,
        )
    )


def medians(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the exact median of each column per group, or null if all its values are null."""
    return with_columns(
        compute_quantiles(rows, keys, columns, [0.5], sizes=sizes),
        column_expressions(columns, "{c}[0]"),
    )


def approx_quantiles_expr(
    value_expr: str, probabilities: Sequence[float], rank_error: float
) -> str:
    """Build a ``percentile_approx`` expression whose mergeable sketch has half the allowed ``rank_error``."""
    return f"percentile_approx({value_expr}, {literal(probabilities)}, {math.ceil(2 / rank_error)})"


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce to a few partitions per core, capping the sketches merged per group regardless of table size."""
    return rows.coalesce(
        SKETCHES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )


def _quantiles_by_group_sort(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    sorted_df = aggregate(
        rows, keys, column_expressions(columns, "sort_array(collect_list({c}))")
    )
    ranks_expr = array(f"{literal(p)} * (size({{c}}) - 1)" for p in probabilities)
    lower = "get({c}, int(floor(rank)))"
    upper = "get({c}, int(ceil(rank)))"
    fraction = "(rank - floor(rank))"
    interpolation_expr = f"IF({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"
    return with_columns(
        sorted_df,
        column_expressions(
            columns, f"transform({ranks_expr}, rank -> {interpolation_expr})"
        ),
    )


def _quantiles_by_column_sort(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    packed_schema = with_columns(
        rows, column_expressions(columns, "binary(NULL)")
    ).schema
    packed_df = to_long_format(
        rename_by_position(rows).mapInArrow(
            partial(_pack_groups, len(keys)), packed_schema
        ),
        keys,
        columns,
    )
    output_schema = with_columns(
        packed_df, {"_value": "CAST(NULL AS array<double>)"}
    ).schema.toNullable()
    groups = packed_df.groupBy(*map(quote, keys), "_column")
    return to_wide_format(
        groups.applyInArrow(
            lambda table: _compute_column_quantiles(table, probabilities), output_schema
        ),
        keys,
        columns,
    )


def _compute_column_quantiles(
    packed_table: pa.Table, probabilities: Sequence[float]
) -> pa.Table:
    """Compute one column's quantiles from its packed values.

    Values are copied once and sorted in place. The result holds no references to the packed input buffers.
    """
    values = np.empty(pc.sum(pc.binary_length(packed_table["_value"])).as_py() // 8)
    offset = 0
    for chunk in packed_table["_value"]:
        chunk_values = np.frombuffer(chunk.as_buffer())
        valid_values = chunk_values[~np.isnan(chunk_values)]
        values[offset : offset + len(valid_values)] = valid_values
        offset += len(valid_values)
    values[:offset].sort()
    quantiles = pa.array(
        [interpolate_quantiles(values[:offset], probabilities)], pa.list_(pa.float64())
    )
    return (
        packed_table.drop_columns("_value").take([0]).append_column("_value", quantiles)
    )


def _pack_groups(
    n_keys: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each batch by its first ``n_keys`` columns, packing each remaining column into one binary value per group."""
    for batch in batches:
        keys, columns = batch.column_names[:n_keys], batch.column_names[n_keys:]
        # Arrow's list aggregation requires at least one grouping key, so always add a constant key.
        groups = (
            pa.table(batch)
            .append_column("all", pa.repeat(0, len(batch)))
            .group_by([*keys, "all"], False)
        )
        for grouped_batch in groups.aggregate(
            [(name, "list") for name in columns]
        ).to_batches():
            packed_columns = (
                _serialize_double_lists(grouped_batch[f"{name}_list"])
                for name in columns
            )
            yield pa.record_batch(
                [*grouped_batch.select(keys).columns, *packed_columns],
                names=batch.column_names,
            )


def _serialize_double_lists(lists: pa.ListArray) -> pa.Array:
    """Serialize each list of doubles to bytes, encoding nulls as NaN."""
    byte_offsets = lists.offsets.to_numpy() * 8
    values = lists.values.to_numpy(zero_copy_only=False)
    return pa.Array.from_buffers(
        pa.binary(),
        len(lists),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def interpolate_quantiles(
    sorted_values: np.ndarray, probabilities: Sequence[float]
) -> np.ndarray | None:
    """Return linearly interpolated quantiles of a sorted array, or None if it is empty."""
    if not len(sorted_values):
        return None
    ranks = np.multiply(probabilities, len(sorted_values) - 1)
    lower = sorted_values[ranks.astype(int)]
    upper = sorted_values[np.ceil(ranks).astype(int)]
    fraction = ranks % 1
    return np.where(lower == upper, lower, (1 - fraction) * lower + fraction * upper)


def _quantiles_by_bin_refinement(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    group_keys = [*keys, "_column"]
    bin_size_limit = MAX_SORTED_GROUP_ROWS.of(rows.sparkSession)
    values_df = with_columns(to_long_format(rows, keys, columns), {"_weight": "1L"})
    resolved_bin_dfs = []
    for level, precision in enumerate(_BIN_PRECISIONS):
        binned_df = with_columns(
            stage(values_df) if level else values_df,
            {"_bin": _round_to_bits_expr("_value", precision)},
        )
        agg_exprs = {
            "_value": "min(_value)",
            "_weight": "sum(_weight)",
            "_n_rows": "count(*)",
        }
        bins_df = aggregate(
            binned_df,
            [*group_keys, "_bin"],
            agg_exprs | {"_is_mixed": "min(_value) < max(_value)"},
        )
        bins_df = pin(
            _flag_bins_to_refine(
                reduce(DataFrame.unionByName, resolved_bin_dfs, bins_df),
                group_keys,
                probabilities,
            )
        )
        resolved_bin_dfs = [
            with_columns(
                bins_df.filter("NOT _is_open").drop("_is_open"), {"_is_mixed": "false"}
            )
        ]
        largest_bin_size = (
            bins_df.filter("_is_open").selectExpr("max(_n_rows)").first()[0]
        )
        if largest_bin_size is None:
            values_df = values_df.limit(0)
            break
        candidates_df = join_on(
            binned_df,
            select_columns(bins_df.filter("_is_open"), *group_keys, "_bin"),
            [*group_keys, "_bin"],
            "left_semi",
        )
        values_df = aggregate(
            candidates_df, [*group_keys, "_value"], {"_weight": "sum(_weight)"}
        )
        if largest_bin_size <= bin_size_limit:
            break
    weighted_df = select_columns(resolved_bin_dfs[0], *values_df.columns).union(
        values_df
    )
    quantiles_df = aggregate(
        weighted_df,
        group_keys,
        {"_value": f"percentile(_value, {literal(probabilities)}, _weight)"},
    )
    return to_wide_format(quantiles_df, keys, columns)


def _flag_bins_to_refine(
    bins_df: DataFrame, group_keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Add an ``_is_open`` flag for bins that contain a target rank and more than one distinct value."""
    weight_sum_expr = "sum(IF(_value IS NULL, 0, _weight))"
    window_exprs = {
        "_end": f"{weight_sum_expr} OVER (PARTITION BY {quote_all(group_keys)} ORDER BY _value)",
        "_total": f"{weight_sum_expr} OVER (PARTITION BY {quote_all(group_keys)})",
    }
    rank_exprs = [f"{literal(p)} * (_total - 1)" for p in probabilities]
    contains_rank = " OR ".join(
        f"(floor({rank}) < _end AND ceil({rank}) >= _end - _weight)"
        for rank in rank_exprs
    )
    needs_refinement = f"coalesce(_is_mixed, false) AND ({contains_rank})"
    return with_columns(
        with_columns(bins_df, window_exprs), {"_is_open": needs_refinement}
    ).drop(*window_exprs)


def _round_to_bits_expr(value_expr: str, precision: int) -> str:
    """Build an order-preserving expression that rounds to ``precision`` significant bits using Veltkamp splitting."""
    clamped_expr = clamp(value_expr, "-1e290D", "1e290D")
    scaled_expr = f"{clamped_expr} * {literal(2.0 ** (53 - precision) + 1)}"
    return f"{scaled_expr} - ({scaled_expr} - {clamped_expr})"
