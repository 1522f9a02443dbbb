"""Per-group standardization and PCA that scale to many groups and to very large groups.

Each task aggregates its rows into per-group moments, which are merged in two stages, so no task holds an entire group.
"""

import pickle
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from podsift.functions.sql import (
    array,
    rename_by_position,
    with_columns,
    select_columns,
    literal,
    quote,
)
from podsift.operators.joins import join_on
from podsift.operators.projection import (
    NO_PROJECTION,
    Moments,
    merge_summaries,
    compute_summary_stats,
)
from podsift.runtime.scratch import stage

MAX_GROUPS_PER_TASK = 10_000
MERGE_FAN_IN = 1_024

_FIT = (
    "n_rows bigint, used array<int>, means array<double>, scales array<double>, lowest array<double>,"
    " highest array<double>, variances array<double>, axes array<array<double>>, correlations array<array<double>>"
)


def fit_group_feature_spaces(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Fit a feature space per group and return one staged row for each group with at least one null-free feature.

    ``used`` lists the indices of the null-free features. ``means``, ``scales``, ``lowest``, ``highest`` and
    ``correlations`` (NaN where undefined) describe those features. ``axes`` and ``variances`` hold all principal axes
    of the standardized values and their population variances.
    """
    n_keys = len(keys)
    key_fields = select_columns(df, *keys).schema.toNullable().fields

    def reduce_summaries(summaries: pa.Table) -> tuple:
        return reduce(
            merge_summaries, map(pickle.loads, sorted(summaries["summary"].to_pylist()))
        )

    def merge_partials(summaries: pa.Table) -> pa.Table:
        return (
            summaries.slice(0, 1)
            .select(list(keys))
            .append_column("summary", [[pickle.dumps(reduce_summaries(summaries))]])
        )

    def fit_group(summaries: pa.Table) -> pa.Table:
        space = _describe_space(reduce_summaries(summaries))
        fitted = pa.table({key: summaries[key][:1] for key in keys} | space)
        return fitted if len(fitted["used"][0]) else fitted.slice(0, 0)

    summary_schema = StructType(key_fields[:]).add("summary", "binary")
    partials = rename_by_position(select_columns(df, *keys, *features)).mapInArrow(
        lambda batches: _summarize_groups(n_keys, batches), summary_schema
    )
    partials = with_columns(
        partials, {"_part": f"spark_partition_id() DIV {MERGE_FAN_IN}"}
    )
    partials = partials.groupBy(*map(quote, keys), "_part").applyInArrow(
        merge_partials, summary_schema
    )
    output_schema = StructType(key_fields + StructType.fromDDL(_FIT).fields)
    return stage(
        partials.groupBy(*map(quote, keys)).applyInArrow(fit_group, output_schema)
    )


def transform_group_features(
    df: DataFrame,
    spaces: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    n_components: int,
    min_variance: float = 0.0,
) -> DataFrame:
    """Add ``used`` and a ``features`` vector of the standardized used features or their leading principal components.

    Both columns are null if the row's group has no fitted feature space. A component is null if a used feature is null
    in that row, or if its axis does not exist or has a variance below ``min_variance``.
    """
    n_axes = max(n_components, 0)
    axes_expr = f"filter(slice(axes, 1, {n_axes}), (axis, index) -> variances[index] >= {literal(min_variance)})"
    fit_params = spaces.selectExpr(
        *map(quote, keys),
        "used",
        f"struct(means, scales, {axes_expr} AS axes) AS _fit",
        "0 AS _all",
    )
    joined = join_on(
        with_columns(df, {"_all": "0"}), fit_params, [*keys, "_all"], "left"
    )
    scaled_expr = "transform(used, (place, index) -> (features[place] - _fit.means[index]) / _fit.scales[index])"
    vectors = with_columns(
        with_columns(joined, {"features": array(map(quote, features))}),
        {"features": scaled_expr},
    )
    if n_components != NO_PROJECTION:
        dot_product = "aggregate(zip_with(get(_fit.axes, n), features, (a, b) -> a * b), 0D, (total, part) -> total + part)"
        # Wrap the scaled vector in an array so it is evaluated once rather than once per axis.
        components = f"transform(array(features), features -> transform(sequence(0, {n_axes - 1}), n -> {dot_product}))[0]"
        vectors = with_columns(
            vectors, {"features": f"IF(used IS NULL, NULL, {components})"}
        )
    return vectors.drop("_fit", "_all")


def _summarize_groups(
    n_keys: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    group_stats, key_types = {}, []

    def flush() -> pa.RecordBatch:
        key_columns = [
            pa.array([key[index] for key in group_stats], dtype)
            for index, dtype in enumerate(key_types)
        ]
        summaries = pa.array(map(pickle.dumps, group_stats.values()), pa.binary())
        group_stats.clear()
        return pa.record_batch(
            [*key_columns, summaries],
            names=[f"_{index}" for index in range(n_keys + 1)],
        )

    for batch in batches:
        key_types, indices_by_key = batch.schema.types[:n_keys], {}
        values = np.array(
            [
                column.to_numpy(zero_copy_only=False)
                for column in batch.columns[n_keys:]
            ],
            np.float64,
        )
        for row_index, *key in zip(
            range(len(batch)),
            *(column.to_pylist() for column in batch.columns[:n_keys]),
        ):
            indices_by_key.setdefault(tuple(key), []).append(row_index)
        for key, row_indices in indices_by_key.items():
            summary = compute_summary_stats(values[:, row_indices])
            group_stats[key] = (
                merge_summaries(group_stats[key], summary)
                if key in group_stats
                else summary
            )
        if len(group_stats) >= MAX_GROUPS_PER_TASK:
            yield flush()
    if group_stats:
        yield flush()


def _describe_space(summary: tuple) -> dict[str, pa.Array]:
    moments, (min_values, max_values) = Moments.from_summary((), summary), summary[-2:]
    used = np.flatnonzero(~np.isnan(moments.means))
    used_moments = Moments(
        tuple(map(str, used)),
        moments.n_rows,
        moments.means[used],
        moments.scatter[np.ix_(used, used)],
    )
    # Values near the maximum double overflow the scatter matrix. Such a group keeps its features but has no axes.
    has_axes = len(used) and np.isfinite(used_moments.scatter).all()
    variances, axes = (
        used_moments.principal_axes() if has_axes else (np.zeros(0), np.zeros((0, 0)))
    )
    vectors = {
        "means": used_moments.means,
        "scales": used_moments.scales,
        "variances": variances * max(used_moments.n_rows - 1, 1) / used_moments.n_rows,
    }
    vectors |= {"lowest": min_values[used], "highest": max_values[used]}
    matrices = {"axes": axes, "correlations": used_moments.correlations()}
    vector_type = pa.list_(pa.float64())
    return {
        "n_rows": pa.array([used_moments.n_rows]),
        "used": pa.array([used.tolist()], pa.list_(pa.int32())),
        **{
            name: pa.array([values.tolist()], vector_type)
            for name, values in vectors.items()
        },
        **{
            name: pa.array([values.tolist()], pa.list_(vector_type))
            for name, values in matrices.items()
        },
    }
