"""Test quantiles against NumPy across all code paths and edge-case distributions."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from podsift.operators.quantiles import (
    _compute_column_quantiles,
    medians,
    compute_quantiles,
)
from podsift.runtime.limits import MAX_SORTED_GROUP_ROWS
from podsift.runtime.session import create_small_df
from tests.comparison import measure_peak_bytes

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 1.0]


def make_edge_case_groups() -> dict:
    rng = np.random.default_rng(1)
    return {
        "wide": rng.normal(0, 1, 3001) * 10.0 ** rng.integers(-200, 200, 3001),
        "narrow": 1e9 + rng.uniform(0, 1e-3, 2000),
        "neighbours": 1 + np.arange(300) * 2.0**-52,
        "one hot value": np.append(
            np.full(1000, 0.5), rng.uniform(0.4999, 0.5001, 2000)
        ),
        "two far clusters": np.append(
            rng.uniform(1, 1.0001, 50), rng.uniform(9e5, 9.0001e5, 50)
        ),
        "extreme": np.append(
            rng.uniform(1e295, 1e305, 40), rng.uniform(-1e-310, 1e-310, 41)
        ),
        "small": np.array([1.0, 2.0, 3.0, 10.0]),
        None: np.array([7.0]),
    }


def collect_quantiles(spark, groups: dict, rank_error: float = 0.0) -> dict:
    rows = [
        (key, value, None)
        for key, values in groups.items()
        for value in [*values, None]
    ]
    df = create_small_df(spark, rows, "key string, x double, blank double")
    result_rows = compute_quantiles(
        df, ["key"], ["x", "blank"], PROBABILITIES, rank_error
    ).collect()
    assert not any(
        value is not None for row in result_rows for value in row.blank or []
    )
    return {row.key: row.x for row in result_rows}


def assert_exact_quantiles(spark, groups: dict) -> None:
    actual = collect_quantiles(spark, groups)
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        np.testing.assert_allclose(
            actual[key], np.quantile(values, PROBABILITIES), rtol=1e-15, atol=1e-320
        )


def test_exact_quantiles_for_small_groups(spark):
    assert_exact_quantiles(spark, make_edge_case_groups())


@pytest.mark.parametrize("n_tiny", [0, 40])
def test_exact_quantiles_for_mixed_medium_and_small_groups(spark, set_for_test, n_tiny):
    set_for_test(MAX_SORTED_GROUP_ROWS.setting, 12)
    assert_exact_quantiles(
        spark,
        make_edge_case_groups() | {f"tiny {n}": [0.5, float(n)] for n in range(n_tiny)},
    )
    assert medians(
        spark.range(100).toDF("width (mm.)"), [], ["width (mm.)"]
    ).collect() == [(49.5,)]


@pytest.mark.parametrize("n_tiny", [0, 40])
def test_exact_quantiles_for_mixed_large_and_small_groups(spark, as_if_huge, n_tiny):
    assert_exact_quantiles(
        spark,
        make_edge_case_groups() | {f"tiny {n}": [0.5, float(n)] for n in range(n_tiny)},
    )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.floats(0, 2.0**100, width=32), min_size=13, max_size=60),
        min_size=20,
        max_size=20,
    )
)
def test_exact_quantiles_for_arbitrary_large_groups(spark, as_if_huge, groups):
    assert_exact_quantiles(
        spark, {str(index): values for index, values in enumerate(groups)}
    )


def test_approx_quantiles_are_within_rank_error(spark, as_if_huge):
    groups, rank_error = make_edge_case_groups(), 0.01
    for key, actual in collect_quantiles(spark, groups, rank_error).items():
        for p, value in zip(PROBABILITIES, actual):
            low = np.quantile(groups[key], max(p - rank_error, 0), method="lower")
            assert (
                low
                <= value
                <= np.quantile(groups[key], min(p + rank_error, 1), method="higher")
            )


def test_median_of_empty_dataframe_is_null(spark):
    assert medians(create_small_df(spark, [], "x double"), [], ["x"]).collect() == [
        (None,)
    ]


def test_column_quantiles_allocate_only_one_copy():
    values = np.random.default_rng(2).normal(size=500_000)
    values[::50] = np.nan
    packed_chunks = pa.table(
        {
            "_column": [3] * 50,
            "_value": [chunk.tobytes() for chunk in np.split(values, 50)],
        }
    )
    (actual,) = _compute_column_quantiles(packed_chunks, PROBABILITIES).to_pylist()
    assert actual["_column"] == 3
    np.testing.assert_allclose(
        actual["_value"], np.nanquantile(values, PROBABILITIES), rtol=1e-15
    )
    assert (
        measure_peak_bytes(
            lambda: _compute_column_quantiles(packed_chunks, PROBABILITIES)
        )
        < 1.2 * values.nbytes
    )
