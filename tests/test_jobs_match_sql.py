"""Tests that each deterministic job matches its reference SQL query."""

import pyarrow as pa
import pytest

from podsift.plans import (
    features,
)
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "other",
    [{"x": [1.0, 2.0001]}, {"x": [1.0, None]}, {"key": ["a", "c"]}, {"x": [2.0, 1.0]}],
)
def test_assert_same_rows_detects_mismatches(other):
    data = {"key": ["a", "b"], "x": [1.0, 2.0]}
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(data), pa.table(data | other))
