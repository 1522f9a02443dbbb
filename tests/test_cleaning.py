"""Tests for row repairs, median imputation, clipping and scaling, with synthetic data and hand-computed results."""

import math

import pytest

from podsift.beans import BEANS
from podsift.layout import DataError, Layout
from podsift.operators import cleaning, scaling
from podsift.runtime.session import create_small_df


def column(spark, values, type_name="double"):
    return create_small_df(spark, enumerate(values), f"id int, x {type_name}")


def collect_values(df):
    return [row.x for row in df.orderBy("id").collect()]


def test_normalize_labels_fixes_case_whitespace_and_known_typos(spark):
    cases = {
        "\tsira ": "SIRA",
        "d3rmas0n\xa0": "DERMASON",
        "S3KER": "S3KER",
        "a  b": "A  B",
        " ": None,
        None: None,
    }
    cases["gro\N{LATIN SMALL LETTER SHARP S}"] = "GROSS"
    normalized_df = cleaning.normalize_labels(
        column(spark, cases, "string"), "x", BEANS.respellings
    )
    assert collect_values(normalized_df) == list(cases.values())
    assert collect_values(
        cleaning.normalize_labels(normalized_df, "x", BEANS.respellings)
    ) == list(cases.values())


def test_parse_numeric_extracts_numbers_from_text(spark):
    cases = {
        "0.81 cm": 0.81,
        ".5": 0.5,
        "5.": 5,
        "-0.9": -0.9,
        "1,234": 1234,
        "1e5": 15,
        "x" * 9000 + "7": 7,
    }
    cases |= dict.fromkeys(
        [
            "?",
            "",
            "-",
            ".",
            "nan",
            "Infinity",
            "1.2.3",
            "1.2e-05",
            "\N{FULLWIDTH DIGIT ONE}",
            None,
        ]
    )
    assert collect_values(
        cleaning.parse_numeric(column(spark, cases, "string"), ["x"])
    ) == list(cases.values())


def test_geometry_repairs_fill_only_missing_computable_values(spark):
    schema = "area double, convex_area double, solidity double, roundness double, perimeter double"
    cases = {
        (-90.0, 100.0, None, None, None): (90, 0.9, None),
        (math.pi, 0.0, None, 1.0, math.nan): (math.pi, None, 2 * math.pi),
        (4.0, 8.0, 0.7, -1.0, None): (4, 0.7, None),
        (4.0, None, None, 0.0, math.inf): (4, None, None),
    }
    repaired_df = cleaning.repair_rows(create_small_df(spark, cases, schema), BEANS)
    assert [
        tuple(row)
        for row in repaired_df.select("area", "solidity", "perimeter").collect()
    ] == list(cases.values())


def test_rules_with_missing_columns_are_skipped(spark):
    df = create_small_df(spark, [(-2.0, None)], "area double, solidity double")
    assert cleaning.clean_table(df, BEANS, keys=()).collect() == [(2.0, None)]


def test_clean_table_supports_arbitrary_column_names(spark):
    data = [
        (0, "train", "1 mm", " a"),
        (1, "train", "?", "b"),
        (2, "train", "4", None),
        (3, "val", "9", "B"),
    ]
    df = create_small_df(
        spark,
        data,
        "id int, split_name string, `width (mm.)` string, `the class` string",
    )
    cleaned_df = cleaning.clean_table(
        df, Layout.infer(df, label="the class", row_id="id")
    )
    assert [row[2:] for row in cleaned_df.orderBy("id").collect()] == [
        (1, "A"),
        (2.5, "B"),
        (4, None),
        (9, "B"),
    ]


def test_all_null_feature_stays_null_or_raises_with_column_name(spark):
    df = create_small_df(
        spark,
        [("train", 1.0, 1.0), ("val", 1.0, None)],
        "split_name string, a double, b double",
    )
    assert cleaning.clean_table(df, Layout(("a", "b"))).filter("b IS NULL").count() == 1
    with pytest.raises(DataError, match="split: b$"):
        cleaning.clean_table(df, Layout(("a", "b")), complete=True)


@pytest.mark.parametrize(
    ("values", "clipped"),
    [
        ([0.0] * 99 + [1000.0, None], [0.0] * 99 + [pytest.approx(310), None]),
        ([5.0], [5.0]),
        ([0.1] * 77, [0.1] * 77),
    ],
)
def test_clip_sigma_preserves_nulls_single_rows_and_constants(spark, values, clipped):
    assert collect_values(scaling.clip_sigma(column(spark, values), ["x"])) == clipped


@pytest.mark.parametrize(
    ("values", "scaled"),
    [
        ([1.0, 2.0, 3.0], pytest.approx([-(1.5**0.5), 0, 1.5**0.5])),
        ([0.1] * 7, [0.0] * 7),
        ([None], [None]),
    ],
)
def test_standardize_uses_population_stddev(spark, values, scaled):
    df = column(spark, values)
    assert (
        collect_values(scaling.standardize(df, scaling.fit_scaling(df, ["x"])))
        == scaled
    )
