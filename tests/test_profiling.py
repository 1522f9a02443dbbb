"""Test approximate, sampled and PCA profiles against brute-force reference results."""

import numpy as np
import pytest

from podsift.beans import FEATURES
from podsift.plans import cleaning, cleaning_sql, profiling, profiling_sql, reports
from podsift.sources.outputs import Output
from tests.comparison import to_indexed_pandas, principal_axes, run_sql

COLUMNS = list(FEATURES)


@pytest.fixture(scope="module")
def scaled_train(data_dir):
    train = to_indexed_pandas(
        run_sql(data_dir, cleaning_sql.CLEAN_SAMPLES), "sample_id"
    ).query("split_name == 'train'")[COLUMNS]
    return (train - train.mean()) / train.std(ddof=0)


def iter_rows_with_group_values(data_dir, source_sql, result_df, group_cols):
    """Pair each result row with the sorted source values for its group and feature."""
    unpivoted = to_indexed_pandas(
        run_sql(data_dir, f"FROM {profiling_sql.cells(source_sql)}")
    ).fillna(dict.fromkeys(group_cols, "none"))
    actual = to_indexed_pandas(result_df.fillna("none"), *group_cols, "feature")
    groups = unpivoted.groupby([*group_cols, "feature"]).value
    assert len(actual) == len(groups)
    return [(actual.loc[key], np.sort(values)) for key, values in groups]


def assert_near_rank(value, sorted_values, p):
    ranks = (
        np.floor((p - 0.001) * len(sorted_values)),
        np.ceil((p + 0.001) * len(sorted_values)) + 1,
    )
    low, high = sorted_values[np.clip(ranks, 1, len(sorted_values)).astype(int) - 1]
    assert low <= value <= high


def test_approx_median_imputation_fills_missing_values(
    spark, data_dir, tmp_path, as_if_huge
):
    result_df = cleaning.approx_impute_median(spark, data_dir, str(tmp_path))
    imputed = to_indexed_pandas(
        Output(spark, str(tmp_path)).table("filled_samples").read(), "split_name"
    )
    for row, values in iter_rows_with_group_values(
        data_dir, cleaning_sql.REPAIRED_SAMPLES, result_df, ["split_name"]
    ):
        assert row.n_present == len(values)
        assert_near_rank(row.fill_value, values, 0.5)
        assert sorted(imputed.loc[row.name]) == sorted(
            [*values, *[row.fill_value] * int(row.n_gaps)]
        )


def test_outlier_counts_are_exact_given_approx_quartiles(
    spark, awkward_dir, as_if_huge
):
    result_df = profiling.approx_iqr_outliers(spark, awkward_dir)
    for row, values in iter_rows_with_group_values(
        awkward_dir,
        cleaning_sql.parse_features_sql(cleaning_sql.DISTINCT_SCANS),
        result_df,
        ["scanner"],
    ):
        assert_near_rank(row.q1, values, 0.25)
        assert_near_rank(row.q3, values, 0.75)
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (
            row.n_outliers
            == ((values < row.q1 - iqr_margin) | (values > row.q3 + iqr_margin)).sum()
        )


def test_box_stats_are_exact_given_approx_quartiles(spark, data_dir, as_if_huge):
    labelled_sql = (
        f"(FROM {cleaning_sql.REPAIRED_SAMPLES} WHERE class_label IS NOT NULL)"
    )
    result_df = profiling.approx_box_stats(spark, data_dir)
    for row, values in iter_rows_with_group_values(
        data_dir, labelled_sql, result_df, ["split_name", "class_label"]
    ):
        for quartile in (1, 2, 3):
            assert_near_rank(row[f"q{quartile}"], values, quartile / 4)
        low = row.q1 - 1.5 * (row.q3 - row.q1)
        high = row.q3 + 1.5 * (row.q3 - row.q1)
        assert (row.n_values, row.n_below, row.n_above) == (
            len(values),
            (values < low).sum(),
            (values > high).sum(),
        )
        assert row.whisker_low == min(row.q1, values[values >= low][0])
        assert row.whisker_high == max(row.q3, values[values <= high][-1])


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_binned_kde_matches_exact_kde_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    index_cols = ("split_name", "feature", "point_no")
    exact = to_indexed_pandas(
        run_sql(folder, profiling_sql.density_curves(FEATURES)), *index_cols
    )
    binned = to_indexed_pandas(
        profiling.approx_kde_by_split(spark, folder), *index_cols
    )
    np.testing.assert_allclose(
        binned[["x", "bandwidth"]], exact[["x", "bandwidth"]], rtol=1e-9, atol=1e-12
    )
    peaks = exact.density.groupby(level=[0, 1]).transform("max")
    assert ((binned.density - exact.density).abs() <= 0.001 * peaks).all()


def test_pca_projection_and_explained_variance(spark, data_dir, scaled_train):
    variances, axes = principal_axes(scaled_train)
    projected = to_indexed_pandas(profiling.pca_2d(spark, data_dir), "sample_id")
    np.testing.assert_allclose(
        projected[["pc1", "pc2"]], scaled_train @ axes[:2].T, atol=1e-8
    )
    assert "Unknown" in set(projected.class_label)
    variance_ratios = to_indexed_pandas(
        profiling.explained_variance(spark, data_dir), "component"
    )
    np.testing.assert_allclose(
        variance_ratios.variance_share, variances / variances.sum(), atol=1e-12
    )
    np.testing.assert_allclose(
        variance_ratios.cumulative_share,
        variance_ratios.variance_share.cumsum(),
        atol=1e-12,
    )
    assert variance_ratios.reaches_95.equals(variance_ratios.cumulative_share >= 0.95)


def test_plot_sample_is_standardized_with_full_training_set_stats(
    spark, data_dir, scaled_train
):
    sample = to_indexed_pandas(profiling.sample_rows(spark, data_dir), "sample_id")
    assert sample.index.nunique() == len(sample) == 1_000
    np.testing.assert_allclose(
        sample[COLUMNS], scaled_train.loc[sample.index], atol=1e-9
    )
    assert abs((sample.index < np.median(scaled_train.index)).sum() - 500) < 80


def test_report_matches_individual_profiles(spark, awkward_dir, tmp_path):
    report = to_indexed_pandas(
        reports.profile_report(spark, awkward_dir, str(tmp_path)),
        "section_name",
        "split_name",
        "item",
    )
    train_filter = "WHERE split_name = 'train'"
    sections = {
        "spellings": f"""DISTINCT split_name, 'class_label', n_spellings
            FROM ({profiling_sql.LABEL_SPELLINGS}) {train_filter}""",
        "unit_suffix": f"""split_name, column_name, n_polluted FROM ({profiling_sql.UNIT_SUFFIXES})
            {train_filter} AND column_name = 'compactness'""",
        "missing": f"split_name, column_name, n_missing FROM ({profiling_sql.MISSING_COUNTS})",
        "outliers": f"split_name, feature, n_outliers FROM ({profiling_sql.RAW_OUTLIERS}) {train_filter}",
        "class_rows": f"split_name, class_label, n_rows FROM ({profiling_sql.CLASS_BALANCE})",
        "density_peak": f"split_name, feature, max(density) FROM ({profiling_sql.DENSITY_CURVES}) GROUP BY ALL",
        "correlation": f"'train', feature_a || '|' || feature_b, pearson_r FROM ({profiling_sql.CORRELATIONS})",
        "class_median": f"'train', class_label || '|' || feature, q2 FROM ({profiling_sql.CLASS_BOXES})",
    }
    for section_name, section_sql in sections.items():
        expected_sql = f"FROM (SELECT {section_sql}) section(split_name, item, figure)"
        expected = to_indexed_pandas(
            run_sql(awkward_dir, expected_sql), "split_name", "item"
        ).figure
        assert report.figure[section_name].to_dict() == pytest.approx(
            expected.to_dict(), rel=1e-9, abs=1e-12
        )
    assert report.figure["cumulative_variance", "train", "16"] == 1
    for table_name in ("plane_points", "plot_sample", "outlying_points"):
        assert not Output(spark, str(tmp_path)).table(table_name).read().isEmpty()
