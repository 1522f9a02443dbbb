"""Tests that jobs prune columns, push down filters and avoid redundant table scans."""

import re

import pytest

from podsift.plans import cleaning, evaluation, reports
from podsift.runtime import limits
from podsift.sources.tables import read_table
from tests.comparison import count_rows_moved


@pytest.fixture(scope="module")
def many_files_dir(spark, data_dir, tmp_path_factory) -> str:
    """Write multi-file tables, which jobs scan in place."""
    table_dir = tmp_path_factory.mktemp("many_files")
    for name in ("shape_samples", "score_log"):
        df = read_table(spark, data_dir, name).repartition(
            spark.sparkContext.defaultParallelism
        )
        df.write.parquet(str(table_dir / f"{name}.parquet"))
    return str(table_dir)


@pytest.fixture
def by_histograms(set_for_test):
    """Force per-split and per-class quantiles to use the histogram path for large groups."""
    set_for_test(limits.MAX_SORTED_GROUP_ROWS.setting, 200)
    set_for_test(limits.MAX_SORTED_COLUMN_ROWS.setting, 200)


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_repair_features_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, many_files_dir
):
    plan = get_query_plan(cleaning.repair_features(spark, many_files_dir))
    scanned_columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert set(scanned_columns) == {
        "sample_id",
        "area",
        "perimeter",
        "convex_area",
        "solidity",
        "roundness",
    }
    assert not re.search("Exchange|Python", plan)


def test_split_filter_is_pushed_down(spark, many_files_dir):
    plan = get_query_plan(evaluation.per_class_metrics(spark, many_files_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(split_name,test\)", plan)


@pytest.mark.parametrize(
    ("job", "n_scans"),
    [(cleaning.approx_impute_median, 2.1), (reports.profile_report, 11.5)],
)
def test_large_table_scan_count_is_bounded(
    spark, many_files_dir, by_histograms, job, n_scans
):
    with count_rows_moved(spark) as row_counts:
        job(spark, many_files_dir)
    assert (
        row_counts["read"]
        <= n_scans * read_table(spark, many_files_dir, "shape_samples").count()
    )
