"""End-to-end profiling jobs for the samples and for CSV deliveries with arbitrary schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from podsift.beans import BEANS, FEATURES, LABEL_HEADER
from podsift.functions.sql import aggregate, literal
from podsift.layout import IS_TRAIN, SPLIT
from podsift.operators.cleaning import parse_numeric
from podsift.operators.joins import Lookup
from podsift.operators.profile import Profile
from podsift.operators.profiling import get_numeric_columns
from podsift.plans.deliveries import files_with_any_columns, split_lines
from podsift.plans.inputs import read_repartitioned_samples
from podsift.plans.profiling import (
    BOX_FEATURES,
    DENSITY_FEATURES,
    PLOT_SAMPLE_ROWS,
    UNIT_SUFFIX,
)
from podsift.runtime.scratch import temporary_scratch
from podsift.runtime.session import map_concurrently, create_small_df
from podsift.sources.csv_files import read_deliveries
from podsift.sources.outputs import Output
from podsift.sources.tables import read_repartitioned

__all__ = ["profile_csv_deliveries", "profile_report"]

UNIT_FEATURE = "compactness"


@temporary_scratch()
def profile_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_files: Sequence[str] = (),
    label: str = LABEL_HEADER,
) -> DataFrame:
    """Write all profiling tables for the raw splits and return their summary metrics.

    The input is the samples table, or the three ``csv_files`` for train, val and test, in which every column except
    ``label`` is a feature. Data quality is profiled on the raw rows and distributions on the cleaned rows. Returns one
    row per section, split and item.
    """
    if csv_files:
        return profile_csv_deliveries(
            spark, data_dir, out_dir, csv_files=csv_files, label=label
        ).drop("delivery_id")
    raw_df = read_repartitioned_samples(spark, data_dir)
    column_names = [*FEATURES, BEANS.label]
    is_numeric = [
        name in get_numeric_columns(raw_df, column_names) for name in column_names
    ]
    column_metadata = Lookup(
        create_small_df(
            spark,
            [(column_names, is_numeric)],
            "names array<string>, is_numeric array<boolean>",
        )
    )
    profile = Profile(
        raw_df, parse_numeric(raw_df, FEATURES), BEANS, column_metadata, UNIT_SUFFIX
    )
    return _write_profile(profile, Output(spark, out_dir), UNIT_FEATURE)


@temporary_scratch()
def profile_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    csv_files: Sequence[str] = (),
    label: str = LABEL_HEADER,
) -> DataFrame:
    """Profile each CSV delivery independently, using the columns found in its files.

    Reads the three ``csv_files`` if given, then falls back to the delivery directory ``csv_dir``, then to the archived
    files. The output matches ``profile_report``, but is grouped by delivery and uses the CSV header names. Metrics that
    depend on a missing or empty column are skipped. Also writes ``malformed_lines``.
    """
    if csv_files:
        lines_df = split_lines(spark, csv_files)
    else:
        lines_df = (
            read_deliveries(spark, [csv_dir])
            if csv_dir
            else read_repartitioned(spark, data_dir, "csv_lines")
        )
    files = files_with_any_columns(lines_df, label)
    output = Output(spark, out_dir)
    output.write("malformed_lines", files.quarantined())
    input_dfs = files.text_rows(), files.typed_rows()
    profile = Profile(
        *input_dfs,
        files.layout,
        files.describe_columns(),
        UNIT_SUFFIX,
        ["delivery_id"],
        "absent",
    )
    return _write_profile(profile, output, files.header_names.get(UNIT_FEATURE))


def _write_profile(
    profile: Profile, output: Output, unit_column: str | None
) -> DataFrame:
    def build_box_stats_and_write_outliers() -> DataFrame:
        box_stats_df, outliers_df = profile.class_boxes(
            [name for name in BOX_FEATURES if name in profile.layout.features]
        )
        output.write("outlying_points", outliers_df)
        return box_stats_df

    density_features = [
        name for name in DENSITY_FEATURES if name in profile.layout.features
    ]
    builders = {
        "box_statistics": build_box_stats_and_write_outliers,
        "density_curves": lambda: profile.density_curves(density_features),
        "plot_sample": lambda: profile.plot_sample(PLOT_SAMPLE_ROWS),
        "label_spellings": profile.label_spellings,
        "class_balance": profile.class_balance,
        "unit_suffixes": profile.unit_suffixes,
        "outlier_counts": profile.outlier_counts,
        "missing_counts": profile.missing_counts,
        "plane_points": profile.plane_points,
        "correlations": profile.correlations,
        "variance_shares": profile.variance_shares,
        "left_out_columns": profile.left_out_columns,
    }
    tables = dict(
        zip(
            builders,
            map_concurrently(
                output.spark,
                lambda name: output.write(name, builders[name]()),
                builders,
            ),
        )
    )

    def build_section(
        name: str, df: DataFrame, item_expr: str, metric_expr: str
    ) -> DataFrame:
        select_exprs = (
            f"'{name}' AS section_name",
            SPLIT,
            f"{item_expr} AS item",
            f"double({metric_expr}) AS figure",
        )
        return df.selectExpr(*profile.split[:-1], *select_exprs)

    suffixes_df = tables["unit_suffixes"].filter(
        f"{IS_TRAIN} AND column_name = {literal(unit_column)}"
    )
    peaks_df = aggregate(
        tables["density_curves"], [*profile.split, "feature"], {"peak": "max(density)"}
    )
    sections = [
        build_section(
            "spellings",
            profile.spelling_counts().filter(IS_TRAIN),
            "column_name",
            "n_spellings",
        ),
        build_section("unit_suffix", suffixes_df, "column_name", "n_polluted"),
        build_section("missing", tables["missing_counts"], "column_name", "n_missing"),
        build_section(
            "outliers",
            tables["outlier_counts"].filter(IS_TRAIN),
            "feature",
            "n_outliers",
        ),
        build_section("class_rows", tables["class_balance"], "class_label", "n_rows"),
        build_section("density_peak", peaks_df, "feature", "peak"),
        build_section(
            "correlation",
            tables["correlations"],
            "concat(feature_a, '|', feature_b)",
            "pearson_r",
        ),
        build_section(
            "class_median",
            tables["box_statistics"],
            "concat(class_label, '|', feature)",
            "q2",
        ),
        build_section(
            "cumulative_variance",
            tables["variance_shares"],
            "string(component)",
            "cumulative_share",
        ),
    ]
    return output.write("key_figures", reduce(DataFrame.union, sections))
