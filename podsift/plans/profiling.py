"""Jobs that profile data quality issues in the raw measurements and distributions in the cleaned data."""

from pyspark.sql import DataFrame, SparkSession

from podsift.beans import BEANS, FEATURES
from podsift.functions.sql import (
    aggregate,
    count_matching_columns,
    with_columns,
    select_columns,
    literal,
)
from podsift.functions.text import display_label
from podsift.layout import DEFAULT_SEED, IS_TRAIN, SPLIT
from podsift.operators import profiling, ranking, scaling
from podsift.operators.cleaning import (
    clean_table,
    normalize_labels,
    parse_numeric,
    repair_rows,
    repair_sign,
)
from podsift.operators.density import density_curves
from podsift.operators.joins import null_safe_join
from podsift.operators.projection import NO_PROJECTION, FeatureSpace, Moments
from podsift.operators.quantiles import APPROX_RANK_ERROR
from podsift.plans.inputs import (
    load_cleaned_samples,
    load_cleaned_train,
    read_distinct_scans,
    read_raw_samples,
    read_repartitioned_samples,
)
from podsift.runtime.scratch import stage, temporary_scratch
from podsift.runtime.session import create_small_df
from podsift.sources.outputs import Output

__all__ = [
    "approx_box_stats",
    "approx_iqr_outliers",
    "approx_kde_by_split",
    "box_stats_by_class",
    "class_balance",
    "correlation_matrix",
    "distinct_labels",
    "explained_variance",
    "iqr_outliers",
    "kde_by_split",
    "lot_quality_profile",
    "missing_counts",
    "pca_2d",
    "sample_rows",
    "token_pollution",
]

DENSITY_FEATURES = ("area", "perimeter", "roundness", "solidity")
BOX_FEATURES = ("area", "roundness", "solidity", "aspect_ratio")
UNIT_SUFFIX = "cm"
PLOT_SAMPLE_ROWS = 1_000


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw label spelling with its normalized class, and count spellings and classes per split.

    Useful for finding typos that still need a normalization rule. Spellings are compared exactly, and null labels are
    excluded.
    """
    return profiling.label_spellings(read_raw_samples(spark, data_dir), [SPLIT], BEANS)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per split and raw column.

    Only null and NaN count as missing; placeholder strings do not. Columns with no missing values are omitted.
    """
    return profiling.missing_counts(
        read_raw_samples(spark, data_dir), [SPLIT], [*FEATURES, BEANS.label]
    )


def token_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values that contain a unit suffix and list the first five distinct examples.

    Returns one row per split and string feature. Examples are ordered by the first sample they appear in.
    """
    text_columns = ["compactness", "solidity"]
    return profiling.token_pollution(
        read_raw_samples(spark, data_dir),
        [SPLIT],
        text_columns,
        BEANS.row_id,
        UNIT_SUFFIX,
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values more than 1.5 * IQR outside the quartiles, per split and numeric column.

    Columns with no outliers are omitted. The data is not cleaned first, so negative areas are included.
    """
    raw_df = read_repartitioned_samples(spark, data_dir)
    numeric_columns = profiling.get_numeric_columns(raw_df, FEATURES)
    counts_df = profiling.outlier_counts(
        profiling.unpivot_with_outlier_bounds(
            parse_numeric(raw_df, numeric_columns), [SPLIT], numeric_columns
        ),
        [SPLIT],
    )
    return counts_df.filter("n_outliers > 0").drop("n_values", "q2")


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per scanner and feature using approximate quartiles, to detect faulty cameras.

    Scans are deduplicated first. The quartiles have a relative rank error of up to 0.001; the counts are exact with
    respect to the returned quartiles.
    """
    scans_df = stage(
        parse_numeric(read_distinct_scans(spark, data_dir, "scanner"), FEATURES).drop(
            "scan_id"
        )
    )
    with_bounds_df = profiling.unpivot_with_outlier_bounds(
        scans_df, ["scanner"], FEATURES, APPROX_RANK_ERROR
    )
    return profiling.outlier_counts(with_bounds_df, ["scanner"]).drop("q2")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of each split.

    Returns one row per split and normalized label. Duplicate rows are counted and unlabelled rows are excluded.
    """
    samples_df = normalize_labels(
        read_raw_samples(spark, data_dir), BEANS.label, BEANS.respellings
    )
    return profiling.class_balance(samples_df, [SPLIT], BEANS.label)


@temporary_scratch()
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations on the cleaned training split to identify redundant features.

    Returns one row per ordered feature pair. Correlations are null for constant features.
    """
    return profiling.build_correlation_table(
        spark, Moments.of(load_cleaned_train(spark, data_dir), FEATURES)
    )


def kde_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of four features to compare their distributions across splits.

    Returns one row per split, feature and grid point. All cleaned values are used.
    """
    cleaned_df = clean_table(
        read_repartitioned_samples(spark, data_dir), BEANS, only=DENSITY_FEATURES
    )
    return density_curves(cleaned_df, [SPLIT], DENSITY_FEATURES)


def approx_kde_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned kernel density estimates of all features per split, accurate enough for plotting.

    Grid points and bandwidths are exact, as in ``kde_by_split``; only the densities are approximate.
    """
    return density_curves(
        load_cleaned_samples(spark, data_dir), [SPLIT], FEATURES, exact=False
    )


def box_stats_by_class(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics of four features per class in the training split, and write the outliers.

    Returns one row per class and feature, with exact quartiles. Outliers are written to ``outlying_points`` with their
    sample ids.
    """
    train_df = clean_table(
        read_repartitioned_samples(spark, data_dir).filter(IS_TRAIN),
        BEANS,
        keys=(),
        only=BOX_FEATURES,
    )
    labelled_df = stage(
        select_columns(train_df, "sample_id", "class_label", *BOX_FEATURES)
    ).filter("class_label IS NOT NULL")
    with_bounds_df = profiling.unpivot_with_outlier_bounds(
        labelled_df, ["class_label"], BOX_FEATURES, carried=["sample_id"]
    )
    box_stats_df, outliers_df = profiling.compute_box_stats_and_outliers(
        with_bounds_df, ["class_label"], "sample_id"
    )
    Output(spark, out_dir).write("outlying_points", outliers_df)
    return box_stats_df


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of all features per split and class, with approximate quartiles and no imputation.

    The quartiles have a relative rank error of up to 0.001; whiskers and counts are exact with respect to the returned
    quartiles.
    """
    group_keys = [SPLIT, "class_label"]
    repaired_df = stage(
        select_columns(
            repair_rows(read_repartitioned_samples(spark, data_dir), BEANS),
            *group_keys,
            *FEATURES,
        )
    )
    labelled_df = repaired_df.filter("class_label IS NOT NULL")
    return profiling.box_statistics(
        profiling.unpivot_with_outlier_bounds(
            labelled_df, group_keys, FEATURES, APPROX_RANK_ERROR
        ),
        group_keys,
    )


def pca_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every training row onto two principal components to visualize class separation.

    The rows are cleaned and standardized, but neither curated nor clipped.
    """
    train_df = load_cleaned_train(spark, data_dir)
    feature_space = FeatureSpace.fit(train_df, FEATURES, 2)
    return _for_plotting(feature_space.transform(train_df), *feature_space.outputs)


@temporary_scratch()
def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance ratio of each principal component and how many are needed to retain 95%.

    Returns one row per component, fitted on the same rows as ``pca_2d``.
    """
    feature_space = FeatureSpace.fit(
        load_cleaned_train(spark, data_dir), FEATURES, NO_PROJECTION
    )
    return profiling.variance_shares(
        create_small_df(spark, [(feature_space.variances,)], "variances array<double>")
    )


def sample_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a uniform sample of standardized training rows, small enough to plot or embed on one machine.

    The scaling is fitted on the full training split, not on the sample.
    """
    train_df = load_cleaned_train(spark, data_dir)
    sampled_df = ranking.sample_rows(train_df, BEANS.row_id, PLOT_SAMPLE_ROWS, seed)
    return _for_plotting(
        scaling.standardize(sampled_df, scaling.fit_scaling(train_df, FEATURES)),
        *FEATURES,
    )


def lot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label errors, missing values, unit suffixes and area outliers per harvest lot to trace bad data.

    Returns one row per lot, aggregated over the raw rows of all splits. Outlier bounds use each lot's own quartiles.
    """
    raw_value_exprs = {
        "typed": "class_label",
        "has_unit": f"contains(compactness, {literal(UNIT_SUFFIX)})",
    }
    parsed_df = parse_numeric(
        with_columns(read_raw_samples(spark, data_dir), raw_value_exprs), FEATURES
    )
    quality_metrics = {
        "n_rows": "count(*)",
        "n_unlabelled": "count_if(class_label IS NULL)",
        "n_respelled": "count_if(class_label != typed)",
        "n_negative_area": "count_if(area < 0)",
        "n_unit_suffix": "count_if(has_unit)",
        "n_incomplete": f"count_if({count_matching_columns(FEATURES, '{c} IS NULL')} > 0)",
    }
    lot_metrics_df = aggregate(
        normalize_labels(parsed_df, BEANS.label, BEANS.respellings),
        ["lot_id"],
        quality_metrics,
    )
    with_bounds_df = profiling.unpivot_with_outlier_bounds(
        repair_sign(parsed_df, ["area"]), ["lot_id"], ["area"]
    )
    profile_df = null_safe_join(
        lot_metrics_df,
        profiling.outlier_counts(with_bounds_df, ["lot_id"]),
        ["lot_id"],
        "left",
    )
    return profile_df.selectExpr(
        "lot_id",
        *quality_metrics,
        "q2 AS median_area",
        "coalesce(n_outliers, 0) AS n_area_outliers",
    )


def _for_plotting(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(
        "sample_id", f"{display_label('class_label')} AS class_label", *columns
    )
