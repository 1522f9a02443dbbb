"""Jobs that clean the measurements, as individual steps or as a full pipeline."""

from pyspark.sql import DataFrame, SparkSession

from podsift.beans import BEANS, FEATURES
from podsift.functions.sql import (
    aggregate,
    count_matching_columns,
    with_columns,
    column_expressions,
    select_columns,
    melt,
    struct,
)
from podsift.functions.text import display_label
from podsift.layout import IS_TRAIN, SPLIT, SPLITS
from podsift.operators import cleaning, scaling
from podsift.operators.joins import Lookup
from podsift.operators.preparation import TrainStatistics
from podsift.operators.quantiles import (
    APPROX_RANK_ERROR,
    coalesce_for_sketching,
    medians,
    approx_quantiles_expr,
)
from podsift.plans.inputs import (
    load_cleaned_samples,
    read_raw_samples,
    read_repartitioned_samples,
)
from podsift.runtime.scratch import collect_or_checkpoint, temporary_scratch
from podsift.runtime.session import run_concurrently
from podsift.sources import fitted
from podsift.sources.outputs import Output
from podsift.sources.tables import read_table

__all__ = [
    "approx_impute_median",
    "clean_samples",
    "clean_with_train_statistics",
    "clip_sigma",
    "impute_median",
    "impute_median_by_lot",
    "normalize_labels",
    "parse_numeric",
    "repair_audit",
    "repair_features",
]


@temporary_scratch()
def clean_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize labels, parse dirty numbers, derive missing values from geometry and impute the rest with split medians.

    No rows are dropped, and duplicates count towards the medians. A feature that is entirely null in a split stays null
    there. Writes and returns ``clean_samples``, partitioned by split.
    """
    return Output(spark, out_dir).write(
        "clean_samples", load_cleaned_samples(spark, data_dir), [SPLIT]
    )


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw labels to canonical class names and flag the labels that changed.

    Returns one row per sample. Only full matches of known typos are corrected, so other misspellings remain separate
    classes. Blank labels become null and are displayed as ``Unknown``.
    """
    samples = with_columns(read_raw_samples(spark, data_dir), {"typed": "class_label"})
    return cleaning.normalize_labels(
        samples, BEANS.label, BEANS.respellings
    ).selectExpr(
        "sample_id",
        "class_label",
        f"{display_label('class_label')} AS display_label",
        "class_label IS DISTINCT FROM typed AS was_changed",
    )


def parse_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numbers from each scan's two string features, which can contain units, placeholders and comments.

    Returns one row per scan. Unparseable values become null and are not imputed.
    """
    text_columns = ["solidity", "compactness"]
    scans = select_columns(
        read_table(spark, data_dir, "belt_scans"), "scan_id", *text_columns
    )
    return cleaning.parse_numeric(scans, text_columns).dropDuplicates(["scan_id"])


def repair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix negative areas and derive missing solidity and perimeter from each row's geometry.

    Returns one row per sample, with a flag for each repair. Existing values are kept even if they contradict the formula.
    """
    quality_flags = {
        "was_negative": "coalesce(area < 0, false)",
        "no_solidity": "solidity IS NULL",
        "no_perimeter": "perimeter IS NULL",
    }
    parsed = with_columns(
        cleaning.parse_numeric(read_raw_samples(spark, data_dir), FEATURES),
        quality_flags,
    )
    return cleaning.repair_rows(parsed, BEANS).selectExpr(
        "sample_id",
        "area",
        "solidity",
        "perimeter",
        "was_negative AS area_flipped",
        "no_solidity AND solidity IS NOT NULL AS solidity_rebuilt",
        "no_perimeter AND perimeter IS NOT NULL AS perimeter_rebuilt",
    )


@temporary_scratch()
def impute_median(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rank_error: float = 0.0,
) -> DataFrame:
    """Impute nulls with split medians and report each split's fill values and null counts.

    Only values that cannot be derived from geometry are imputed and counted as null. Writes ``filled_samples`` and
    ``fill_values``, and returns the latter, with one row per split and feature.
    """
    output = Output(spark, out_dir)
    repaired = cleaning.repair_rows(read_repartitioned_samples(spark, data_dir), BEANS)
    stat_exprs = {"n_present": "count({c})"}
    if rank_error:
        stat_exprs["median"] = f"{approx_quantiles_expr('{c}', [0.5], rank_error)}[0]"
    agg_exprs = {
        "n_rows": "count(*)",
        **column_expressions(FEATURES, struct(stat_exprs)),
    }
    split_stats = collect_or_checkpoint(
        aggregate(coalesce_for_sketching(repaired), [SPLIT], agg_exprs), len(SPLITS)
    )
    if rank_error:
        fill_values = Lookup(
            with_columns(
                split_stats.drop("n_rows"), column_expressions(FEATURES, "{c}.median")
            ),
            [SPLIT],
        )
    else:
        fill_values = Lookup(
            medians(repaired, [SPLIT], FEATURES, sizes=split_stats), [SPLIT]
        )
    summary_expr = struct(
        {
            "n_present": "{c}.n_present",
            "n_gaps": "n_rows - {c}.n_present",
            "fill_value": "median.{c}",
        }
    )
    feature_stats = melt(
        fill_values.attach(split_stats, "median"),
        [SPLIT],
        column_expressions(FEATURES, summary_expr),
    )
    _, report = run_concurrently(
        spark,
        lambda: output.write(
            "filled_samples", cleaning.fill_nulls(repaired, fill_values), [SPLIT]
        ),
        lambda: output.write(
            "fill_values", feature_stats.select(SPLIT, "feature", "value.*")
        ),
    )
    return report


def approx_impute_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute nulls with approximate medians, allowing a relative rank error of 0.001.

    One scan computes the counts and a quantile sketch per feature, regardless of split size; a second fills the nulls.
    """
    return impute_median(spark, data_dir, out_dir, APPROX_RANK_ERROR)


@temporary_scratch()
def impute_median_by_lot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute nulls with the harvest lot median, falling back to the split median, and report the imputed values.

    Beans from the same lot are similar, so the lot median is the better estimate. Writes ``lot_filled_samples``, and
    returns one row per missing value with its fill value and source.
    """
    repaired = cleaning.repair_rows(read_repartitioned_samples(spark, data_dir), BEANS)
    lot_medians, split_medians = run_concurrently(
        spark,
        lambda: cleaning.fit_medians(
            repaired.filter("lot_id IS NOT NULL"), FEATURES, [SPLIT, "lot_id"]
        ),
        lambda: cleaning.fit_medians(repaired, FEATURES, [SPLIT]),
    )
    joined = split_medians.attach(lot_medians.attach(repaired, "lot"), "split")
    fill_exprs = column_expressions(FEATURES, "coalesce({c}, lot.{c}, split.{c})")
    source_exprs = column_expressions(
        FEATURES,
        "nvl2({c}, NULL, nvl2(lot.{c}, 'lot', nvl2(split.{c}, 'split', 'none')))",
    )
    fill_source_expr = f"IF({count_matching_columns(FEATURES, '{c} IS NULL')} > 0, {struct(source_exprs)}, NULL)"
    imputed = with_columns(
        joined, {**fill_exprs, "fill_source": fill_source_expr}
    ).drop("lot", "split")
    written = Output(spark, out_dir).write("lot_filled_samples", imputed, [SPLIT])
    imputation_expr = struct({"fill_value": "{c}", "fill_source": "fill_source.{c}"})
    incomplete = written.filter("fill_source IS NOT NULL")
    imputations = melt(
        incomplete, ["sample_id"], column_expressions(FEATURES, imputation_expr)
    ).select("sample_id", "feature", "value.*")
    return imputations.filter("fill_source IS NOT NULL")


def clip_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip cleaned features to three standard deviations around the split mean and count the clipped values per row.

    This prevents misplaced decimal points from dominating distances without dropping rows. The bounds are computed
    once, with outliers included. Returns one row per sample.
    """
    cleaned = with_columns(
        load_cleaned_samples(spark, data_dir),
        {"before": struct(column_expressions(FEATURES, "{c}"))},
    )
    clipped = scaling.clip_sigma(cleaned, FEATURES, [SPLIT])
    n_clipped = count_matching_columns(FEATURES, "{c} != before.{c}")
    return clipped.selectExpr(
        "sample_id", SPLIT, *FEATURES, f"{n_clipped} AS n_clipped"
    )


def clean_with_train_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute and clip all splits using train statistics, so holdout rows are cleaned independently of each other.

    Returns one row per sample. Writes the medians and bounds to ``train_statistics``.
    """
    repaired = cleaning.repair_rows(read_repartitioned_samples(spark, data_dir), BEANS)
    statistics = TrainStatistics.fit(repaired.filter(IS_TRAIN), FEATURES)
    fitted.save_statistics(Output(spark, out_dir), statistics)
    return select_columns(statistics.apply(repaired), "sample_id", SPLIT, *FEATURES)


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning kept, corrected, derived, imputed or left null, per split and feature.

    Each value falls into exactly one category, so the counts in a row sum to the size of its split.
    """
    return cleaning.audit_repairs(read_raw_samples(spark, data_dir), BEANS)
