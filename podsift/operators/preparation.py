"""Preprocessing pipeline that turns raw splits into model-ready data."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from podsift.layout import SPLIT, DataError, Layout
from podsift.operators.cleaning import clean_table, fill_nulls, fit_medians
from podsift.operators.hygiene import curate_splits
from podsift.operators.joins import Lookup
from podsift.operators.labels import (
    encode_labels,
    fit_label_codes,
    require_known_labels,
)
from podsift.operators.projection import FeatureSpace
from podsift.operators.scaling import (
    clip,
    clip_sigma,
    fit_clip_bounds,
    fit_scaling,
    standardize,
)
from podsift.runtime.scratch import stage
from podsift.runtime.session import run_concurrently, create_small_df

DEFAULT_COMPONENTS = 10

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedData:
    """Curated, clipped rows from all splits, with the feature space and label codes fitted on the train split."""

    layout: Layout
    clipped: DataFrame
    space: FeatureSpace
    codes: DataFrame

    def rows(self) -> DataFrame:
        """Return id, split, label, ``label_code`` and the transformed features as columns and a ``features`` vector."""
        return self.space.transform(encode_labels(self.clipped, self.codes))


@dataclass(frozen=True)
class TrainStatistics:
    """Medians and clip bounds fitted on the train split only. Applying them is stateless, so they support streaming."""

    medians: Lookup
    bounds: Lookup

    @classmethod
    def fit(
        cls, repaired_train: DataFrame, features: Sequence[str]
    ) -> "TrainStatistics":
        """Fit the medians, then fit the clip bounds on the median-imputed rows."""
        medians = fit_medians(repaired_train, features)
        return cls(
            medians, fit_clip_bounds(fill_nulls(repaired_train, medians), features)
        )

    def apply(self, repaired_df: DataFrame) -> DataFrame:
        """Impute nulls with the medians and clip values to the bounds."""
        return clip(fill_nulls(repaired_df, self.medians), self.bounds)


class ScaledData(NamedTuple):
    """Standardized, label-encoded rows with their per-group scaling parameters and label codes."""

    rows: DataFrame
    scaling: Lookup
    codes: DataFrame


def prepare(
    raw_df: DataFrame, layout: Layout, n_components: int = DEFAULT_COMPONENTS
) -> PreparedData:
    """Clean, drop duplicate and leaked rows, clip, then fit scaling, PCA and label codes on the train split.

    Raises an error if a feature is entirely null in a split or a holdout label does not occur in the train split.
    """
    return prepare_cleaned(
        clean_table(raw_df, layout, complete=True), layout, n_components
    )


def prepare_cleaned(
    cleaned_df: DataFrame, layout: Layout, n_components: int = DEFAULT_COMPONENTS
) -> PreparedData:
    """Run the remaining steps of :func:`prepare` on data that is already cleaned and has no null features."""
    spark = cleaned_df.sparkSession
    train, holdout = curate_splits(cleaned_df, layout)

    def validate_and_clip_holdout() -> tuple[DataFrame, DataFrame]:
        staged, codes = run_concurrently(
            spark, lambda: stage(holdout), lambda: fit_label_codes(train, layout.label)
        )
        require_known_labels(staged, codes, layout.label)
        return clip_sigma(staged, layout.features, [SPLIT]), codes

    (clipped_train, space), (clipped_holdout, codes) = run_concurrently(
        spark,
        lambda: clip_and_fit_feature_space(train, layout, n_components),
        validate_and_clip_holdout,
    )
    return PreparedData(
        layout, clipped_train.unionByName(clipped_holdout), space, codes
    )


def clip_and_fit_feature_space(
    staged_train: DataFrame, layout: Layout, n_components: int
) -> tuple[DataFrame, FeatureSpace]:
    """Clip the deduplicated train rows and fit the feature space on the result."""
    clipped = clip_sigma(staged_train, layout.features, [SPLIT])
    return clipped, FeatureSpace.fit(clipped, layout.features, n_components)


def prepare_holdout(
    raw_df: DataFrame, layout: Layout, space: FeatureSpace
) -> DataFrame:
    """Impute and clip new rows, labelled or not, as a single separate split, then apply the fitted feature space."""
    return space.transform(
        clip_sigma(clean_table(raw_df, layout, keys=(), complete=True), layout.features)
    )


def scale_and_encode(
    cleaned_df: DataFrame, layout: Layout, keys: Sequence[str] = ()
) -> ScaledData:
    """Clip, standardize and label-encode each group as an independent training set. No rows are dropped."""

    def clip_and_fit_scaling() -> tuple[DataFrame, Lookup]:
        clipped = clip_sigma(cleaned_df, layout.features, keys)
        return clipped, fit_scaling(clipped, layout.features, keys)

    (clipped, scaling), codes = run_concurrently(
        cleaned_df.sparkSession,
        clip_and_fit_scaling,
        lambda: fit_label_codes(cleaned_df, layout.label, keys),
    )
    return ScaledData(
        encode_labels(standardize(clipped, scaling), codes), scaling, codes
    )


def require_splits(raw_df: DataFrame, required: Sequence[str]) -> dict[str, int]:
    """Return the row count of each required split, raising ``DataError`` if any is empty."""
    counts = _count_rows_by_split(raw_df, required)
    missing = [name for name in required if name not in counts]
    if missing:
        raise DataError(f"splits without rows: {', '.join(missing)}")
    return counts


def report_dropped_rows(raw_counts: dict[str, int], curated_df: DataFrame) -> DataFrame:
    """Log and return the raw, duplicate, leaked and kept row counts for each split."""
    kept_counts = _count_rows_by_split(curated_df, list(raw_counts))
    report = []
    for split, n_raw in sorted(raw_counts.items()):
        n_kept = kept_counts.get(split, 0)
        n_duplicates, n_leaked = (
            (n_raw - n_kept, 0) if split == "train" else (0, n_raw - n_kept)
        )
        report.append((split, n_raw, n_duplicates, n_leaked, n_kept))
        log.info(
            "%s: %d rows, %d duplicates dropped, %d leaked rows removed, %d kept",
            *report[-1],
        )
    schema = f"{SPLIT} string, n_raw bigint, n_duplicates bigint, n_leaked bigint, n_kept bigint"
    return create_small_df(curated_df.sparkSession, report, schema)


def _count_rows_by_split(df: DataFrame, splits: Sequence[str]) -> dict[str, int]:
    return dict(df.filter(df[SPLIT].isin(*splits)).groupBy(SPLIT).count().collect())
