"""Correlations, standardization and PCA, derived from feature moments computed in a single scan."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from podsift.functions.sql import (
    array,
    rename_by_position,
    with_columns,
    select_columns,
    literal,
    quote,
)
from podsift.layout import DataError
from podsift.operators.matrices import in_blocks, map_vectors, reduce_partitions

NO_PROJECTION = -1


@dataclass(frozen=True)
class Moments:
    """Row count, means and scatter matrix for a set of columns. Columns containing nulls produce NaN entries."""

    columns: tuple[str, ...]
    n_rows: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of ``columns`` over all rows."""
        summary = reduce_partitions(
            rename_by_position(select_columns(df, *columns)),
            _summarize_batches,
            merge_summaries,
        )
        return cls.from_summary(columns, summary)

    @classmethod
    def from_summary(cls, columns: Sequence[str], summary: tuple | None) -> "Moments":
        """Build moments from a :func:`compute_summary_stats` result. A summary of None represents empty input."""
        if summary is None:
            return cls(
                tuple(columns),
                0,
                np.full(len(columns), np.nan),
                np.full((len(columns),) * 2, np.nan),
            )
        n_rows, means, scatter, min_values, max_values = summary
        has_variance = min_values != max_values
        return cls(
            tuple(columns),
            n_rows,
            np.where(has_variance, means, min_values),
            scatter * np.outer(has_variance, has_variance),
        )

    @property
    def scales(self) -> np.ndarray:
        """Population standard deviations, with 1 for constant columns."""
        stddevs = np.sqrt(np.diag(self.scatter) / self.n_rows)
        return np.where(stddevs == 0, 1.0, stddevs)

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for undefined entries."""
        norms = np.sqrt(np.diag(self.scatter))
        norms = np.where(norms > 0, norms, np.nan)
        matrix = np.clip(self.scatter / np.outer(norms, norms), -1.0, 1.0)
        np.fill_diagonal(matrix, norms / norms)
        return matrix

    def principal_axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Run PCA on the standardized columns and return the components' sample variances and unit axes.

        Axes are returned one per row, in descending order of variance. Eigenvector signs are arbitrary, so each axis is
        flipped as needed to make its largest-magnitude loading positive.
        """
        self._require_values()
        covariance = (
            self.scatter / np.outer(self.scales, self.scales) / max(self.n_rows - 1, 1)
        )
        variances, eigenvectors = np.linalg.eigh(covariance)
        axes = eigenvectors.T[::-1]
        magnitudes = np.abs(axes)
        max_loading_indices = np.argmax(
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - 1e-12, axis=1
        )
        return (
            np.maximum(variances[::-1], 0.0),
            axes * np.sign(axes[np.arange(len(axes)), max_loading_indices])[:, None],
        )

    def _require_values(self) -> None:
        if not self.n_rows:
            raise DataError("there are no rows to fit on")
        incomplete_columns = [
            name for name, mean in zip(self.columns, self.means) if np.isnan(mean)
        ]
        if incomplete_columns:
            raise DataError(
                f"features with missing values: {', '.join(incomplete_columns)}"
            )


@dataclass(frozen=True)
class FeatureSpace:
    """A fitted standard scaler, optionally followed by a PCA projection without whitening.

    ``variances`` covers all components, including those not retained in ``axes``.
    """

    features: list[str]
    means: list[float]
    scales: list[float]
    variances: list[float]
    axes: list[list[float]] | None

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], n_components: int
    ) -> "FeatureSpace":
        """Fit on data with no missing values. Pass ``NO_PROJECTION`` as ``n_components`` to standardize only."""
        return cls.from_moments(Moments.of(df, features), n_components)

    @classmethod
    def from_moments(cls, moments: Moments, n_components: int) -> "FeatureSpace":
        """Fit from precomputed moments."""
        if n_components != NO_PROJECTION and not 1 <= n_components <= len(
            moments.columns
        ):
            raise ValueError(
                f"cannot take {n_components} components of {len(moments.columns)} features"
            )
        variances, axes = moments.principal_axes()
        retained_axes = (
            None if n_components == NO_PROJECTION else axes[:n_components].tolist()
        )
        return cls(
            list(moments.columns),
            moments.means.tolist(),
            moments.scales.tolist(),
            variances.tolist(),
            retained_axes,
        )

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpace":
        """Deserialize a feature space from the output of :meth:`to_json`."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize all fitted parameters to JSON without loss of precision."""
        return json.dumps(asdict(self), indent=2)

    @property
    def outputs(self) -> list[str]:
        """Names of the columns that replace the input features in :meth:`transform`."""
        return (
            self.features
            if self.axes is None
            else list(component_column_exprs(len(self.axes)))
        )

    @property
    def variance_kept(self) -> float:
        """Fraction of the standardized features' variance explained by the output columns."""
        return sum(self.variances[: len(self.outputs)]) / sum(self.variances)

    def narrowed(self, n_components: int) -> "FeatureSpace":
        """Return a copy with only the first ``n_components`` axes, or no axes for ``NO_PROJECTION``."""
        return replace(
            self,
            axes=None if n_components == NO_PROJECTION else self.axes[:n_components],
        )

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their centred and scaled values."""
        feature_stats = zip(self.features, self.means, self.scales)
        return with_columns(
            df,
            {
                name: f"({quote(name)} - {literal(mean)}) / {literal(scale)}"
                for name, mean, scale in feature_stats
            },
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with :attr:`outputs` and also assemble those into a ``features`` vector."""
        if self.axes is None:
            return assemble(self.standardize(df), self.features)
        means = np.array(self.means)
        weights = (np.array(self.axes) / self.scales).T
        project = partial(in_blocks, lambda block: (block - means) @ weights)
        assembled_df = assemble(df, self.features).drop(*self.features)
        projected_df = assembled_df.withColumn(
            "features", map_vectors(project, "features")
        )
        return with_columns(projected_df, component_column_exprs(len(self.axes)))


def component_column_exprs(n_components: int) -> dict[str, str]:
    """Build expressions that extract ``pc1``, ``pc2``, etc. from ``features``. Empty for ``NO_PROJECTION``."""
    return {f"pc{index + 1}": f"features[{index}]" for index in range(n_components)}


def assemble(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``features`` column that combines the given columns into a dense vector."""
    return with_columns(df, {"features": array(map(quote, columns))})


def compute_summary_stats(values: np.ndarray) -> tuple:
    """Return the row count, means, scatter matrix, minima and maxima for an array of shape (n_columns, n_rows)."""
    means = values.mean(axis=1)
    centred = values - means[:, None]
    return (
        values.shape[1],
        means,
        centred @ centred.T,
        values.min(axis=1),
        values.max(axis=1),
    )


def merge_summaries(left: tuple, right: tuple) -> tuple:
    """Merge two summaries using the pairwise update of Chan, Golub and LeVeque (1979).

    This avoids the catastrophic cancellation that can occur with raw sums of squares.
    """
    (n_a, mean_a, scatter_a, min_a, max_a), (n_b, mean_b, scatter_b, min_b, max_b) = (
        left,
        right,
    )
    n_rows, delta = n_a + n_b, mean_b - mean_a
    scatter = scatter_a + scatter_b + np.outer(delta, delta) * (n_a * n_b / n_rows)
    return (
        n_rows,
        mean_a + delta * (n_b / n_rows),
        scatter,
        np.minimum(min_a, min_b),
        np.maximum(max_a, max_b),
    )


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield compute_summary_stats(
            np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
                np.float64,
            )
        )
