"""Build all profiling tables for the raw splits of one or more datasets, using as few scans as possible.

One scan pre-aggregates the raw rows by label and data quality pattern, which also provides the group sizes needed
downstream. Raw quartiles and imputation medians are computed together, and outliers are flagged while the cleaned rows
are staged. One more scan computes the moments used for correlations, PCA, scaling and density bandwidths.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from podsift.functions.numeric import finite
from podsift.functions.sql import (
    aggregate,
    array,
    with_columns,
    column_expressions,
    select_columns,
    literal,
    melt,
    quote,
)
from podsift.functions.text import display_label
from podsift.layout import DEFAULT_SEED, IS_TRAIN, SPLIT, Layout
from podsift.operators import profiling
from podsift.operators.cleaning import normalize_labels, repair_rows
from podsift.operators.density import density_curves
from podsift.operators.group_spaces import (
    fit_group_feature_spaces,
    transform_group_features,
)
from podsift.operators.joins import Lookup
from podsift.operators.projection import NO_PROJECTION
from podsift.operators.quantiles import compute_quantiles
from podsift.operators.ranking import sample_groups
from podsift.runtime.scratch import stage

_WEIGHT = "_n_alike"


class Profile:
    """Profiling tables computed from shared intermediate results.

    ``raw`` holds the source rows, and ``parsed`` holds the same rows with numeric features. ``keys`` identify a dataset.

    ``columns`` provides two arrays, each covering the layout's features followed by its label: ``names`` holds the
    display names (null if a split lacks the column), and ``is_numeric`` indicates whether the source column is numeric.
    ``absent`` is passed through to ``repair_rows``.
    """

    def __init__(
        self,
        raw: DataFrame,
        parsed: DataFrame,
        layout: Layout,
        columns: Lookup,
        unit: str,
        keys: Sequence[str] = (),
        absent: str | None = None,
    ):
        self.layout = layout
        self.columns = columns
        self.unit = unit
        self.split = [*keys, SPLIT]
        self.all_columns = [*layout.features, layout.label]
        numeric_columns = profiling.get_numeric_columns(raw, layout.features)
        self.texts = [name for name in layout.features if name not in numeric_columns]
        pattern_exprs = column_expressions(
            numeric_columns, "IF({c} IS NULL OR isnan({c}), NULL, '')"
        )
        pattern_exprs |= column_expressions(
            self.texts,
            f"IF({{c}} IS NULL OR contains({{c}}, {literal(unit)}), {{c}}, '')",
        )
        agg_exprs = {layout.row_id: f"min({quote(layout.row_id)})", _WEIGHT: "count(*)"}
        self.dirt = stage(
            aggregate(
                with_columns(raw, pattern_exprs),
                [*self.split, *self.all_columns],
                agg_exprs,
            )
        )

        self.as_read = {
            f"_read_{index}": quote(name) for index, name in enumerate(layout.features)
        }
        repaired_df = repair_rows(with_columns(parsed, self.as_read), layout, absent)
        quantile_columns = [*layout.features, *self.as_read]
        sizes = self._sizes(self.dirt, self.split)
        self.quartiles = Lookup(
            compute_quantiles(
                repaired_df,
                self.split,
                quantile_columns,
                profiling.QUARTILES,
                sizes=sizes,
            ),
            self.split,
        )
        self.cleaned = stage(self._fill_and_mark(repaired_df), [SPLIT, "_has_outlier"])
        self.train = self.cleaned.filter(IS_TRAIN)
        self.moments = fit_group_feature_spaces(
            self.cleaned, self.split, layout.features
        )
        self.spaces = self.moments.filter(IS_TRAIN)

    def label_spellings(self) -> DataFrame:
        """Return each raw label spelling and its normalized label, per split."""
        return profiling.label_spellings(self.dirt, self.split, self.layout, _WEIGHT)

    def spelling_counts(self) -> DataFrame:
        """Return the label's ``column_name`` and ``n_spellings`` for each split that has a label column."""
        counts_df = aggregate(
            self.dirt,
            self.split,
            {"n_spellings": f"count(DISTINCT {quote(self.layout.label)})"},
        )
        return self._named(
            with_columns(counts_df, {"column_name": literal(self.layout.label)}),
            "column_name",
        )

    def unit_suffixes(self) -> DataFrame:
        """Count the values containing the unit per split and text column, and include the first few as examples."""
        counts_df = profiling.token_pollution(
            self.dirt, self.split, self.texts, self.layout.row_id, self.unit, _WEIGHT
        )
        return self._named(counts_df, "column_name")

    def missing_counts(self) -> DataFrame:
        """Count missing values per split and raw column, omitting columns that have none."""
        return self._named(
            profiling.missing_counts(self.dirt, self.split, self.all_columns, _WEIGHT),
            "column_name",
        )

    def outlier_counts(self) -> DataFrame:
        """Return Q1, Q3 and the outlier count for each split and numeric raw column that has outliers."""
        outliers_df = self.cleaned.filter("_has_outlier").selectExpr(
            *self.split, "explode(_outlying) AS place"
        )
        counts_df = self.quartiles.attach(
            aggregate(outliers_df, outliers_df.columns, {"n_outliers": "count(*)"}),
            "_found",
        )
        quartiles_expr = f"{array(f'_found.{name}' for name in self.as_read)}[place]"
        output_exprs = {
            "feature": "_columns.names[place]",
            "q1": f"{quartiles_expr}[0]",
            "q3": f"{quartiles_expr}[2]",
        }
        numeric_df = self.columns.attach(counts_df, "_columns").filter(
            "_columns.is_numeric[place]"
        )
        return select_columns(
            with_columns(numeric_df, output_exprs),
            *self.split,
            *output_exprs,
            "n_outliers",
        )

    def left_out_columns(self) -> DataFrame:
        """Return the features that exist in each split but are entirely null even after repair."""
        medians_df = melt(
            self.quartiles.facts,
            self.split,
            column_expressions(self.layout.features, "get({c}, 1)"),
        )
        return self._named(medians_df.filter("value IS NULL").drop("value"), "feature")

    def class_balance(self) -> DataFrame:
        """Return the row count and proportion of each normalized label, per split."""
        return profiling.class_balance(
            self._classes(), self.split, self.layout.label, _WEIGHT
        )

    def density_curves(self, features: Sequence[str]) -> DataFrame:
        """Compute density curves for the given cleaned features, per split."""
        feature_indices = literal(
            [self.layout.features.index(name) for name in features]
        )
        stats_df = self.moments.selectExpr(
            "*", "posexplode(used) AS (index, place)"
        ).selectExpr(
            *self.split,
            f"int(array_position({feature_indices}, place)) - 1 AS _column",
            "n_rows AS n",
            "lowest[index] AS low",
            "highest[index] AS high",
            "scales[index] * sqrt(try_divide(n_rows, n_rows - 1)) AS deviation",
        )
        curves_df = density_curves(
            self.cleaned, self.split, features, spreads=stats_df.filter("_column >= 0")
        )
        return self._named(curves_df, "feature")

    def class_boxes(self, features: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Return box plot statistics and outliers for the given cleaned features, per class in the training split."""
        class_keys = [*self.split, self.layout.label]
        is_labelled = f"{quote(self.layout.label)} IS NOT NULL"
        sizes = self._sizes(
            self._classes().filter(IS_TRAIN).filter(is_labelled), class_keys
        )
        row_id = self.layout.row_id
        long_df = profiling.unpivot_with_outlier_bounds(
            self.train.filter(is_labelled), class_keys, features, 0.0, [row_id], sizes
        )
        box_stats_df, outliers_df = profiling.compute_box_stats_and_outliers(
            long_df, class_keys, row_id
        )
        return self._named(box_stats_df, "feature"), self._named(outliers_df, "feature")

    def correlations(self) -> DataFrame:
        """Return Pearson's r for each ordered pair of non-empty features in the training split, or null if undefined."""
        matrix_rows_df = self.columns.attach(self.spaces, "_columns").selectExpr(
            "*", "posexplode(correlations) AS (a, line)"
        )
        return matrix_rows_df.selectExpr(
            *self.split, "_columns", "used", "a", "posexplode(line) AS (b, r)"
        ).selectExpr(
            *self.split,
            "_columns.names[used[a]] AS feature_a",
            "_columns.names[used[b]] AS feature_b",
            f"{finite('r')} AS pearson_r",
        )

    def variance_shares(self) -> DataFrame:
        """Return the explained variance ratio of each principal component in the training split."""
        return profiling.variance_shares(self.spaces, self.split)

    def plane_points(self) -> DataFrame:
        """Project the training rows onto the first two principal components."""
        projected_df = transform_group_features(
            self.train, self.spaces, self.split, self.layout.features, 2
        )
        return self._for_plotting(
            projected_df, "get(features, 0) AS pc1", "get(features, 1) AS pc2"
        )

    def plot_sample(self, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
        """Uniformly sample each dataset's training rows, returning standardized ``features`` and ``feature_names``."""
        sampled_df = sample_groups(
            self.train, self.split[:-1], self.layout.row_id, size, seed
        )
        scaled_df = transform_group_features(
            sampled_df, self.spaces, self.split, self.layout.features, NO_PROJECTION
        )
        names_expr = "transform(used, place -> _columns.names[place]) AS feature_names"
        return self._for_plotting(
            self.columns.attach(scaled_df, "_columns"), "features", names_expr
        )

    def _fill_and_mark(self, repaired_df: DataFrame) -> DataFrame:
        """Impute nulls with the median and store the indices of features with outlier raw values in ``_outlying``."""
        outlier_index_exprs = []
        for index, name in enumerate(self.as_read):
            lower_bound, upper_bound = profiling.outlier_bound_exprs(
                f"get(_found.{name}, 0)", f"get(_found.{name}, 2)"
            ).values()
            outlier_index_exprs.append(
                f"IF({name} < {lower_bound} OR {name} > {upper_bound}, {index}, NULL)"
            )
        impute_exprs = column_expressions(
            self.layout.features, "coalesce({c}, get(_found.{c}, 1))"
        )
        outlier_exprs = {
            "_outlying": f"array_compact({array(outlier_index_exprs)})",
            "_has_outlier": "size(_outlying) > 0",
        }
        cleaned_df = with_columns(
            self.quartiles.attach(repaired_df, "_found"), impute_exprs | outlier_exprs
        )
        return select_columns(
            cleaned_df,
            *self.split,
            self.layout.row_id,
            *self.all_columns,
            *outlier_exprs,
        )

    def _classes(self) -> DataFrame:
        return normalize_labels(self.dirt, self.layout.label, self.layout.respellings)

    def _named(self, df: DataFrame, column: str) -> DataFrame:
        display_name_expr = f"_columns.names[int(array_position({literal(self.all_columns)}, {column})) - 1]"
        named_df = with_columns(
            self.columns.attach(df, "_columns"), {column: display_name_expr}
        )
        return named_df.filter(f"{column} IS NOT NULL").drop("_columns")

    def _for_plotting(self, df: DataFrame, *output_exprs: str) -> DataFrame:
        label = quote(self.layout.label)
        return df.selectExpr(
            *self.split,
            quote(self.layout.row_id),
            f"{display_label(label)} AS {label}",
            *output_exprs,
        )

    @staticmethod
    def _sizes(weighted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return aggregate(weighted_df, keys, {"n_rows": f"sum({_WEIGHT})"})
