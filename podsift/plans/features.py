"""Feature engineering jobs that turn cleaned rows into classifier inputs."""

from pyspark.sql import DataFrame, SparkSession

from podsift.beans import BEANS, FEATURES
from podsift.functions.sql import with_columns, column_expressions, select_columns
from podsift.layout import DEFAULT_SEED, IS_HOLDOUT, IS_TRAIN, SPLIT, SPLITS, Layout
from podsift.operators import hygiene, labels, preparation, ranking
from podsift.operators.cleaning import clean_table, normalize_labels
from podsift.operators.preparation import DEFAULT_COMPONENTS
from podsift.operators.profiling import build_pca_loadings_table
from podsift.operators.projection import NO_PROJECTION, FeatureSpace, assemble
from podsift.operators.scaling import clip_sigma
from podsift.plans.inputs import (
    load_cleaned_samples,
    load_cleaned_train,
    read_distinct_scans,
    read_raw_samples,
    read_repartitioned_samples,
)
from podsift.runtime.scratch import stage, temporary_scratch
from podsift.runtime.session import run_concurrently
from podsift.sources import fitted
from podsift.sources.outputs import Output
from podsift.sources.tables import read_repartitioned, read_table

__all__ = [
    "assemble_features",
    "assign_batches",
    "encode_labels",
    "pca_loadings",
    "pca_wide_vectors",
    "prepare_features",
    "prepare_generic_table",
    "prepare_unlabelled_scans",
    "standardize",
]

EMBEDDING_WIDTH = 64
LINE_ITEMS = Layout(
    ("l_quantity", "l_extendedprice", "l_discount", "l_tax"), label="l_returnflag"
)


@temporary_scratch()
def prepare_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_components: int = DEFAULT_COMPONENTS,
) -> DataFrame:
    """Clean, curate, clip, standardize, project and label-encode the samples, and save the fitted parameters.

    Set ``n_components`` to -1 to skip PCA. Writes and returns ``prepared_samples``. The written table is partitioned
    by split and also has a feature vector column. Also writes ``split_report``, ``feature_space`` and ``label_codes``.
    Fails on a missing split, an all-null feature or a label not seen in the training split.
    """
    raw_df = read_repartitioned_samples(spark, data_dir)
    output = Output(spark, out_dir)
    raw_counts = preparation.require_splits(raw_df, SPLITS)
    prepared = preparation.prepare(raw_df, BEANS, n_components)
    prepared_df = select_columns(
        prepared.rows(),
        "sample_id",
        SPLIT,
        "label_code",
        *prepared.space.outputs,
        "features",
    )
    written_df, *_ = run_concurrently(
        spark,
        lambda: output.write("prepared_samples", prepared_df, [SPLIT]),
        lambda: output.write(
            "split_report",
            preparation.report_dropped_rows(raw_counts, prepared.clipped),
        ),
        lambda: fitted.save_preparation(output, prepared),
    )
    return written_df.drop("features")


@temporary_scratch()
def prepare_unlabelled_scans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fit_dir: str | None = None,
) -> DataFrame:
    """Transform the belt scans using the feature space fitted on the samples, without refitting it.

    ``fit_dir`` is the output directory of an earlier ``prepare_features`` run. If omitted, the feature space is fitted
    and saved first. Like any holdout set, the scans are imputed and clipped using their own statistics. Writes and
    returns ``prepared_scans``, with one row per scan.
    """
    output = Output(spark, out_dir)
    if fit_dir is None:
        fitted.save_space(output, _fit_on_train(spark, data_dir))
    feature_space = fitted.load_space(Output(spark, fit_dir or output.folder))
    scans_df = preparation.prepare_holdout(
        stage(read_distinct_scans(spark, data_dir)), BEANS, feature_space
    )
    return output.write("prepared_scans", scans_df).drop("features")


def standardize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clip the curated rows per split, then standardize all splits using the training mean and standard deviation.

    Returns one row per retained sample, with all sixteen features. Saves the scaling parameters, which holdout rows
    do not affect.
    """
    train_df, holdout_df = hygiene.curate_splits(
        load_cleaned_samples(spark, data_dir, complete=True), BEANS
    )
    (clipped_train_df, feature_space), clipped_holdout_df = run_concurrently(
        spark,
        lambda: preparation.clip_and_fit_feature_space(train_df, BEANS, NO_PROJECTION),
        lambda: clip_sigma(stage(holdout_df), FEATURES, [SPLIT]),
    )
    fitted.save_space(Output(spark, out_dir), feature_space)
    return select_columns(
        feature_space.standardize(clipped_train_df.unionByName(clipped_holdout_df)),
        "sample_id",
        SPLIT,
        *FEATURES,
    )


@temporary_scratch()
def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PCA loadings of the training split.

    Returns one row per component and feature. These are the components that ``prepare_features`` projects onto.
    """
    return build_pca_loadings_table(spark, _fit_on_train(spark, data_dir))


def pca_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute and standardize the embeddings, then reduce them to ten principal components.

    Vectors whose length is not ``EMBEDDING_WIDTH`` are dropped, and all-null dimensions are filled with 0.
    """
    dimension_exprs = {
        f"position_{index}": f"get(embedding, {index})"
        for index in range(EMBEDDING_WIDTH)
    }
    embeddings_df = read_repartitioned(spark, data_dir, "embeddings").filter(
        f"size(embedding) = {EMBEDDING_WIDTH}"
    )
    cleaned_df = clean_table(
        with_columns(embeddings_df, dimension_exprs).drop("embedding"),
        Layout(tuple(dimension_exprs)),
        keys=(),
    )
    imputed_df = with_columns(
        cleaned_df, column_expressions(dimension_exprs, "coalesce({c}, 0D)")
    )
    return (
        FeatureSpace.fit(imputed_df, list(dimension_exprs), DEFAULT_COMPONENTS)
        .transform(imputed_df)
        .drop("features")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the cleaned features of each sample and scan into a dense vector, keeping ids and labels separate.

    ``origin`` identifies each row's source table. Scans are unlabelled and are imputed with their own medians.
    """
    samples_df, scans_df = run_concurrently(
        spark,
        lambda: load_cleaned_samples(spark, data_dir, complete=True),
        lambda: clean_table(
            stage(read_distinct_scans(spark, data_dir)), BEANS, keys=(), complete=True
        ),
    )
    samples_df = samples_df.selectExpr(
        "'shape_samples' AS origin", "sample_id AS row_id", *FEATURES, "class_label"
    )
    scans_df = scans_df.selectExpr(
        "'belt_scans' AS origin", "scan_id AS row_id", *FEATURES
    )
    assembled_df = assemble(
        samples_df.unionByName(scans_df, allowMissingColumns=True), FEATURES
    )
    return select_columns(assembled_df, "origin", "row_id", "features", "class_label")


def encode_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a label encoding on the training split, then encode and decode all labels. Fails on unseen labels.

    Codes are assigned by sort order rather than frequency, so they stay stable when the class balance shifts. Returns
    one row per sample and writes the mapping to ``label_codes``.
    """
    samples_df = normalize_labels(
        read_raw_samples(spark, data_dir), BEANS.label, BEANS.respellings
    )
    codes_df = labels.fit_label_codes(samples_df.filter(IS_TRAIN), BEANS.label)
    labels.require_known_labels(samples_df.filter(IS_HOLDOUT), codes_df, BEANS.label)
    Output(spark, out_dir).write(fitted.LABEL_CODES, codes_df)
    decoded_df = labels.decode_labels(
        labels.encode_labels(samples_df, codes_df),
        codes_df,
        BEANS.label,
        "decoded_label",
    )
    return decoded_df.selectExpr(
        "sample_id",
        SPLIT,
        "label_code",
        "decoded_label",
        f"{codes_df.count()} AS n_classes",
    )


def assign_batches(
    spark: SparkSession,
    data_dir: str,
    n_epochs: int = 2,
    batch_size: int = 64,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the deduplicated, labelled training rows to mini-batches, in a new random order for each epoch.

    Returns one row per epoch and sample, with its batch and its position in that batch. Only the last batch of an
    epoch may be smaller than ``batch_size``.
    """
    deduplicated_df = hygiene.deduplicate_rows(
        load_cleaned_train(spark, data_dir), BEANS, keys=()
    )
    labelled_df = stage(
        select_columns(deduplicated_df, "sample_id", "class_label")
    ).filter("class_label IS NOT NULL")
    epochs_df = labelled_df.selectExpr(
        f"explode(sequence(1, {n_epochs})) AS epoch_no", "*"
    )
    return ranking.assign_batches(
        epochs_df, ["epoch_no"], "sample_id", batch_size, seed
    )


def prepare_generic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, clip, standardize and label-encode ``lineitem``, a table with no geometry rules or row key.

    The whole table is treated as one training set, and no rows are dropped.
    """
    cleaned_df = clean_table(
        read_table(spark, data_dir, "lineitem"), LINE_ITEMS, keys=()
    )
    return preparation.scale_and_encode(cleaned_df, LINE_ITEMS).rows.drop(
        LINE_ITEMS.label
    )


def _fit_on_train(spark: SparkSession, data_dir: str) -> FeatureSpace:
    train_df = stage(
        hygiene.deduplicate_rows(load_cleaned_train(spark, data_dir), BEANS)
    )
    return preparation.clip_and_fit_feature_space(train_df, BEANS, DEFAULT_COMPONENTS)[
        1
    ]
