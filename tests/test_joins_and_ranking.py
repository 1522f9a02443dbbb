"""Tests that joins and ranking return the same results whether or not their inputs fit in one process."""

import numpy as np
import pytest

from podsift.layout import DataError, Layout
from podsift.operators import hygiene, labels, ranking
from podsift.operators.joins import attach, fits_broadcast, join_on
from podsift.runtime.limits import MAX_BROADCAST_BYTES
from podsift.runtime.session import create_small_df
from tests.comparison import assert_same_rows, to_indexed_pandas


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def skewed_rows(spark):
    """Return a skewed DataFrame where a third of the keys are null and the rest are unique."""
    return spark.range(30_000, numPartitions=32).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS key"
    )


def test_attach_performs_null_safe_left_join(spark, either_size):
    df = skewed_rows(spark)
    lookup_df = df.where("key IS NULL OR key % 2 = 0").groupBy("key").count()
    expected_df = df.selectExpr(
        "id", "CASE WHEN key IS NULL THEN 10000L WHEN key % 2 = 0 THEN 1L END AS count"
    )
    assert_same_rows(
        attach(df, lookup_df, ["key"], "fact").select("id", "fact.count"), expected_df
    )


def test_hot_key_is_spread_across_partitions(spark, as_if_huge, set_for_test):
    set_for_test("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_for_test("spark.sql.shuffle.partitions", 32)
    df = skewed_rows(spark)
    joined_df = attach(df, df.groupBy("key").count(), ["key"], "fact")
    partition_ids = (
        to_indexed_pandas(joined_df.selectExpr("*", "spark_partition_id() AS task"))
        .query("key.isna()")
        .task
    )
    assert partition_ids.value_counts().max() < 2_000


@pytest.mark.parametrize(
    ("how", "kept"), [("left_semi", "{}"), ("left_anti", "NOT ({})")]
)
def test_salted_join_does_not_drop_or_duplicate_rows(spark, as_if_huge, how, kept):
    df = skewed_rows(spark)
    match_condition = "key IS NULL OR key % 2 = 0"
    keys_df = df.where(match_condition).select("key").distinct()
    assert_same_rows(
        join_on(df, keys_df, ["key"], how), df.where(kept.format(match_condition))
    )


def test_fits_broadcast_counts_bytes_not_rows(spark, set_for_test):
    set_for_test(MAX_BROADCAST_BYTES.setting, 1_000)
    assert fits_broadcast(spark.range(10).selectExpr("struct(array(string(id)))"))
    assert not fits_broadcast(
        spark.range(1).selectExpr("struct(array(repeat('x', 2000)))")
    )


def test_deduplication_compares_labels_but_leakage_check_ignores_them(
    spark, either_size
):
    layout = Layout(tuple("abcde"), row_id="id")
    cases = [
        (5, "train", 1.0, "X", "duplicate"),
        (2, "train", 1.0, "X", "kept"),
        (3, "train", 1.0, "Y", "kept"),
        (4, "train", 0.0, None, "kept"),
        (6, "train", 0.0, None, "duplicate"),
        (1, "test", 1.0, "Z", "leaked"),
        (7, "val", -0.0, "X", "leaked"),
        (8, "val", 3.0, "X", "kept"),
        (9, "test", 3.0, "X", "kept"),
        (10, "test", 3.0, "X", "kept"),
    ]
    df = create_small_df(
        spark,
        cases,
        "id int, split_name string, a double, class_label string, expected string",
    )
    df = df.selectExpr("*", "double(NULL) AS b", "1D AS c", "1D AS d", "1D AS e")
    # Spark's hash skips nulls, so this row's hash collides with the first training rows even though its values differ.
    df = df.union(spark.sql("SELECT 11, 'test', NULL, 'X', 'kept', 1D, 1D, 1D, 1D"))
    assert (
        hygiene.flag_duplicates_and_leakage(df, layout)
        .where("verdict = expected")
        .count()
        == 11
    )
    assert_same_rows(
        hygiene.curate(df, layout).select("id"),
        df.where("expected = 'kept'").select("id"),
    )


def test_batches_are_full_contiguous_and_independent_of_partitioning(
    spark, either_size
):
    df = spark.range(3_001).selectExpr("id", "IF(id < 2000, NULL, id % 50) AS file")
    batched = ranking.assign_batches(df, ["file"], "id", 32, seed=1).toArrow()
    for _, group in to_indexed_pandas(batched).groupby("file", dropna=False):
        assert sorted(group.batch_no * 32 + group.slot_no) == list(range(len(group)))
    assert_same_rows(
        ranking.assign_batches(df.repartition(3), ["file"], "id", 32, seed=1), batched
    )
    largest_group = to_indexed_pandas(batched).query("id < 2000")
    assert abs(np.corrcoef(largest_group.id, largest_group.batch_no)[0, 1]) < 0.1


def test_sample_has_requested_size_and_is_deterministic_per_seed(spark):
    def sample_ids(df, seed):
        return {row.id for row in ranking.sample_rows(df, "id", 100, seed).collect()}

    df = spark.range(1_000)
    assert len(sample_ids(df, 1)) == 100
    assert sample_ids(df, 1) == sample_ids(df.repartition(7), 1) != sample_ids(df, 2)
    assert sample_ids(spark.range(5), 1) == set(range(5))


def test_labels_are_encoded_in_code_point_order_not_by_frequency(spark):
    names = [
        "b",
        "b",
        "B",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        None,
    ]
    label_codes = labels.fit_label_codes(
        create_small_df(spark, zip(names), "label string"), "label"
    )
    assert labels.class_names(label_codes, "label") == sorted(set(names) - {None})
    with pytest.raises(DataError, match="'c'"):
        labels.require_known_labels(
            create_small_df(spark, zip(["b", "c", None]), "label string"),
            label_codes,
            "label",
        )


def test_encodes_high_cardinality_labels(spark, either_size):
    df = spark.range(5_000).selectExpr("id", "lpad(string(id), 4, '0') AS label")
    label_codes = labels.fit_label_codes(df, "label")
    assert (
        labels.encode_labels(df, label_codes).where("label_code = id").count() == 5_000
    )
    with pytest.raises(DataError, match="too many"):
        labels.class_names(label_codes, "label")
