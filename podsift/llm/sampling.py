"""Bounded sampling of labelled texts for training compression dictionaries."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podsift.layout import DataError
from podsift.runtime.scratch import stage
from podsift.runtime.session import create_small_df


@dataclass(frozen=True)
class SampleSize:
    """Training sample limits: texts per label, total bytes and label count. Bytes are split evenly across labels."""

    texts_per_label: int
    total_bytes: int = 48 * 2**20
    labels: int = 512


def sample_texts_by_label(
    docs: DataFrame, labels: DataFrame, size: SampleSize
) -> dict[object, list[str]]:
    """Sample distinct texts for each ``label``, joining ``labels`` to ``docs`` on ``doc_id``.

    Sampling is hash-based on a narrow index, so it shuffles only the selected texts and is independent of partitioning.
    Duplicates count once. Null ids and labels, empty texts and texts over 25% of a label's byte budget are excluded.
    """
    hashed = docs.select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("key"),
        F.octet_length("text").alias("n_bytes"),
    )
    labelled = hashed.drop("text").join(
        labels.select("doc_id", "label").dropna(), "doc_id"
    )
    index = stage(
        labelled.filter("n_bytes > 0").select("label", "key", "n_bytes").distinct()
    )
    label_counts = index.groupBy("label").count()
    count_rows = label_counts.take(size.labels + 1)
    if len(count_rows) > size.labels:
        raise DataError(
            f"there are more than {size.labels} labels; raise SampleSize.labels"
        )
    bytes_per_label = size.total_bytes // max(len(count_rows), 1)

    # Downsample to about twice the target size first, so window partitions stay small even for frequent labels.
    candidates = (
        index.join(
            F.broadcast(
                create_small_df(docs.sparkSession, count_rows, label_counts.schema)
            ),
            "label",
        )
        .filter(F.pmod("key", "count") < 2 * size.texts_per_label)
        .filter(F.col("n_bytes") <= bytes_per_label // 4)
    )
    window = Window.partitionBy("label").orderBy("key")
    fits = (F.row_number().over(window) <= size.texts_per_label) & (
        F.sum("n_bytes").over(window) <= bytes_per_label
    )
    sampled_keys = (
        candidates.withColumn("fits", fits).filter("fits").select("label", "key")
    )
    texts = (
        hashed.join(F.broadcast(sampled_keys), "key")
        .select("label", "key", "text")
        .distinct()
    )

    sample = defaultdict(list)
    for row in sorted(texts.collect()):
        sample[row.label].append(row.text)
    return dict(sample)
