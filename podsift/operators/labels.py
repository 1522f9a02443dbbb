"""Integer encoding of class labels."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from podsift.functions.sql import with_columns, select_columns, quote
from podsift.layout import DataError
from podsift.operators.joins import join_on
from podsift.operators.ranking import add_sorted_positions
from podsift.runtime.scratch import collect_or_checkpoint, pin
from podsift.runtime.session import create_small_df

# A classifier has one output per class, so exceeding this many distinct labels raises an error.
MAX_MODEL_CLASSES = 1_000
_MAX_NAMED_IN_ERROR = 20


def fit_label_codes(
    df: DataFrame, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Build the code table that maps each group's distinct labels to a ``label_code``."""
    codes = assign_label_codes(_distinct_labels(df, label_col, keys), label_col, keys)
    return codes if codes.isLocal() else pin(codes)


def assign_label_codes(
    materialized_labels: DataFrame, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based ``label_code`` in code-point order, dropping null labels. Expects one row per group and label."""
    labels = materialized_labels.filter(f"{quote(label_col)} IS NOT NULL")
    if not materialized_labels.isLocal():
        return with_columns(
            add_sorted_positions(labels, keys, [label_col]),
            {"label_code": "int(position)"},
        ).drop("position")
    counters = defaultdict(count)
    sorted_rows = sorted(labels.collect(), key=itemgetter(label_col))
    encoded = [
        (*row, next(counters[tuple(row[key] for key in keys)])) for row in sorted_rows
    ]
    return create_small_df(
        labels.sparkSession,
        encoded,
        StructType(list(labels.schema)).add("label_code", "integer"),
    )


def encode_labels(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``label_code``, which is null if the label is null or absent from the code table."""
    return join_on(
        df, codes, [name for name in codes.columns if name != "label_code"], "left"
    )


def decode_labels(
    df: DataFrame, codes: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Map each ``label_code`` back to its label and add it as ``output_col``."""
    join_keys = [name for name in codes.columns if name != label_col]
    return join_on(
        df, codes.withColumnRenamed(label_col, output_col), join_keys, "left"
    )


def require_known_labels(df: DataFrame, codes: DataFrame, label_col: str) -> None:
    """Raise a ``DataError`` listing the unseen labels if any non-null label is absent from the code table."""
    labels = _distinct_labels(df, label_col).filter(f"{quote(label_col)} IS NOT NULL")
    unseen = labels.join(codes, label_col, "left_anti")
    if examples := unseen.orderBy(quote(label_col)).take(_MAX_NAMED_IN_ERROR):
        n_omitted = unseen.count() - len(examples)
        label_names = ", ".join(repr(row[0]) for row in examples)
        raise DataError(
            f"labels that train lacks: {label_names}"
            + (f" and {n_omitted} more" if n_omitted else "")
        )


def class_names(codes: DataFrame, label_col: str) -> list[str]:
    """Return the labels ordered by ``label_code``, one per classifier output."""
    rows = codes.orderBy("label_code").take(MAX_MODEL_CLASSES + 1)
    if len(rows) > MAX_MODEL_CLASSES:
        raise DataError(
            f"{label_col} has more than {MAX_MODEL_CLASSES} distinct values, too many for classes"
        )
    return [row[label_col] for row in rows]


def _distinct_labels(
    df: DataFrame, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    return collect_or_checkpoint(
        select_columns(df, *keys, label_col).distinct(), MAX_MODEL_CLASSES
    )
