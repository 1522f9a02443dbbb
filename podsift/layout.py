"""Column roles and cleaning rules for labelled tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

SPLIT = "split_name"
SPLITS = ("train", "val", "test")
IS_TRAIN = f"{SPLIT} = 'train'"
IS_VAL = f"{SPLIT} = 'val'"
IS_TEST = f"{SPLIT} = 'test'"
IS_HOLDOUT = f"{SPLIT} IN ('val', 'test')"
FILE_KEYS = ("delivery_id", SPLIT)
DEFAULT_SEED = 42


class DataError(ValueError):
    """Raised when the input data is invalid. The message describes the problem."""


@dataclass(frozen=True)
class Formula:
    """A rule that imputes a missing ``target`` using a SQL ``expression`` over the ``inputs`` of the same row."""

    target: str
    inputs: tuple[str, ...]
    expression: str


@dataclass(frozen=True)
class Layout:
    """The column roles of a table. Splits are always identified by the ``split_name`` column.

    ``respellings`` maps known typos in uppercased labels to the correct label. ``non_negative`` lists the features
    for which a minus sign is a data entry error.
    """

    features: tuple[str, ...]
    label: str = "class_label"
    row_id: str = "sample_id"
    respellings: Mapping[str, str] = field(default_factory=dict)
    non_negative: tuple[str, ...] = ()
    formulas: tuple[Formula, ...] = ()

    @classmethod
    def infer(cls, df: DataFrame, label: str, row_id: str) -> "Layout":
        """Infer a layout by treating every column except the label, row id and split as a feature."""
        return cls(
            tuple(name for name in df.columns if name not in (label, row_id, SPLIT)),
            label,
            row_id,
        )
