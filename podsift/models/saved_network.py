"""Load and apply a pretrained network that is stored, with its input scaling, as a table of tensors."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from podsift.functions.scores import REJECTION_THRESHOLD, class_name
from podsift.functions.sql import array, with_columns, literal, quote
from podsift.layout import DataError, Layout
from podsift.models.base import classify_by_probability
from podsift.models.network import Network, tensor_shapes
from podsift.operators.cleaning import repair_rows

INPUT_LIMIT = 3

_SCALING = ("input.fill", "input.mean", "input.scale")


@dataclass(frozen=True)
class SavedNetwork:
    """A pretrained network that scores rows independently, so it supports both batch and streaming DataFrames."""

    layout: Layout
    classes: Sequence[str]
    scaling: list[tuple[float, float, float]]
    network: Network

    @classmethod
    def load(
        cls,
        tensors_df: DataFrame,
        layout: Layout,
        classes: Sequence[str],
        hidden_sizes: Sequence[int] = (128, 64, 32),
    ) -> "SavedNetwork":
        """Load rows of ``tensor_name``, ``dims`` and ``numbers``. Raise ``DataError`` on missing or invalid tensors."""
        widths = (len(layout.features), *hidden_sizes, len(classes))
        shapes = dict.fromkeys(_SCALING, widths[:1]) | tensor_shapes(widths)
        tensors = {
            row.tensor_name: row
            for row in tensors_df.filter(tensors_df.tensor_name.isin(*shapes)).collect()
        }
        for name, shape in shapes.items():
            if name not in tensors:
                raise DataError(f"the saved network lacks the tensor {name}")
            values = np.array(tensors[name].numbers, dtype=float)
            if (
                tuple(tensors[name].dims) != shape
                or values.size != math.prod(shape)
                or not np.isfinite(values).all()
            ):
                raise DataError(
                    f"the tensor {name} must hold {' x '.join(map(str, shape))} finite numbers"
                )
        values_by_name = {name: row.numbers for name, row in tensors.items()}
        scaling = list(zip(*(values_by_name[name] for name in _SCALING)))
        return cls(
            layout, classes, scaling, Network.from_tensors(widths, values_by_name)
        )

    def with_inputs(self, raw_df: DataFrame) -> DataFrame:
        """Clean raw rows and replace the feature columns with an imputed, scaled and clipped ``features`` vector."""
        scaled_exprs = [
            f"(coalesce({quote(name)}, {literal(fill_value)}) - {literal(mean)}) / {literal(scale)}"
            for name, (fill_value, mean, scale) in zip(
                self.layout.features, self.scaling
            )
        ]
        features_expr = array(
            f"greatest(-{INPUT_LIMIT}D, least({expr}, {INPUT_LIMIT}D))"
            for expr in scaled_exprs
        )
        return with_columns(
            repair_rows(raw_df, self.layout), {"features": features_expr}
        ).drop(*self.layout.features)

    def classify(self, df: DataFrame, detailed: bool = False) -> DataFrame:
        """Add ``confidence``, both predictions and ``predicted_label``, plus ``probabilities`` if ``detailed``."""
        scored_df = classify_by_probability(
            df, self.network.probabilities, REJECTION_THRESHOLD, detailed
        )
        return with_columns(
            scored_df, {"predicted_label": class_name("prediction", self.classes)}
        )
