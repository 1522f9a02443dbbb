"""Reference pandas implementation of CSV parsing, cleaning and preprocessing, used to verify the CSV jobs."""

import csv
import re

import numpy as np
import pandas as pd

from podsift.beans import LABEL_TYPOS
from tests.comparison import to_indexed_pandas, principal_axes, run_sql

NULL_MARKERS = {"", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"}
DECIMAL_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def read_raw_files(data_dir: str, table: str) -> dict[tuple[int, str], pd.DataFrame]:
    """Return valid rows as strings per (delivery, split), indexed by line number. Omit files with no valid rows."""
    files = {}
    for file_key, lines in to_indexed_pandas(
        run_sql(data_dir, f"FROM {table}")
    ).groupby(["delivery_id", "split_name"]):
        texts = {
            row.line_no: row.line_text.removesuffix("\r")
            for row in lines.sort_values("line_no").itertuples()
        }
        header = next(
            csv.reader([texts.pop(1, "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")])
        )
        rows = {
            n: next(csv.reader([text]))
            for n, text in texts.items()
            if text and text.count('"') % 2 == 0
        }
        rows = {
            n: row + [""] * (len(header) - len(row))
            for n, row in rows.items()
            if len(row) <= len(header)
        }
        if rows:
            raw_df = pd.DataFrame(rows.values(), list(rows), header)
            files[file_key] = raw_df.loc[:, ~raw_df.columns.duplicated()].map(
                lambda cell: None if cell in NULL_MARKERS else cell
            )
    return files


def is_numeric(cells: pd.Series) -> bool:
    """Return whether every non-null value is a numeric string."""
    return all(map(DECIMAL_PATTERN.fullmatch, cells.dropna()))


def numbers(cells: pd.Series) -> pd.Series:
    """Parse a column as floats, first stripping non-numeric characters if any value is not numeric."""
    texts = (
        cells if is_numeric(cells) else cells.str.replace(r"[^0-9.-]", "", regex=True)
    )
    parsed = texts.map(
        lambda text: (
            float(text)
            if isinstance(text, str) and DECIMAL_PATTERN.fullmatch(text)
            else np.nan
        )
    )
    return finite(parsed)


def finite(values: pd.Series) -> pd.Series:
    """Replace infinite values with NaN."""
    return values.where(np.isfinite(values))


def cleaned(raw_df: pd.DataFrame, label_col: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return a file's repaired, median-imputed features and normalized labels. All-null features are dropped."""
    df = pd.DataFrame(
        {name: numbers(raw_df[name]) for name in raw_df if name != label_col},
        raw_df.index,
    )
    if "Area" in df:
        df["Area"] = df.Area.abs()
    if {"Solidity", "Area", "ConvexArea"} <= set(df):
        df["Solidity"] = df.Solidity.fillna(finite(df.Area / df.ConvexArea))
    if {"Perimeter", "Area", "roundness"} <= set(df):
        df["Perimeter"] = df.Perimeter.fillna(
            finite((4 * np.pi * df.Area / df.roundness) ** 0.5)
        )
    normalized_labels = [
        (text or "").strip().upper()
        for text in raw_df.get(label_col, [None] * len(raw_df))
    ]
    labels = pd.Series(
        [LABEL_TYPOS.get(text, text) or None for text in normalized_labels],
        raw_df.index,
        object,
    )
    df = df.dropna(axis=1, how="all")
    return df.fillna(df.median()), labels


def clip_to_three_sigma(df: pd.DataFrame) -> pd.DataFrame:
    """Clip each column to within three sample standard deviations of its mean."""
    return (
        df.clip(df.mean() - 3 * df.std(), df.mean() + 3 * df.std(), axis=1)
        if len(df) > 1
        else df
    )


def scaled(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    """Standardize each column using the training mean and population standard deviation."""
    return (df - train_df.mean()) / train_df.std(ddof=0).where(
        train_df.nunique() > 1, 1
    )


def components(
    df: pd.DataFrame, train_df: pd.DataFrame, n_components: int = 10
) -> np.ndarray:
    """Project onto train_df's top principal components. Missing or near-zero-variance components are NaN."""
    projected = np.full((len(df), n_components), np.nan)
    if len(train_df) > 1:
        variances, axes = principal_axes(scaled(train_df, train_df))
        axes = axes[variances * (len(train_df) - 1) / len(train_df) >= 1e-6][
            :n_components
        ]
        projected[:, : len(axes)] = scaled(df, train_df) @ axes.T
    return projected
