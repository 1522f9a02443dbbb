"""Tests for CSV profiling, preprocessing and experiment jobs against a pandas reference."""

import json

import numpy as np
import pandas as pd
import pytest

from podsift.layout import FILE_KEYS
from podsift.plans import reports
from podsift.sources.outputs import Output
from podsift.sources.tables import read_table
from tests import plain_csv
from tests.comparison import to_indexed_pandas

LINE_KEYS = (*FILE_KEYS, "line_no")


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "out"))


@pytest.fixture
def mixed_files(tmp_path):
    """Write synthetic CSVs with one bean feature and column names that resemble each other and internal columns."""
    rng = np.random.default_rng(0)
    paths = [tmp_path / f"{split}.csv" for split in ("train", "val", "test")]
    for path in paths:
        lines = (
            ",".join([*map(str, rng.normal(size=7)), ["oak", "Elm "][row % 2]])
            for row in range(40)
        )
        path.write_text(
            "\n".join(["Area,area,Weight,weight,line_no,Class,Text,Tree", *lines])
        )
    return list(map(str, paths))


def reference_profile(raw_df: pd.DataFrame, is_train: bool) -> dict[str, dict]:
    features_df, labels = plain_csv.cleaned(raw_df, "Class")
    density_peaks = {}
    for name, values in features_df.filter(
        ["Area", "Perimeter", "roundness", "Solidity"]
    ).items():
        if values.nunique() > 1:
            bandwidth = values.std() * len(values) ** -0.2
            deltas = (
                np.linspace(
                    values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
                )[:, None]
                - values.to_numpy()
            )
            density_peaks[name] = np.exp(-((deltas / bandwidth) ** 2) / 2).mean(
                axis=1
            ).max() / (bandwidth * np.sqrt(2 * np.pi))
    null_counts = raw_df.isna().sum()
    sections = {
        "missing": null_counts[null_counts > 0],
        "class_rows": labels.value_counts(),
        "density_peak": density_peaks,
    }
    if not is_train:
        return sections

    numeric_df = raw_df.drop(columns="Class", errors="ignore").loc[
        :, lambda df: df.apply(plain_csv.is_numeric)
    ]
    parsed_df = numeric_df.apply(plain_csv.numbers)
    q1 = parsed_df.quantile(0.25)
    q3 = parsed_df.quantile(0.75)
    class_medians = (
        features_df.filter(["Area", "roundness", "Solidity", "AspectRation"])
        .groupby(labels)
        .median()
    )
    scaled_df = plain_csv.scaled(features_df, features_df) * (features_df.nunique() > 1)
    cumulative_variance = pd.Series(
        np.linalg.eigvalsh(scaled_df.T @ scaled_df)[::-1].cumsum(),
        map(str, range(1, features_df.shape[1] + 1)),
    )
    return sections | {
        "spellings": raw_df.filter(["Class"]).nunique(),
        "unit_suffix": raw_df.filter(["Compactness"])
        .map(lambda text: "cm" in (text or ""))
        .sum(),
        "outliers": (
            (parsed_df < q1 - 1.5 * (q3 - q1)) | (parsed_df > q3 + 1.5 * (q3 - q1))
        ).sum()[lambda n: n > 0],
        "correlation": {
            f"{a}|{b}": r
            for a, correlations in features_df.corr().items()
            for b, r in correlations.items()
        },
        "class_median": {
            f"{label}|{name}": median
            for name, medians in class_medians.items()
            for label, median in medians.items()
        },
        "cumulative_variance": cumulative_variance / cumulative_variance.max(),
    }


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_profiles_each_delivery_with_its_own_schema(spark, request, folder, output):
    folder = request.getfixturevalue(folder)
    expected = {
        (delivery, section, split, item): value
        for (delivery, split), raw_df in plain_csv.read_raw_files(
            folder, "csv_lines"
        ).items()
        for section, stats in reference_profile(raw_df, split == "train").items()
        for item, value in stats.items()
    }
    report = reports.profile_csv_deliveries(spark, folder, output.folder)
    actual = to_indexed_pandas(report, *report.columns[:4]).figure
    assert sorted(actual.index) == sorted(expected)
    assert actual.to_dict() == pytest.approx(expected, rel=1e-9, abs=1e-9, nan_ok=True)
    points, sample = (
        to_indexed_pandas(output.table(name).read(), *LINE_KEYS)
        for name in ("plane_points", "plot_sample")
    )
    assert (
        sample.groupby("delivery_id")
        .size()
        .equals(points.groupby("delivery_id").size().clip(upper=1_000))
    )
    assert all(
        output.table(name).read().count()
        for name in ("malformed_lines", "outlying_points")
    )
    assert output.table("left_out_columns").exists()


def test_profiles_csv_files_with_arbitrary_columns_and_label(spark, mixed_files):
    report = to_indexed_pandas(
        reports.profile_report(spark, ".", csv_files=mixed_files, label="Tree"),
        "section_name",
    )
    assert len(report.loc["correlation"]) == 49 and set(
        report["item"]["class_rows"]
    ) == {"OAK", "ELM"}
