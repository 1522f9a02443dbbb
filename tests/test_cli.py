"""CLI tests, with three synthetic CSV files from a non-bean domain."""

import json

import numpy as np
import pytest

from podsift import cli


@pytest.fixture
def csv_files(tmp_path):
    rng, paths = np.random.default_rng(0), []
    for split, n_rows in {"train": 300, "val": 40, "test": 60}.items():
        lines = ["nut.width,Height (mm),Class"]
        for row in range(n_rows):
            width, height = rng.normal(10 + 8 * (row % 2), 1, 2)
            lines.append(
                f"{width:.4f} cm,{'?' if row == 3 else height},{[' acorn', 'Walnut'][row % 2]}"
            )
        paths.append(tmp_path / f"{split}.csv")
        paths[-1].write_text("\r\n".join(lines))
    return [str(path) for path in paths]


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(args)


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())
