"""Shared Spark session and test data fixtures."""

import os
from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from podsift.runtime import limits
from podsift.runtime.session import build_session
from podsift.sources.tables import SCHEMAS
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": os.environ.get("TEST_MASTER", "local[*]"),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the 1,000-sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the 10,000-sample dataset, which is large enough for training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Create a copy of the small dataset with injected nulls, hot keys and handwritten edge cases."""
    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_dir), target_dir)
    return str(target_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Create a dataset in which every table except ``saved_network`` is empty."""
    target_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        pq.write_table(
            table if name == "saved_network" else table.slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


@pytest.fixture
def set_for_test(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    with ExitStack() as cleanup:

        def set_conf(key: str, value) -> None:
            previous_value = spark.conf.get(key, None)
            cleanup.callback(
                lambda: (
                    spark.conf.unset(key)
                    if previous_value is None
                    else spark.conf.set(key, previous_value)
                )
            )
            spark.conf.set(key, str(value))

        yield set_conf


@pytest.fixture
def as_if_huge(set_for_test):
    """Lower the size thresholds so that small inputs exercise the large-table code paths."""
    set_for_test(limits.MAX_BROADCAST_BYTES.setting, 0)
    set_for_test(limits.HOT_KEY_ROWS.setting, 20)
    set_for_test(limits.MAX_SORTED_GROUP_ROWS.setting, 12)
    set_for_test(limits.MAX_SORTED_COLUMN_ROWS.setting, 12)
    set_for_test("spark.sql.autoBroadcastJoinThreshold", -1)
