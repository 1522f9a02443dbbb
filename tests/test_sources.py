"""Test output tables, scratch storage, CSV files and the result store."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from podsift.plans.results import results_chart_data, upsert_results
from podsift.runtime import scratch
from podsift.runtime.session import map_concurrently, create_small_df
from podsift.sources import outputs
from podsift.sources.outputs import Output
from podsift.sources.tables import read_repartitioned, read_table
from tests.comparison import assert_same_rows, count_rows_moved


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "out put"))


def test_failed_write_preserves_existing_rows_and_rerun_overwrites_them(spark, output):
    output.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        output.write(
            "numbers",
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('stopped'), id) AS id"
            ),
        )
    table = output.table("numbers")
    assert table.read().count() == 3
    assert sorted(table.replace(table.read().filter("id > 0")).collect()) == [
        (1,),
        (2,),
    ]
    assert len(table.obsolete_folders()) == 1


def test_empty_partitioned_table_preserves_schema(spark, output):
    empty_df = spark.range(0).selectExpr("string(id) AS part", "id")
    assert output.write("nothing", empty_df, ["part"]).dtypes == empty_df.dtypes


def test_reading_missing_output_raises(output):
    with pytest.raises(FileNotFoundError):
        output.table("absent").read()
    with pytest.raises(FileNotFoundError):
        output.load_text("absent.json")


def test_append_is_idempotent_for_replayed_batch(spark, output):
    table = output.table("log")
    for batch_id in (0, 1, 1):
        table.append(spark.range(2), batch_id)
    assert table.read().count() == 4


def test_upsert_replaces_all_rows_for_key_across_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_SMALL_COMMITS", 2)
    table = output.table("keyed", keys=["key"])
    expected = {}
    for update in [{"a": [1, 2], None: [3]}, {"a": [4]}, {"b": [5]}, {None: [6, 7]}]:
        table.append(
            create_small_df(
                spark,
                [(key, n) for key in update for n in update[key]],
                "key string, n int",
            )
        )
        expected |= update
        assert sorted(row.n for row in table.read().collect()) == sorted(
            sum(expected.values(), [])
        )
    assert table.obsolete_folders()


def test_only_small_commits_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_SMALL_COMMITS", 2)
    monkeypatch.setattr(outputs, "SMALL_COMMIT_BYTES", 20_000)
    table = output.table("keyed", keys=["id"])
    table.append(spark.range(50_000).selectExpr("id", "0 AS version"))
    with count_rows_moved(spark) as rows_moved:
        for version in range(1, 6):
            table.append(
                spark.range(version, 9, numPartitions=1).selectExpr(
                    "id", f"{version} AS version"
                )
            )
    assert (
        rows_moved.total() < 500
        and len(table.obsolete_folders()) == 6
        and table.read().count() == 50_000
    )
    assert sorted(table.read().filter("id < 10").collect()) == list(
        enumerate([0, 1, 2, 3, 4, 5, 5, 5, 5, 0])
    )


def test_scratch_files_are_written_under_shared_dir(spark):
    shared_dir = urlparse(scratch.get_shared_dir(spark)).path
    assert shared_dir.startswith(
        urlparse(spark.conf.get(scratch.CHECKPOINT_DIR_KEY, "")).path
    )
    assert urlparse(scratch.stage(spark.range(1)).inputFiles()[0]).path.startswith(
        shared_dir
    )


def test_temporary_scratch_cleans_up_only_its_own_files(spark):
    shared_dir = Path(urlparse(scratch.get_shared_dir(spark)).path)
    existing_df = scratch.stage(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with scratch.temporary_scratch():
        staged_df, pinned_df = map_concurrently(
            spark,
            lambda materialize: materialize(existing_df),
            [scratch.stage, scratch.pin],
        )
        written_df = Output(spark).write("both", staged_df.union(pinned_df))
        assert len(set(shared_dir.iterdir()) - paths_before) == 3
    assert [
        path.name.partition("-")[0] for path in set(shared_dir.iterdir()) ^ paths_before
    ] == ["output"]
    assert (existing_df.count(), written_df.count()) == (3, 6)


def test_only_tables_with_few_files_are_repartitioned(spark, data_dir, tmp_path):
    samples_df = read_repartitioned(spark, data_dir, "shape_samples")
    assert samples_df.rdd.getNumPartitions() > 1
    assert_same_rows(samples_df, read_table(spark, data_dir, "shape_samples"))
    samples_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "shape_samples.parquet")
    )
    assert read_repartitioned(spark, str(tmp_path), "shape_samples").inputFiles()


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_chart_data_raises_when_result_store_is_missing(
    spark, small_dir, tmp_path: Path
):
    with pytest.raises(FileNotFoundError):
        results_chart_data(spark, small_dir, store_dir=str(tmp_path))
