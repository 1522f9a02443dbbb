"""Test that streaming jobs produce the same final table regardless of arrival order or restarts."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from podsift.layout import Layout
from podsift.operators.hygiene import curate
from podsift.plans import evaluation_sql, results_sql
from podsift.sources import outputs
from podsift.sources.outputs import Output, Table
from podsift.sources.tables import read_table
from podsift.streaming import final_tables_sql, results, samples, scans
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    count_rows_moved,
    run_sql,
)

pytestmark = pytest.mark.slow

STREAMS = {
    results.stream_classification_metrics: (
        "score_log",
        evaluation_sql.CLASSIFICATION_METRICS,
    ),
    results.stream_upsert_results: ("run_documents", results_sql.CURRENT_ENTRIES),
    samples.stream_curate_samples: ("shape_samples", final_tables_sql.CURATED_SAMPLES),
    scans.stream_clean_scans: ("belt_scans", final_tables_sql.CLEAN_SCANS),
    scans.stream_score_scans: ("belt_scans", final_tables_sql.ROUTED_SCANS),
    scans.stream_hourly_rejections: ("belt_scans", final_tables_sql.HOURLY_REJECTIONS),
    scans.stream_feature_profile: ("belt_scans", final_tables_sql.FEATURE_PROFILE),
}


def interrupt_before_checkpoint_commit(job, *job_args) -> None:
    """Simulate a worst-case failure: a micro-batch is written to the sink but not committed to the checkpoint."""
    original_append = Table.append

    def append_then_fail(table, rows, batch_id=None):
        original_append(table, rows, batch_id)
        raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(Table, "append", append_then_fail)
        job(*job_args)


@pytest.mark.parametrize("job", STREAMS)
def test_output_is_unaffected_by_out_of_order_data_and_restart(
    spark, awkward_dir, tmp_path, job
):
    (table_name, expected_sql), input_dir = STREAMS[job], tmp_path / "feed"
    stream_source_dir = input_dir / f"{table_name}.parquet"
    stream_source_dir.mkdir(parents=True)
    for table_path in Path(awkward_dir).iterdir():
        if table_path.name != stream_source_dir.name:
            (input_dir / table_path.name).symlink_to(table_path)
    source_table = pq.read_table(Path(awkward_dir) / stream_source_dir.name)
    job_args = (spark, str(input_dir), str(tmp_path / "out"))

    pq.write_table(
        source_table.slice(len(source_table) // 2), stream_source_dir / "early.parquet"
    )
    job(*job_args)
    pq.write_table(
        source_table.slice(0, len(source_table) // 2),
        stream_source_dir / "late.parquet",
    )
    interrupt_before_checkpoint_commit(job, *job_args)
    assert_matches_sql(job(*job_args), awkward_dir, expected_sql)


def test_merge_cost_does_not_grow_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "SMALL_COMMIT_BYTES", 0)
    layout, rows_moved_per_batch = Layout(("x",)), []
    table = samples.curated_table(Output(spark, str(tmp_path / "out")), layout)
    for batch_id in range(40):
        ids = range(-100 * batch_id, -100 * batch_id + 100)
        splits = ["val" if n % 3 else "train" for n in ids]
        batch_data = {
            "sample_id": ids,
            "split_name": splits,
            "x": [n % 701 for n in ids],
            "class_label": ["A"] * 100,
        }
        pq.write_table(pa.table(batch_data), tmp_path / f"{batch_id}.parquet")
        with count_rows_moved(spark) as rows_moved:
            samples.merge_arrivals(
                table,
                spark.read.parquet(str(tmp_path / f"{batch_id}.parquet")),
                batch_id,
            )
        rows_moved_per_batch.append(rows_moved.total())
    assert 0 < max(rows_moved_per_batch) <= 1.1 * min(rows_moved_per_batch)
    table.compact_if_doubled()
    expected_df = curate(
        spark.read.parquet(*map(str, tmp_path.glob("*.parquet"))), layout
    )
    assert_same_rows(Table(spark, table.path).read(), expected_df)


def test_every_logged_score_is_evaluated_or_quarantined(spark, awkward_dir, tmp_path):
    n_evaluated = (
        results.stream_classification_metrics(spark, awkward_dir, str(tmp_path))
        .groupBy()
        .sum("n_rows")
        .first()[0]
    )
    n_quarantined = Output(spark, str(tmp_path)).table("ungraded_scores").read().count()
    assert n_evaluated + n_quarantined == len(
        run_sql(awkward_dir, "SELECT DISTINCT score_id FROM score_log")
    )
