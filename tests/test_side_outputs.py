"""Test the side output tables that jobs write in addition to their returned result."""

import pytest

from podsift.beans import FEATURES
from podsift.plans import evaluation, scoring, scoring_sql
from podsift.sources.outputs import Output
from podsift.streaming import scans as scan_streams
from tests.comparison import assert_matches_sql


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (scoring.score_scans, "review_queue"),
        (scan_streams.stream_score_scans, "scans_to_review"),
    ],
)
def test_low_confidence_scans_are_queued_with_raw_features(
    spark, data_dir, output, job, name
):
    job(spark, data_dir, output.folder)
    queued_df = output.table(name).read().select("scan_id", *FEATURES)
    low_confidence_sql = (
        f"SELECT scan_id FROM ({scoring_sql.SCAN_SCORES}) WHERE prediction = -1"
    )
    assert queued_df.count()
    expected_sql = f"SELECT DISTINCT {', '.join(queued_df.columns)} FROM belt_scans WHERE scan_id IN ({low_confidence_sql})"
    assert_matches_sql(queued_df, data_dir, expected_sql)


def test_every_logged_score_is_predicted_or_quarantined(spark, awkward_dir, output):
    predicted_df = evaluation.predict_with_rejection(
        spark, awkward_dir, output.folder
    ).select("score_id")
    quarantined_df = output.table("unusable_scores").read().select("score_id")
    assert quarantined_df.count()
    assert_matches_sql(
        predicted_df.union(quarantined_df),
        awkward_dir,
        "SELECT DISTINCT score_id FROM score_log",
    )
