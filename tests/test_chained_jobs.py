"""Tests that run different jobs in sequence against a shared state directory."""

from tests.support import assert_matches_reference_sql, rows
from threadtone.plans import (
    analysis,
    findings,
    learning,
    loading,
    quality,
    runs,
    streams,
)
from threadtone.project import Project


def test_consume_after_ingest_leaves_nothing_pending_and_replay_rebuilds_table(
    spark, awkward_dir, tmp_path
):
    loading.ingest_documents(spark, awkward_dir, tmp_path)
    consumed_df = streams.consume_topic(spark, awkward_dir, tmp_path)
    expected_df = Project(spark, awkward_dir).analyse(
        consumed_df.select("comment_id", "text"), "text"
    )
    assert rows(consumed_df, *expected_df.columns) == rows(expected_df)

    # Deliberately corrupt the data files: a rebuild must not depend on the old table.
    for file in tmp_path.glob("comments/*/*.parquet"):
        file.write_bytes(b"damaged")
    replayed_df = loading.replay_topic(spark, awkward_dir, tmp_path)
    assert_matches_reference_sql(replayed_df, "replay_topic", awkward_dir)


def test_downstream_jobs_process_all_rows_of_partially_analysed_table(
    spark, awkward_dir, tmp_path
):
    video_id = Project(spark, awkward_dir).comments().first().video_id
    analysed_df = analysis.analyse_comments(spark, awkward_dir, tmp_path, video_id)
    assert (
        0 < analysed_df.filter("sentiment_label IS NULL").count() < analysed_df.count()
    )

    spam_count = (
        quality.spam_filter(spark, awkward_dir, tmp_path).filter("is_spam").count()
    )
    report_df = findings.findings_report(spark, awkward_dir, tmp_path)
    removals_df = (
        Project(spark, awkward_dir, tmp_path).report("findings").read("removals")
    )
    assert dict(rows(removals_df, "rule", "removed_count"))["spam"] == spam_count > 0
    assert_matches_reference_sql(report_df, "findings_report", awkward_dir)

    topics_df = learning.comment_topics(spark, awkward_dir, tmp_path)
    assert (
        not analysed_df.filter("sentiment_label IS NULL")
        .join(topics_df, "comment_id")
        .isEmpty()
    )
    assert_matches_reference_sql(
        runs.full_run(spark, awkward_dir, tmp_path), "full_run", awkward_dir
    )
