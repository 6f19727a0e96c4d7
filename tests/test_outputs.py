"""Tests for the side outputs that plans write in addition to the rows they return."""

import csv

from tests.builders import block, write_landing_tables, pages, record, response, stored
from tests.support import rows
from threadtone.plans import (
    analysis,
    collecting,
    dashboard,
    findings,
    loading,
    quality,
    streams,
)
from threadtone.project import Project
from threadtone.sources.topic import DECODED_SCHEMA, decode


def test_published_messages_are_written_to_topic(spark, awkward_dir, tmp_path):
    published_df = collecting.publish_messages(spark, awkward_dir, tmp_path)
    topic_df = spark.read.parquet(str(tmp_path / "topic"))
    assert rows(topic_df, "msg_key", "msg_value") == rows(
        published_df, "msg_key", "msg_value"
    )


def test_messages_are_ordered_by_catalog_position_then_page(spark, tmp_path):
    first = record("twice", "on page 1")
    duplicate = record("twice", "on page 2")
    data_dir = write_landing_tables(
        tmp_path / "landed",
        video_catalog=[block(2, "demos", "a"), block(1, "demos", "z")],
        video_responses=[response("a"), response("z")],
        comment_pages=pages("a", [record("c", "last")])
        + pages("z", [first], [duplicate])[::-1],
    )
    collecting.publish_messages(spark, data_dir, tmp_path)
    messages = rows(
        decode(spark.read.parquet(str(tmp_path / "topic"))), "msg_offset", "text"
    )
    assert [text for _, text in messages] == ["on page 1", "on page 2", "last"]


def test_filtered_panels_match_dashboard_snapshot(spark, awkward_dir, tmp_path):
    filters = {"category": "teardowns", "label": "positive"}
    dashboard.dashboard_snapshot(spark, awkward_dir, tmp_path, **filters)
    snapshot = Project(spark, awkward_dir, tmp_path).report("dashboard")
    for panel, plan in [
        ("timeline", dashboard.timeline_daily),
        ("words", dashboard.label_word_weights),
        ("videos", dashboard.top_videos),
    ]:
        panel_df = plan(spark, awkward_dir, **filters)
        assert rows(panel_df) == rows(snapshot.read(panel), *panel_df.columns) != []


def test_routing_decodes_and_writes_all_valid_messages(spark, awkward_dir, tmp_path):
    streams.stream_quarantine(spark, awkward_dir, tmp_path)
    routed = (
        Project(spark, awkward_dir, tmp_path)
        .log("routed/decoded", DECODED_SCHEMA)
        .read()
    )
    assert rows(routed.drop("sent_at")) == rows(
        loading.decode_messages(spark, awkward_dir)
    )


def test_topic_replay_is_idempotent(spark, awkward_dir, tmp_path):
    def replay_and_collect() -> list[tuple]:
        loading.replay_topic(spark, awkward_dir, tmp_path)
        return rows(Project(spark, awkward_dir, tmp_path).comments())

    assert replay_and_collect() == replay_and_collect()


def test_reingestion_changes_only_ingested_at(spark, awkward_dir, tmp_path):
    first = loading.ingest_documents(spark, awkward_dir, tmp_path)
    second = loading.ingest_documents(spark, awkward_dir, tmp_path)
    assert rows(first.drop("ingested_at")) == rows(second.drop("ingested_at"))
    assert rows(first, "ingested_at") != rows(second, "ingested_at")


def test_refresh_engagement_updates_counts_without_inserting_rows(spark, tmp_path):
    data_dir = write_landing_tables(
        tmp_path / "landed",
        stored_comments=[stored("a", like_count=None), stored("b")],
        comment_pages=pages("v", [record("a", like_count=4), record("unknown")]),
    )
    state_dir = tmp_path / "state"
    assert rows(
        loading.refresh_engagement(spark, data_dir, state_dir), "like_gain"
    ) == [(None,)]
    assert loading.refresh_engagement(spark, data_dir, state_dir).isEmpty()
    table = Project(spark, data_dir, state_dir).comments()
    assert rows(table, "comment_id", "like_count") == [("a", 4), ("b", 1)]


def test_analysis_reports_counts_per_video(spark, tmp_path):
    comments = [
        stored("a", "good"),
        stored("b", None),
        stored("c", "bad", video_id="w"),
    ]
    data_dir = write_landing_tables(tmp_path / "landed", stored_comments=comments)

    def analyse_and_read_report() -> list[tuple]:
        analysis.analyse_comments(spark, data_dir, tmp_path / "state")
        return rows(
            Project(spark, data_dir, tmp_path / "state")
            .report("analysis")
            .read("videos")
        )

    assert analyse_and_read_report() == [("v", 2, 1, 1, 0), ("w", 1, 0, 0, 1)]
    assert analyse_and_read_report() == [("v", 0, 1, 1, 0), ("w", 0, 0, 0, 1)]


def test_writes_spam_to_separate_partition_and_reports_removals(spark, tmp_path):
    # The spam comment is synthetic.
    comments = [
        stored("kept"),
        stored("link", "see WWW.example.test"),
        stored("foreign", video_id="w"),
        stored("undated", published_at=None),
    ]
    responses = [response("w", default_audio_language="ar")]
    data_dir = write_landing_tables(
        tmp_path / "landed", stored_comments=comments, video_responses=responses
    )
    project = Project(spark, data_dir, tmp_path / "state")

    quality.spam_filter(spark, data_dir, project.state_dir)
    spam_df = spark.read.parquet(
        f"{project.versions('screened_comments').latest()}/is_spam=true"
    )
    assert rows(spam_df, "comment_id") == [("link",)]
    assert rows(project.report("spam").read("share"), "spam_pct") == [(25.0,)]

    findings.findings_report(spark, data_dir, project.state_dir)
    removals = rows(
        project.report("findings").read("removals"), "rule", "removed_count"
    )
    assert dict(removals) == {"spam": 1, "language": 1, "period": 1, "any": 3}


def test_review_sheet_is_valid_csv_with_formulas_escaped(spark, tmp_path):
    texts = {"a": 'two\n"lines", one cell', "b": "=1+1"}
    data_dir = write_landing_tables(
        tmp_path / "landed", stored_comments=[stored(*pair) for pair in texts.items()]
    )
    quality.review_sample(spark, data_dir, tmp_path / "state")
    (csv_path,) = tmp_path.glob("state/review_sheets/*/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        cells = {row["comment_id"]: row["text"] for row in csv.DictReader(csv_file)}
    assert cells == texts | {"b": "'=1+1"}
