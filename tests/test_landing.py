"""Tests for raw landing formats (hand-written files and API logs) and the CLI."""

import json
from types import SimpleNamespace

import pytest

from tests.builders import NOON, document, record
from tests.support import rows
from threadtone import cli, runtime
from threadtone.plans.collecting import (
    catalog_videos,
    fetch_new_comments,
    video_headers,
)
from threadtone.plans.loading import document_audit
from threadtone.project import Project

WATCH_LIST = """
categories:
  reviews:
    - video_id: "v"
  empty:
"""


@pytest.fixture
def plain_files(tmp_path):
    envelope = {
        "response_id": 1,
        "video_id": "v",
        "fetched_at": NOON,
        "http_status": 200,
    }
    video = {
        "snippet": {"title": "T", "channelTitle": "C"},
        "statistics": {"viewCount": "12"},
    }
    comment = {
        "authorDisplayName": "bo",
        "textDisplay": "fine",
        "likeCount": 3,
        "publishedAt": NOON,
    }
    thread = {
        "id": "new",
        "snippet": {"totalReplyCount": 2, "topLevelComment": {"snippet": comment}},
    }
    contents = {
        "video_catalog.yaml": WATCH_LIST,
        "video_responses.jsonl": json.dumps(envelope | {"body": {"items": [video]}}),
        "comment_pages.jsonl": json.dumps(
            envelope | {"page_no": 1, "body": {"items": [thread]}}
        ),
        "video_documents/v.json": document("v", [record("saved", "not fine")])["body"],
        # Intentionally malformed.
        "video_documents/é a+b%.json": "{",
        "video_documents/empty.json": "",
        "sentiment_lexicon.txt": "fine\t1.0\t0.4\t[1, 1]\nFINE\t2.0\nsuper\t2.5\nnoise\n",
        "stop_words.txt": "The \n",
        "manual_reviews.csv": 'text,comment_id,manual_label\n"two\nlines",new,neutral\n',
    }
    (tmp_path / "landed" / "video_documents").mkdir(parents=True)
    for name, text in contents.items():
        (tmp_path / "landed" / name).write_text(text, encoding="utf-8")
    return str(tmp_path / "landed")


def test_cli_full_run_from_raw_files(spark, plain_files, tmp_path):
    pytest.importorskip("yaml")
    state_dir = str(tmp_path / "state")
    output = str(tmp_path / "summary")
    cli.main(
        ["full_run", plain_files, "--state-dir", state_dir, "--output", output], spark
    )

    assert rows(spark.read.parquet(output)) == [
        (False, "v", 2, 1, 0, 1),
        (True, None, 2, 1, 0, 1),
    ]
    comments = Project(spark, plain_files, state_dir).comments()
    assert rows(
        comments, "comment_id", "category", "author", "like_count", "reply_count"
    ) == [
        ("new", "reviews", "bo", 3, 2),
        ("saved", "reviews", "ann", 1, 0),
    ]


def test_cli_exposes_plan_parameters_as_options(spark, awkward_dir, capsys):
    cli.main(["timeline_daily", awkward_dir, "--start", "2025-12-01"], spark)
    stdout = capsys.readouterr().out
    assert "2025-12-01" in stdout and "2025-11" not in stdout


def test_parses_lexicon_stop_words_and_manual_reviews(spark, plain_files):
    landing = Project(spark, plain_files).landing
    lexicon = landing.table("sentiment_lexicon")
    assert rows(lexicon.filter("token IN ('dont', 'fine', 'noise', 'super')")) == [
        ("dont", None, None, True),
        ("fine", 1.5, None, False),
        ("super", 2.5, 0.293, False),
    ]
    assert rows(landing.table("stop_words")) == [("the",)]
    assert rows(landing.table("manual_reviews")) == [("new", None, "neutral", None)]


def test_casts_string_counts_in_raw_metadata_to_numbers(spark, plain_files):
    assert rows(video_headers(spark, plain_files), "channel_title", "view_count") == [
        ("C", 12)
    ]


def test_document_audit_lists_every_file_by_original_name(spark, plain_files, tmp_path):
    (tmp_path / "landed" / "video_documents" / "_id.json").write_text("{}")
    assert rows(document_audit(spark, plain_files), "file_name", "status") == [
        ("_id.json", "empty"),
        ("empty.json", "unreadable"),
        ("v.json", "ok"),
        ("é a+b%.json", "unreadable"),
    ]


def test_reads_video_catalog_from_directory(spark, tmp_path):
    pytest.importorskip("yaml")
    catalog_dir = tmp_path / "video_catalog.yaml"
    catalog_dir.mkdir()
    (catalog_dir / "b.yaml").write_text(WATCH_LIST)
    (catalog_dir / "a.yaml").write_text(
        "categories: {news: [{video_id: 12}], demos: [{video_id: v}]}"
    )
    (catalog_dir / "c.yaml").write_text("categories: {news: [{video_id: w}]}")
    expected = [("12", "news", 1, 1), ("v", "demos", 2, 2), ("w", "news", 3, 1)]
    assert rows(catalog_videos(spark, tmp_path)) == expected


def test_invalid_log_lines_are_quarantined_once(spark, plain_files, tmp_path):
    pytest.importorskip("yaml")
    # Intentionally malformed.
    truncated = '{"response_id": 2, "video_id": "v", "page_no": 1'
    missing_fields = '{"response_id": 3}'
    with (tmp_path / "landed" / "comment_pages.jsonl").open("a") as log:
        log.write(f"\n{truncated}\n\n{missing_fields}")
    new_comments = fetch_new_comments(spark, plain_files, tmp_path / "state")
    project = Project(spark, plain_files, tmp_path / "state")
    project.quarantine_responses()

    assert rows(new_comments, "comment_id") == [("new",)]
    assert rows(project.response_quarantine.read()) == [
        ("comment_pages", truncated, "unreadable"),
        ("comment_pages", missing_fields, "video_id"),
    ]


def test_default_state_dir_is_under_checkpoint_dir(spark, tmp_path):
    assert (
        spark.conf.get(runtime.CHECKPOINT_SETTING) in Project(spark, tmp_path).state_dir
    )


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.shared_dir(SimpleNamespace(sparkContext=context, conf={}))
