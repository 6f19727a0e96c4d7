from datetime import datetime

from tests.builders import NOON, utc_datetime, frame, make_message, record, stored
from tests.support import collect_by_key, rows
from threadtone.operators.upsert import with_position
from threadtone.sources import topic
from threadtone.sources.comment_table import CommentTable

LOADED_AT = utc_datetime("2025-12-01")


def make_comment_table(spark, path, *initial_rows: dict) -> CommentTable:
    return CommentTable(
        spark, str(path), frame(spark, "stored_comments", list(initial_rows))
    )


def versions(spark, feed: str, records: dict[int, dict]):
    messages = frame(
        spark, "comment_messages", [make_message(*pair) for pair in records.items()]
    )
    return with_position(topic.decode(messages), feed, "msg_offset")


def make_echo_analyser(label: str):
    """Return a stub analyser that sets a fixed label and copies the input text to `phrases`."""
    return lambda pending: pending.selectExpr(
        "*",
        f"'{label}' AS sentiment_label",
        "0D AS sentiment_score",
        "array(text) AS phrases",
    )


def test_upsert_preserves_original_fields_and_analysis(spark, tmp_path):
    table = make_comment_table(
        spark,
        tmp_path,
        stored("c", "before", author=None, updated_at=utc_datetime(NOON)),
    )
    table.analyse_pending(make_echo_analyser("neutral"))
    before = collect_by_key(table.comments(), "comment_id")["c"]

    edit = record("c", " after  edit", video_id="other", like_count=9)
    table.upsert(
        versions(spark, "load", {1: edit}),
        LOADED_AT,
        analyse=make_echo_analyser("positive"),
    )
    after = collect_by_key(table.comments().drop("last_position"), "comment_id")["c"]
    assert {name: value for name, value in after.items() if value != before[name]} == {
        "cleaned_text": "after edit",
        "like_count": 9,
        "updated_at": None,
        "ingested_at": datetime(2025, 12, 1),
    }


def test_upsert_handles_out_of_order_and_duplicate_messages(spark, tmp_path):
    table = make_comment_table(spark, tmp_path)
    for offset in (2, 3, 1, 2):
        version = {offset: record("c", f"version {offset}", like_count=offset)}
        table.upsert(
            versions(spark, "topic", version),
            LOADED_AT,
            analyse=make_echo_analyser("neutral"),
        )
    assert rows(table.comments(), "text", "phrases", "cleaned_text", "like_count") == [
        ("version 1", ["version 1"], "version 3", 3)
    ]


def test_upsert_from_another_feed_applies_regardless_of_offset(spark, tmp_path):
    table = make_comment_table(spark, tmp_path)
    table.upsert(versions(spark, "z", {9: record("c", "earlier")}), LOADED_AT)
    table.upsert(versions(spark, "a", {1: record("c", "later")}), LOADED_AT)
    assert rows(table.read(), "text", "cleaned_text") == [("earlier", "later")]


def test_analyse_pending_filters_by_video_id(spark, tmp_path):
    table = make_comment_table(
        spark, tmp_path, *(stored(name, video_id=name) for name in "abc")
    )
    table.analyse_pending(make_echo_analyser("positive"), video_id="a")
    table.analyse_pending(make_echo_analyser("negative"), video_id="b")
    assert rows(table.read(), "comment_id", "sentiment_label") == [
        ("a", "positive"),
        ("b", "negative"),
        ("c", None),
    ]


def test_only_comments_missing_label_or_phrases_are_pending(spark, tmp_path):
    table = make_comment_table(
        spark, tmp_path, *map(stored, ["done", "no_phrases", "untouched"])
    )
    table.update(
        spark.sql(
            """VALUES ('done', 'negative', array_repeat('', 0)), ('no_phrases', 'negative', NULL),
                      ('unknown', 'negative', NULL)
               AS results(comment_id, sentiment_label, phrases)"""
        )
    )
    assert table.analyse_pending(make_echo_analyser("neutral")).count() == 2
    assert table.analyse_pending(make_echo_analyser("positive")).count() == 0
    assert rows(table.read(), "comment_id", "sentiment_label", "phrases") == [
        ("done", "negative", "[]"),
        ("no_phrases", "neutral", '["plain words"]'),
        ("untouched", "neutral", '["plain words"]'),
    ]
