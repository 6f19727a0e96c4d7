"""Tests for reading and writing video documents. The malformed documents are synthetic."""

import json

from tests.builders import (
    NOON,
    utc_datetime,
    block,
    document,
    frame,
    write_landing_tables,
    pages,
    record,
    response,
)
from tests.support import collect_by_key, rows
from threadtone.plans.collecting import export_documents, merge_video_documents
from threadtone.plans.loading import read_documents, video_titles
from threadtone.project import Project
from threadtone.sources import documents
from threadtone.sources.fetch import merge_entries


def files(spark, *raw_documents: dict):
    return documents.as_single_part_files(
        frame(spark, "video_documents", list(raw_documents))
    )


def test_header_overrides_comment_video_id_and_category(spark):
    doc = document(
        "file", [record("c", video_id="own", category="own")], video_id="header"
    )
    comments = documents.read_comments(files(spark, doc))
    assert rows(comments, "video_id", "category") == [("header", "demos")]


def test_comments_must_be_absent_or_a_list_of_objects(spark):
    cases = {
        "a": None,
        "b": [],
        "c": [{}],
        "d": [None],
        "e": ["{}"],
        "f": {},
        "g": "",
        "h": [[]],
    }
    audit = documents.audit_files(
        files(spark, *(document(*case) for case in cases.items()))
    )
    statuses = [status for _, status in rows(audit, "file_name", "status")]
    assert statuses == ["empty", "empty", "ok"] + ["unreadable"] * 5


def test_rejected_records_include_location_reason_and_content(spark):
    invalid = record("b", like_count="1.2K", pinned=True)
    files_df = files(
        spark, document("v", [record("a"), invalid]), {"file_name": "cut", "body": "{"}
    )
    bad_file, bad_entry = rows(
        documents.select_rejected(documents.validate_files(files_df, with_content=True))
    )
    assert bad_file == ("cut", 0, None, "unreadable", "{")
    assert bad_entry[:4] == ("v.json", 2, "b", "like_count")
    assert json.loads(bad_entry[4]) == invalid


def test_merged_documents_round_trip(spark, awkward_dir, tmp_path):
    merged = merge_video_documents(spark, awkward_dir, tmp_path)
    fetched_files = {f"{video_id}.json" for (video_id,) in rows(merged, "video_id")}
    reloaded = documents.entries(Project(spark, awkward_dir, tmp_path).files())
    fields = ("comment_id", "author", "text", "published_at")
    assert rows(merged, "video_id", "entry_no", "category", *fields) == rows(
        reloaded.filter(reloaded.file_name.isin(fetched_files)),
        "video_id",
        "entry_no",
        "category",
        *(f"record.{name}" for name in fields),
    )


def test_merge_preserves_all_fields_and_unfetched_documents(spark, tmp_path):
    old = record("old", like_count="1.2K", pinned={"by": [None]})
    new = record("new", published_at="2025-01-01T00:00:00Z", author=None)
    unchanged = [document("failed", [record("x")]), document("unlisted", [record("y")])]
    data_dir = write_landing_tables(
        tmp_path / "in",
        video_catalog=[block(1, "demos", "v", "silent", "failed")],
        video_responses=[response("v"), response("silent"), response("failed", 403)],
        comment_pages=pages("v", [new]) + pages("silent", []),
        video_documents=[document("v", [old]), *unchanged],
    )
    merge_video_documents(spark, data_dir, tmp_path / "state")

    bodies = dict(
        rows(Project(spark, data_dir, tmp_path / "state").files(), "file_name", "body")
    )
    merged_doc = json.loads(bodies["v.json"])
    empty_doc = json.loads(bodies["silent.json"])
    assert (merged_doc["comments"], merged_doc["total_comments"]) == ([new, old], 2)
    assert (empty_doc["comments"], empty_doc["total_comments"]) == ([], 0)
    assert merged_doc["video_title"] == "About v" and utc_datetime(
        merged_doc["last_updated"]
    )
    assert all(bodies[file["file_name"]] == file["body"] for file in unchanged)


def test_large_document_round_trips_as_multiple_parts(spark, tmp_path, as_if_large):
    data_dir = write_landing_tables(
        tmp_path,
        video_catalog=[block(1, "demos", "v")],
        video_responses=[response("v")],
        comment_pages=pages("v", [record(f"c{n}") for n in range(1, 8)]),
    )
    fetch = Project(spark, data_dir).fetch()
    merged = merge_entries(fetch.saved_entries(), fetch.new_comments())
    parts = documents.encode(
        fetch.fetched_videos(), merged, utc_datetime(NOON), comments_per_part=3
    )

    assert rows(parts, "entries_before") == [(0,), (3,), (6,)]
    single_part = documents.encode(
        fetch.fetched_videos(), merged, utc_datetime(NOON), comments_per_part=7
    )
    encoded = rows(single_part, "entries_before", "body") + rows(
        parts, "entries_before", "body"
    )
    bodies = [json.loads(body) for _, body in encoded]
    assert len({tuple(body) for body in bodies}) == 1
    part_metadata = [
        (b["part_no"], b["part_count"], b["part_comments"]) for b in bodies
    ]
    assert part_metadata == [(1, 1, 7), (1, 3, 3), (2, 3, 3), (3, 3, 1)]
    decoded = rows(documents.read_comments(parts), "entry_no", "comment_id")
    assert decoded == [(n, f"c{n}") for n in range(1, 8)]
    assert rows(documents.extract_titles(parts), "title") == [("About v",)]


def test_exported_files_match_merged_documents(spark, awkward_dir, tmp_path):
    export_dir = tmp_path / "video_documents"
    exported = collect_by_key(
        export_documents(spark, awkward_dir, folder=export_dir), "file_name"
    )
    merge_video_documents(spark, awkward_dir, tmp_path / "state")
    project = Project(spark, awkward_dir, tmp_path / "state")
    merged = dict(rows(project.files(), "file_name", "body"))
    loaded = rows(read_documents(spark, tmp_path))

    assert {path.name for path in export_dir.iterdir()} == exported.keys() != set()
    for name, row in exported.items():
        assert row["body"] == (export_dir / name).read_bytes().decode()
        assert (
            json.loads(row["body"])["comments"] == json.loads(merged[name])["comments"]
        )
        assert row["valid_comments"] == sum(comment[0] == name for comment in loaded)


def test_export_overwrites_only_files_of_fetched_videos(spark, tmp_path):
    video_ids = ["_v", "silent", "../up"]
    export_dir = tmp_path / "out" / "video_documents"
    data_dir = write_landing_tables(
        tmp_path / "in",
        video_catalog=[block(1, None, *video_ids, "failed")],
        video_responses=[*map(response, video_ids)],
        comment_pages=pages("_v", [record("c")])
        + pages("silent", [])
        + pages("../up", []),
    )
    export_dir.mkdir(parents=True)
    for name in ("_v.json", "failed.json"):
        (export_dir / name).write_text("earlier")
    exported = export_documents(
        spark, data_dir, folder=export_dir, run_time=utc_datetime(NOON)
    )

    expected_counts = [("..%2Fup.json", 0, 0), ("_v.json", 1, 1), ("silent.json", 0, 0)]
    assert (
        rows(exported, "file_name", "total_comments", "valid_comments")
        == expected_counts
    )
    assert (export_dir / "failed.json").read_text() == "earlier"
    assert json.loads((export_dir / "silent.json").read_text()) == {
        "video_id": "silent",
        "video_title": "About silent",
        "channel_title": None,
        "category": None,
        "total_comments": 0,
        "last_updated": "2025-08-01T12:00:00+00:00",
        "comments": [],
    }
    assert ("_v", "About _v") in rows(
        video_titles(spark, tmp_path / "out"), "video_id", "title"
    )
