import shutil

import pytest

from tests.builders import (
    block,
    document,
    write_landing_tables,
    pages,
    record,
    response,
    stored,
)
from tests.support import collect_by_key, rows
from threadtone.operators.analysis import ANALYSIS_COLUMNS
from threadtone.plans import dashboard, runs, streams
from threadtone.project import Project
from threadtone.sources.comment_table import CONTENT_COLUMNS
from threadtone.sources.files import HadoopFileSystem

EXPECTED_SUMMARY = [
    (False, "broken", 1, 0, 0, 1),
    (False, "silent", 0, 0, 0, 0),
    (False, "v", 1, 2, 0, 0),
    (True, None, 2, 2, 0, 1),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_landing_tables(
        tmp_path_factory.mktemp("landed"),
        video_catalog=[block(1, "demos", "v", "silent", "broken", "failed")],
        video_responses=[*map(response, ["v", "silent", "broken", "failed"])],
        comment_pages=[
            *pages(
                "v", [record("new", "great robot arm"), record("nameless", author=None)]
            ),
            *pages("silent", []),
            *pages("broken", [record("other", "awful")]),
            *pages("failed", [record("lost")], 403),
        ],
        video_documents=[
            document("v", [record("old", "bad after all", like_count=5)]),
            # Intentionally truncated JSON.
            {"file_name": "broken.json", "body": '{"comments": ['},
        ],
        stored_comments=[stored("old", "good")],
    )


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory) -> Project:
    state_dir = tmp_path_factory.mktemp("state")
    assert rows(runs.full_run(spark, data_dir, state_dir)) == EXPECTED_SUMMARY
    return Project(spark, data_dir, state_dir)


def test_run_logs_fetch_failures_and_quarantines_invalid_records(finished):
    assert rows(
        finished.fetch_log.read().filter("status != 'ok'"), "video_id", "status"
    ) == [("failed", "denied")]
    rejected = collect_by_key(finished.document_quarantine.read(), "reason")
    assert rejected["unreadable"]["content"] == '{"comments": ['
    assert rejected["author"]["comment_id"] == "nameless"


def test_comment_edit_preserves_stored_analysis(finished):
    edited = collect_by_key(finished.comments(), "comment_id")["old"]
    assert (edited["cleaned_text"], edited["sentiment_label"]) == (
        "bad after all",
        "positive",
    )


def test_reports_read_persisted_table(spark, data_dir, finished):
    snapshot_df = dashboard.dashboard_snapshot(
        spark, data_dir, finished.state_dir, category="All"
    )
    assert ("kpi", "comment_count", "", 3.0) in rows(snapshot_df)
    assert ("phrases", "great robot arm", "", 1.0) in rows(snapshot_df)
    videos_df = finished.report("dashboard").read("videos")
    assert rows(videos_df, "video_rank", "short_title") == [
        (1, "About v"),
        (2, "About broken"),
    ]
    assert videos_df.filter("refreshed_at IS NULL OR avg_score IS NULL").isEmpty()


def test_consumer_reads_published_messages(spark, data_dir, finished):
    emitted_df = streams.stream_new_comments(
        spark, data_dir, topic=finished.path("topic")
    )
    assert rows(emitted_df, "comment_id") == [("lost",), ("new",), ("other",)]


def test_rerun_on_same_responses_writes_no_content(spark, data_dir, finished, tmp_path):
    state_dir = shutil.copytree(finished.state_dir, tmp_path / "state")
    summary_df = runs.full_run(spark, data_dir, state_dir)
    assert rows(summary_df) == [(*row[:2], 0, *row[3:]) for row in EXPECTED_SUMMARY]
    rerun = Project(spark, data_dir, state_dir)
    for table in (rerun.comment_table, rerun.document_table, rerun.document_quarantine):
        assert table.written("run-2").isEmpty()
    assert rows(rerun.comments()) == rows(finished.comments())


def test_one_new_comment_rewrites_one_document_and_one_row(
    spark, data_dir, finished, tmp_path
):
    state_dir = shutil.copytree(finished.state_dir, tmp_path / "state")
    (page,) = pages("v", [record("newer")])
    landing_dir = shutil.copytree(data_dir, tmp_path / "landed")
    runs.full_run(
        spark,
        write_landing_tables(landing_dir, comment_pages=[page | {"response_id": 99}]),
        state_dir,
    )
    rerun = Project(spark, landing_dir, state_dir)
    assert rows(rerun.comment_table.written("run-2"), "comment_id") == [("newer",)]
    assert rows(rerun.document_table.written("run-2"), "file_name") == [("v.json",)]
    assert rerun.document_quarantine.written("run-2").isEmpty()


def test_backfill_rejects_state_dir_in_use(spark, data_dir, finished):
    with pytest.raises(FileExistsError, match="in use"):
        runs.first_run_backfill(spark, data_dir, finished.state_dir)


def test_full_run_loads_documents_left_unloaded_by_streaming_run(
    spark, data_dir, tmp_path
):
    streamed = collect_by_key(
        runs.stream_full_run(spark, data_dir, tmp_path), "comment_id"
    )
    counts = {key: row["message_count"] for key, row in streamed.items()}
    assert counts == {"lost": 1, "new": 1, "old": 0, "other": 1}
    assert streamed["old"]["like_count"] == 1

    runs.full_run(spark, data_dir, tmp_path)
    project = Project(spark, data_dir, tmp_path)
    assert collect_by_key(project.comments(), "comment_id")["old"]["like_count"] == 5
    assert rows(project.message_quarantine.read(), "msg_key") == [("nameless",)]


def test_subsequent_runs_are_incremental(spark, tmp_path):
    data_dir = write_landing_tables(
        tmp_path / "landed",
        video_catalog=[block(1, "demos", "v")],
        video_responses=[response("v")],
        comment_pages=pages("v", [record("a", "good")]),
    )

    def run_and_get_totals() -> tuple:
        return rows(runs.full_run(spark, data_dir, tmp_path / "state"))[-1][2:]

    assert run_and_get_totals() == (1, 1, 0, 0)
    assert run_and_get_totals() == (0, 1, 0, 0)
    (page,) = pages("v", [record("b", "bad"), record("a", "good")])
    write_landing_tables(
        tmp_path / "landed", comment_pages=[page | {"response_id": 99}]
    )
    assert run_and_get_totals() == (1, 1, 0, 1)


@pytest.mark.parametrize(
    "table, tag",
    [
        ("documents", "run-1"),
        ("comments", "run-1"),
        ("comments", "run-1-analysis"),
        ("run_summaries", "run-1"),
    ],
)
def test_run_resumed_after_failure_in_any_stage_matches_uninterrupted_run(
    spark, data_dir, finished, tmp_path, monkeypatch, table, tag
):
    original_claim = HadoopFileSystem.claim

    def failing_claim(fs, folder, name):
        if folder.startswith(f"{tmp_path}/{table}/") and name.endswith(f"-{tag}"):
            raise OSError("stopped for the test")
        return original_claim(fs, folder, name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HadoopFileSystem, "claim", failing_claim)
        runs.full_run(spark, data_dir, tmp_path)

    assert rows(runs.full_run(spark, data_dir, tmp_path)) == EXPECTED_SUMMARY
    resumed = Project(spark, data_dir, tmp_path)
    columns = (*CONTENT_COLUMNS, *ANALYSIS_COLUMNS)
    assert rows(resumed.comments(), *columns) == rows(finished.comments(), *columns)
    assert rows(resumed.document_quarantine.read()) == rows(
        finished.document_quarantine.read()
    )
    assert rows(resumed.fetch_log.read()) == rows(finished.fetch_log.read())
    sent_keys = [
        rows(run.outgoing_topic().read(spark), "msg_key") for run in (resumed, finished)
    ]
    assert sent_keys[0] == sent_keys[1]


def test_publish_failure_is_logged_and_run_continues(spark, data_dir, tmp_path, caplog):
    (tmp_path / "not_a_folder").touch()
    assert (
        rows(runs.full_run(spark, data_dir, topic=f"{tmp_path}/not_a_folder/topic"))
        == EXPECTED_SUMMARY
    )
    assert "Messages were not delivered" in caplog.text


def test_missing_watch_list_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="watch list"):
        runs.full_run(
            spark, write_landing_tables(tmp_path, video_responses=[], comment_pages=[])
        )


def test_first_run_without_comments_still_creates_table(spark, empty_dir, tmp_path):
    assert runs.first_run_backfill(spark, empty_dir, tmp_path).isEmpty()
    table = Project(spark, empty_dir, tmp_path).comment_table
    assert set(spark.read.parquet(table.latest()).columns) == set(table.read().columns)
