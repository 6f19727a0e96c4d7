"""Streams give the same result however they are cut into batches, stopped or replayed."""

import threading
import time
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import EdgeCaseDataset
from tests.builders import (
    block,
    document,
    write_landing_tables,
    make_message,
    pages,
    record,
    response,
)
from tests.support import assert_matches_reference_sql, rows, run_checks_concurrently
from threadtone.plans import dashboard, runs, streams
from threadtone.project import Project
from threadtone.reports.dashboard import panels_to_long_format
from threadtone.sources import topic
from threadtone.streaming import batches, monitors

TOPIC_STREAMS = [
    streams.consume_topic,
    streams.stream_quarantine,
    streams.stream_new_comments,
    streams.stream_dashboard_refresh,
    streams.stream_timeline,
    streams.stream_top_phrases,
    streams.stream_sentiment_alerts,
    streams.stream_activity_bursts,
]


def one_file_per_trigger_source(landed) -> str:
    return f"{landed}/comment_messages.parquet?maxFilesPerTrigger=1"


def simulate_crash_before_commit(state_dir) -> None:
    """Leave the progress files as a crash just after a batch's writes would."""
    (commits,) = state_dir.glob("progress/*/commits")
    last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(request, spark, tmp_path_factory):
    tables = EdgeCaseDataset(seed=2).tables()
    folder = tmp_path_factory.mktemp("interrupted")
    messages = tables["comment_messages"]

    def check(plan) -> None:
        landed = folder / plan.__name__ / "landed"
        state_dir = folder / plan.__name__ / "state"
        write_landing_tables(
            landed,
            stored_comments=tables["stored_comments"],
            comment_messages=messages[:120],
        )
        write_landing_tables(landed, comment_messages=messages[120:200])
        plan(spark, landed, state_dir, one_file_per_trigger_source(landed))

        simulate_crash_before_commit(state_dir)
        write_landing_tables(landed, comment_messages=messages[200:])
        result = plan(spark, landed, state_dir, one_file_per_trigger_source(landed))
        assert_matches_reference_sql(result, plan.__name__, landed)

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize("plan", TOPIC_STREAMS, ids=lambda plan: plan.__name__)
def test_batches_restarts_and_redelivery_change_nothing(interrupted, plan):
    interrupted[plan].result()


@pytest.fixture(scope="module")
def disordered(request, spark, tmp_path_factory):
    def on(day: int) -> dict:
        return {"published_at": f"2025-08-{day:02d}T00:00:00Z"}

    def check(plan) -> None:
        result = plan(spark, landed, topic=one_file_per_trigger_source(landed))
        assert_matches_reference_sql(result, plan.__name__, landed)

    landed = tmp_path_factory.mktemp("disordered")
    later = [
        record(name, "good robot arm", **on(day)) for day, name in enumerate("abc", 1)
    ]
    later += [
        record("d", "great battery life", video_id="w"),
        record("e", "same old words"),
    ]
    earlier = [record("b", "bad robot leg", **on(9)), record("d", "awful"), later[-1]]
    for first_offset, records in ((100, later), (0, earlier), (200, later)):
        arrived = [
            make_message(offset, value)
            for offset, value in enumerate(records, first_offset)
        ]
        write_landing_tables(landed, comment_messages=arrived, stored_comments=[])
    return run_checks_concurrently(request, check)


@pytest.mark.parametrize("plan", TOPIC_STREAMS[4:], ids=lambda plan: plan.__name__)
def test_an_earlier_message_that_lands_late_replaces_the_later_one(disordered, plan):
    disordered[plan].result()


def test_what_was_passed_on_cannot_be_displaced(spark, tmp_path):
    for offset in (2, 1):
        landed = write_landing_tables(
            tmp_path, comment_messages=[make_message(offset, record("c"))]
        )
    with pytest.raises(
        StreamingQueryException, match="Comment c was passed on at offset 2"
    ):
        streams.stream_new_comments(
            spark, landed, topic=one_file_per_trigger_source(landed)
        )


def test_each_message_is_read_once(spark, tmp_path):
    for offset in range(2):
        landed = write_landing_tables(
            tmp_path, comment_messages=[make_message(offset, record(f"c{offset}"))]
        )
    project = Project(spark, landed)
    firsts = project.table("firsts", monitors.SENTIMENT_DEDUP_LAYOUT)
    messages = project.message_stream(one_file_per_trigger_source(landed))
    counts = project.table("counts", monitors.TIMELINE_LAYOUT)
    writer = monitors.timeline(messages, project.lexicon, firsts, counts)
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=project.path("progress")
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]


def test_the_consumer_keeps_all_panels_current_from_changes(spark, tmp_path):
    landed = tmp_path / "landed"
    state_dir = tmp_path / "state"
    arrivals = [
        {5: record("a", "good robot"), 6: record("b", "bad arm", category=None)}
    ]
    arrivals.append(
        {1: record("a", "awful robot", video_id="w"), 7: record("c", "bad arm")}
    )
    for arrived in arrivals:
        write_landing_tables(
            landed, comment_messages=[make_message(*pair) for pair in arrived.items()]
        )
        streams.consume_topic(spark, landed, state_dir, refresh_dashboard=True)

    project = Project(spark, landed, state_dir)
    report = project.report("dashboard")
    names = [
        "kpi",
        "by_category",
        "words",
        "timeline",
        "phrases",
        "videos",
        "labels",
        "categories",
    ]
    maintained = rows(
        panels_to_long_format({name: report.read(name) for name in names})
    )
    assert maintained == rows(dashboard.dashboard_snapshot(spark, landed, state_dir))
    assert project.versions("live/comment_tallies").version(2).previous == 1


def test_documents_may_land_in_any_order(spark, tmp_path):
    files = sorted(
        EdgeCaseDataset(seed=2).tables()["video_documents"],
        key=lambda file: file["file_name"],
    )
    for arrival in (files[1::2], files[::2]):
        landed = write_landing_tables(
            tmp_path / "landed", video_documents=arrival, stored_comments=[]
        )
        table = streams.stream_documents(spark, landed, tmp_path / "state")
    assert_matches_reference_sql(table, "stream_documents", landed)
    quarantine = Project(spark, landed, tmp_path / "state").document_quarantine.read()
    assert_matches_reference_sql(
        quarantine.drop("content"), "quarantine_comments", landed
    )


def test_json_files_are_streamed_from_their_folder(spark, tmp_path):
    (tmp_path / "video_documents").mkdir()
    for name in "ba":
        saved = document(name, [record("c", f"from {name}")])
        (tmp_path / "video_documents" / saved["file_name"]).write_text(saved["body"])
        table = streams.stream_documents(spark, tmp_path, tmp_path / "state")
    assert rows(table, "text", "cleaned_text") == [("from a", "from b")]


def test_files_that_spark_passes_over_are_loaded_or_quarantined_once(spark, tmp_path):
    (tmp_path / "video_documents").mkdir()
    (tmp_path / "video_documents" / "_id.json").write_text(
        document("_id", [record("c")])["body"]
    )
    (tmp_path / "video_documents" / "empty.json").touch()
    for _ in range(2):
        table = streams.stream_documents(spark, tmp_path, tmp_path / "state")
    quarantine = Project(spark, tmp_path, tmp_path / "state").document_quarantine.read()
    assert rows(table, "comment_id", "video_id") == [("c", "_id")]
    assert rows(quarantine, "file_name", "reason") == [("empty.json", "unreadable")]


def test_a_late_comment_joins_two_bursts(spark, tmp_path):
    def bursts_after(**times: str) -> list[tuple]:
        arrived = [
            make_message(ord(c), record(c, published_at=t)) for c, t in times.items()
        ]
        landed = write_landing_tables(tmp_path / "landed", comment_messages=arrived)
        found = streams.stream_activity_bursts(spark, landed, tmp_path / "state")
        return rows(found, "burst_start", "comment_count")

    apart = {
        "a": "2025-08-01T00:00:00Z",
        "b": "2025-08-03T00:00:00Z",
        "c": "2025-08-04T00:00:01Z",
    }
    assert len(bursts_after(**apart)) == 3
    assert bursts_after(d="2025-08-02T00:00:00Z") == [
        (datetime(2025, 8, 1), 3),
        (datetime(2025, 8, 4, 0, 0, 1), 1),
    ]


@pytest.fixture
def running(spark, monkeypatch):
    """Keeps a plan running live, with a short refresh interval."""
    monkeypatch.setattr(batches, "REFRESH_SECONDS", 0.5)

    @contextmanager
    def run(plan, *arguments):
        thread = threading.Thread(
            target=plan, args=(spark, *arguments), kwargs={"live": True}
        )
        thread.start()
        try:
            yield
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
            thread.join()

    return run


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.3)


def test_a_live_stream_republishes_as_messages_arrive(spark, tmp_path, running):
    landed = tmp_path / "landed"
    state_dir = tmp_path / "state"

    def likes() -> dict:
        table = Project(spark, landed, state_dir).table(
            "live/key_figures", monitors.KPI_LAYOUT
        )
        return dict(rows(table.read(), "category_filter", "total_likes"))

    write_landing_tables(
        landed, comment_messages=[make_message(1, record("c", like_count=5))]
    )
    with running(streams.stream_dashboard_refresh, landed, state_dir):
        wait_until(lambda: likes().get("All") == 5)
        write_landing_tables(
            landed, comment_messages=[make_message(2, record("c", like_count=2))]
        )
        wait_until(lambda: likes().get("All") == 2)


def test_live_streams_see_what_a_full_run_stores_beside_them(spark, tmp_path, running):
    landed = tmp_path / "landed"
    state_dir = tmp_path / "state"

    def stored_ids() -> list[tuple]:
        return rows(
            Project(spark, landed, state_dir).comment_table.read(), "comment_id"
        )

    def passed_on() -> list[tuple]:
        sink = Project(spark, landed, state_dir).log(
            "new_comments", topic.DECODED_SCHEMA
        )
        return rows(sink.read(), "comment_id")

    write_landing_tables(
        landed,
        video_catalog=[block(1, "demos", "v")],
        video_responses=[response("v")],
        comment_pages=pages("v", [record("b")]),
        comment_messages=[make_message(1, record("a"))],
    )
    with (
        running(streams.stream_new_comments, landed, state_dir),
        running(streams.consume_topic, landed, state_dir),
    ):
        wait_until(stored_ids)
        runs.full_run(spark, landed, state_dir)
        write_landing_tables(
            landed,
            comment_messages=[
                make_message(2, record("b")),
                make_message(3, record("c")),
            ],
        )
        wait_until(lambda: stored_ids() == [("a",), ("b",), ("c",)])
    assert ("b",) not in passed_on()


def test_a_live_document_stream_takes_up_a_file_with_an_underscore(
    spark, tmp_path, running
):
    folder = tmp_path / "video_documents"
    state_dir = tmp_path / "state"
    folder.mkdir()
    with running(streams.stream_documents, tmp_path, state_dir):
        wait_until(lambda: spark.streams.active)
        (tmp_path / "arriving").write_text(document("_id", [record("c")])["body"])
        (tmp_path / "arriving").rename(folder / "_id.json")
        wait_until(
            lambda: Project(spark, tmp_path, state_dir).comment_table.read().count()
        )
