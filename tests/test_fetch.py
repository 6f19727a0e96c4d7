import pytest

from tests.builders import (
    block,
    document,
    write_landing_tables,
    pages,
    record,
    response,
)
from tests.support import collect_by_key, rows
from threadtone.project import Project

KNOWN = [record("known")]
NEW = [record("new")]
LATE = [record("late")]

# video_id -> (page contents, expected (status, pages_read, stopped_early, new_comments))
CASES = {
    "stops_early": ([NEW, KNOWN, [], KNOWN, NEW + LATE, 500], ("ok", 4, True, 1)),
    "news_resets": ([NEW, KNOWN, KNOWN, NEW, KNOWN, KNOWN], ("ok", 6, False, 2)),
    "last_page_wins": ([KNOWN, KNOWN, KNOWN], ("ok", 3, False, 0)),
    "first_fetch": ([[], [], [], NEW], ("ok", 4, False, 1)),
    "known_elsewhere": ([KNOWN], ("ok", 1, False, 1)),
    "denied_later": ([NEW, 403], ("denied", 2, False, 0)),
    "failure_wins": ([KNOWN, KNOWN, 500, NEW], ("error", 3, False, 0)),
    "gap": ([NEW, None, NEW], ("error", 1, False, 0)),
    "no_first_page": ([None, NEW], ("error", 0, False, 0)),
    "no_pages": ([], ("error", 0, False, 0)),
}
CASES_WITHOUT_FILE = {"first_fetch", "known_elsewhere"}


@pytest.fixture(scope="module")
def fetch(spark, tmp_path_factory):
    case_pages = [
        page
        for video_id, (contents, _) in CASES.items()
        for page in pages(video_id, *contents)
    ]
    data_dir = write_landing_tables(
        tmp_path_factory.mktemp("fetch"),
        video_catalog=[block(1, "demos", *CASES, "removed", "never_asked")],
        video_responses=[
            *map(response, CASES),
            response("removed") | {"video_items": []},
        ],
        comment_pages=pages("news_resets", 500) + case_pages + pages("removed", NEW),
        video_documents=[
            document(video_id, KNOWN) for video_id in CASES.keys() - CASES_WITHOUT_FILE
        ],
    )
    return Project(spark, data_dir).fetch()


def test_reports_fetch_outcome_per_video(fetch):
    fields = ("status", "pages_read", "stopped_early", "new_comments")
    outcomes = collect_by_key(fetch.outcomes(), "video_id")
    assert {
        video_id: tuple(map(row.get, fields)) for video_id, row in outcomes.items()
    } == {
        **{video_id: expected for video_id, (_, expected) in CASES.items()},
        "removed": ("not_found", 0, False, 0),
        "never_asked": ("error", 0, False, 0),
    }


def test_failed_fetch_discards_partial_results(fetch):
    seen_videos = set(rows(fetch.sightings(), "video_id"))
    videos_with_new_comments = set(rows(fetch.new_comments(), "video_id"))
    assert seen_videos - videos_with_new_comments == {("denied_later",), ("gap",)}


def test_early_stop_audit_counts_only_missed_comments(fetch):
    assert rows(fetch.early_stop_audit()) == [("stops_early", 4, 2, 1)]
