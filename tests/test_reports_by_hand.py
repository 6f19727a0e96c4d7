"""Check reports on small inputs against manually calculated results."""

from datetime import date, timedelta
from math import log, sqrt

import pytest

from tests.builders import (
    utc_datetime,
    write_landing_tables,
    make_message,
    pages,
    record,
    response,
    stored,
)
from tests.support import assert_same_rows, rows
from threadtone.plans.registry import PLANS

# Sentiment scores for the texts "good", "great" and "bad"; "meh" scores 0.
GOOD, GREAT, BAD = 0.4404, 0.6249, -0.5423


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 1 August 2025. Day 4 is a Monday."""
    return date(2025, 7, 31) + timedelta(day_number)


def noon(day_number: int, seconds: int = 0):
    return utc_datetime(f"{day(day_number)}T12:00:00") + timedelta(seconds=seconds)


def said(text: str, count: int = 1, on: int | None = 1, **fields) -> list[dict]:
    return [{"text": text, "published_at": on and noon(on)} | fields] * count


def video(
    video_id: str, views: int | None = None, likes: int | None = None, **snippet
) -> dict:
    video_response = response(video_id, **snippet)
    video_response["video_items"][0]["stats"] = {
        "view_count": views,
        "like_count": likes,
    }
    return video_response


def verdict(
    comment_index: int, label: str | None, on: int | None = 1, by: int | None = 1
) -> dict:
    return {
        "comment_id": f"c{comment_index}",
        "reviewer_id": by,
        "manual_label": label,
        "reviewed_at": on and noon(on),
    }


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes comments (IDs from c0) and other tables and returns a plan runner."""

    def write_inputs(comments=(), **tables):
        comment_rows = [
            stored(f"c{index}", **fields) for index, fields in enumerate(comments)
        ]
        data_dir = write_landing_tables(
            tmp_path, stored_comments=comment_rows, **tables
        )
        return lambda plan_name: rows(PLANS[plan_name](spark, data_dir))

    return write_inputs


def test_volume_spikes_and_spike_drivers(given):
    baseline = [
        comment for day_number in range(1, 9) for comment in said("meh", on=day_number)
    ]
    spike = (
        said("zoom lens", on=9, video_id="w")
        + said("robot arm", on=9)
        + said("meh", 4, on=11)
    )
    run = given(
        baseline + spike + said("meh", on=None) + said("meh", 9, on=9, category=None)
    )
    assert_same_rows(
        run("volume_spikes"),
        [
            *(
                ("demos", day(day_number), 1, None, None, False, False)
                for day_number in range(1, 8)
            ),
            ("demos", day(8), 1, 1.0, 0.0, False, False),
            ("demos", day(9), 2, 1.0, 0.0, True, False),
            ("demos", day(10), 0, 8 / 7, sqrt(1 / 7), False, True),
            ("demos", day(11), 4, 1.0, sqrt(1 / 3), True, False),
        ],
    )
    assert run("spike_drivers") == [
        ("demos", day(9), 2, "v", 1, "robot arm", 1),
        ("demos", day(11), 4, "v", 4, None, 0),
    ]


def test_hype_cycles(given):
    daily_counts = {1: 1, 2: 10, 3: 10, 4: 1, 11: 2, 12: 1}
    comments = [
        comment
        for day_number, n in daily_counts.items()
        for comment in said("meh", n, day_number)
    ]
    run = given(
        comments + said("meh", video_id="w") + said("meh", on=None, video_id="x")
    )
    assert run("hype_cycles") == [
        ("v", 25, day(2), 10, 3, 92.0),
        ("w", 1, day(1), 1, 1, 100.0),
    ]


def test_sentiment_by_week_since_upload(given):
    timestamps = {
        "great": noon(1, -1),
        "good": noon(1),
        "bad": noon(8, -1),
        "meh": noon(8),
    }
    comments = [
        {"text": text, "published_at": timestamp}
        for text, timestamp in timestamps.items()
    ]
    comments += (
        said("bad", video_id="undated")
        + said("bad", category=None)
        + said("bad", on=None)
    )
    videos = [video("v", published_at="2025-08-01T12:00:00Z"), video("undated")]
    assert_same_rows(
        given(comments, video_responses=videos)("sentiment_since_upload"),
        [("demos", 0, 2, 1, (GOOD + BAD) / 2, 50.0), ("demos", 1, 1, 1, 0.0, 0.0)],
    )


def test_anomalies_require_baseline_and_five_comments(given):
    def make_category_comments(name: str, spike_count: int) -> list[dict]:
        comments = (
            said("good", 24)
            + said("bad", 6)
            + said("bad", spike_count, 29)
            + said("bad", 5, 30)
        )
        return [comment | {"category": name} for comment in comments]

    assert_same_rows(
        given(make_category_comments("a", 4) + make_category_comments("b", 5))(
            "sentiment_anomalies"
        ),
        [
            ("a", day(1), 30, 6, None, None, False),
            ("a", day(29), 4, 4, 0.2, 4.0, False),
            ("a", day(30), 5, 5, None, None, False),
            ("b", day(1), 30, 6, None, None, False),
            ("b", day(29), 5, 5, 0.2, 4.472135955, True),
            ("b", day(30), 5, 5, None, None, False),
        ],
    )


def test_category_comparison(given):
    comments = (
        said("good", category="B")
        + said("meh", category="B")
        + said("bad", 4, category="a")
    )
    comments += said("meh", 2, category="c") + said("good", category="d")
    comments += said("bad", category=None)
    assert_same_rows(
        given(comments)("category_comparison"),
        [
            ("B", "a", 0.5, 0.7625, 0.7625 / 0.2202, True),
            ("B", "c", 1.0, 0.2202, 1.0, False),
            ("B", "d", 2.0, -0.2202, None, False),
            ("a", "c", 2.0, BAD, None, False),
            ("a", "d", 4.0, BAD - GOOD, None, False),
            ("c", "d", 2.0, -GOOD, None, False),
        ],
    )


def test_category_spread_breaks_min_and_max_ties_by_lowest_video_id(given):
    comments = said("good", 3, video_id="b") + said("good", video_id="a")
    comments += said("bad", video_id="d") + said("bad", 2, video_id="C")
    comments += said("great", category="lone") + said("meh", category=None)
    assert_same_rows(
        given(comments)("category_spread"),
        [
            ("demos", 4, "a", GOOD, "C", BAD, 0.9827),
            ("lone", 1, "v", GREAT, "v", GREAT, 0.0),
        ],
    )


def test_volume_correlates_with_score_but_not_with_constant_intensity(given):
    comments = (
        said("great") + said("great", 2, video_id="w") + said("awful", 3, video_id="x")
    )
    assert_same_rows(given(comments)("volume_score_corr"), [(3, -sqrt(3) / 2, None)])


def test_rank_correlations_handle_ties_and_skip_nulls(given):
    comments = (
        said("great") + said("good", 2, video_id="w") + said("bad", 2, video_id="x")
    )
    videos = [
        video("v", 10, 7),
        video("w", 20, 7),
        video("x", 30),
        video("silent", 1, 1),
    ]
    run = given(
        comments + said("bad", video_id="y"),
        video_responses=[*videos, response("y", 403)],
    )
    assert_same_rows(
        run("video_metadata_corr"),
        [
            ("like_count", "avg_score", 2, None),
            ("like_count", "comment_count", 2, None),
            ("uploaded_at", "avg_score", 0, None),
            ("uploaded_at", "comment_count", 0, None),
            ("view_count", "avg_score", 3, -1.0),
            ("view_count", "comment_count", 3, sqrt(3) / 2),
        ],
    )


def test_label_agreement_and_threshold_sweep(given):
    reviews = [verdict(0, " Positive "), verdict(0, "negative", on=None)]
    reviews += [verdict(0, "unsure", on=9)]
    reviews += [verdict(1, "positive"), verdict(1, "neutral"), verdict(2, "neutral")]
    reviews += [verdict(3, "neutral"), verdict(4, None), verdict(99, "negative")]
    run = given(
        said("great") + said("good", 2) + said("meh", 2), manual_reviews=reviews
    )
    assert_same_rows(
        run("label_agreement"),
        [
            *(
                ("negative", label, 0, None, 50.0)
                for label in ("negative", "neutral", "positive")
            ),
            ("neutral", "negative", 0, 0.0, 50.0),
            ("neutral", "neutral", 1, 100 / 3, 50.0),
            ("neutral", "positive", 2, 200 / 3, 50.0),
            ("positive", "negative", 0, 0.0, 50.0),
            ("positive", "neutral", 0, 0.0, 50.0),
            ("positive", "positive", 1, 100.0, 50.0),
        ],
    )
    assert run("threshold_sweep") == [
        *((hundredths, 2, 50.0, False) for hundredths in range(1, 45)),
        *((hundredths, 4, 100.0, hundredths == 45) for hundredths in range(45, 51)),
    ]


def test_message_lateness(given):
    def make_timed_message(
        offset: int, comment_id: str, published: str, sent_day: int, **fields
    ) -> dict:
        value = record(comment_id, published_at=f"2025-08-{published}Z", **fields)
        return make_message(offset, value, noon(sent_day))

    messages = [
        make_timed_message(0, "b", "30T00:00:00", 9, author=None),
        make_timed_message(1, "a", "09T12:00:10", 9),
        make_timed_message(2, "b", "02T12:00:10", 10),
        make_timed_message(5, "b", "02T12:00:09", 9),
    ]
    assert given(comment_messages=messages)("message_lateness") == [
        (day(9), 2, 1, 1, 302_390.5, 604_791.0),
        (day(10), 1, 0, 0, 691_190.0, 691_190.0),
    ]


def test_lexicon_expansion_halves_gap_to_seed_in_each_of_five_iterations(given):
    comments = said("the GOOD very lit lit", 5) + said("bad rare", 4) + said("alone", 5)
    assert_same_rows(
        given(comments)("lexicon_expansion"),
        [("alone", 5, 0.0), ("lit", 5, 1.9 * 31 / 32)],
    )


def test_trending_phrases_compare_with_previous_calendar_week(given):
    comments = (
        said("robot arm", 2, on=3)
        + said("zoom lens", on=3)
        + said("robot arm", 9, on=None)
    )
    comments += (
        said("robot arm", 2, on=4)
        + said("zoom lens", 2, on=4)
        + said("dark mode", on=10)
    )
    assert given(comments + said("robot arm", on=18))("trending_phrases") == [
        (date(2025, 7, 28), 1, "robot arm", 2, 0, 2),
        (date(2025, 7, 28), 2, "zoom lens", 1, 0, 1),
        (day(4), 1, "dark mode", 1, 0, 1),
        (day(4), 2, "zoom lens", 2, 1, 1),
        (day(18), 1, "robot arm", 1, 0, 1),
    ]


def test_distinctive_phrases(given):
    comments = (
        said("robot arm", 3) + said("zoom lens, dark mode", 2) + said("rare thing")
    )
    comments += said("robot arm", video_id="w") + said(
        "meh", video_id="without phrases"
    )
    assert_same_rows(
        given(comments)("distinctive_phrases"),
        [
            ("v", 1, "dark mode", 2, 1, 2 * log(2)),
            ("v", 2, "zoom lens", 2, 1, 2 * log(2)),
            ("v", 3, "robot arm", 3, 2, 0.0),
        ],
    )


def test_quota_usage(given):
    first_page, failed_page = pages("v", [record("a"), record("b")], 500)
    next_day_page = first_page | {"fetched_at": utc_datetime("2025-08-02")}
    requests = [
        first_page,
        failed_page,
        failed_page | {"http_status": None},
        next_day_page,
    ]
    run = given(comment_pages=requests, video_responses=[response("v"), response("v")])
    assert_same_rows(
        run("quota_usage"), [(day(1), 5, 2, 2, 2, 0.05), (day(2), 1, 0, 0, 2, 0.01)]
    )


def test_channel_profile_comment_rate_excludes_videos_without_views(given):
    videos = [video("v", 500, channel_title="A"), video("w", 0, channel_title="A")]
    videos += [
        video("x", channel_title="B"),
        video("y", 9),
        video("silent", 9, channel_title="C"),
    ]
    comments = said("good", 2) + [
        said("meh", video_id=video_id)[0] for video_id in "wxy"
    ]
    assert_same_rows(
        given(comments, video_responses=videos)("channel_profile"),
        [("A", 2, 3, 0.2936, 4.0), ("B", 1, 1, 0.0, None)],
    )


def test_verdict_consistency_uses_latest_label_per_reviewer(given):
    reviews = [
        verdict(0, "neutral"),
        verdict(0, "positive", on=2),
        verdict(0, "positive", by=2),
    ]
    reviews += [verdict(0, "negative", by=3), verdict(0, "negative", by=None)]
    reviews += [verdict(1, "neutral")]
    assert given(manual_reviews=reviews)("verdict_consistency") == [
        ("negative", 1, 2, 0, 0.0),
        ("neutral", 1, 0, 0, None),
        ("positive", 2, 4, 2, 50.0),
    ]


def test_misjudged_words(given):
    comments = said("yeah good lol lol", 5) + said("the good", 15)
    reviews = [verdict(n, "negative" if n < 4 else "positive") for n in range(20)]
    actual = given(comments, manual_reviews=reviews)("misjudged_words")
    assert actual == [
        (1, "lol", 5, 4, 0, 0, 4, 3.354102),
        (2, "yeah", 5, 4, 0, 0, 4, 3.354102),
    ]
