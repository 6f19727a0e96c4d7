"""Operational reports: run and load summaries, and reconciliation between data stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from threadtone.functions.scores import LABELS, label_counts
from threadtone.functions.sql import exprs, first_matching_condition
from threadtone.functions.text import clean_text
from threadtone.functions.times import (
    MICROS_PER_SECOND,
    MICROS_PER_WEEK,
    micros_between,
    utc_date,
)
from threadtone.operators import ranking
from threadtone.operators.analysis import with_sentiment
from threadtone.operators.upsert import LAST_VERSION_COLUMNS
from threadtone.operators.vocabulary import Vocabulary
from threadtone.runtime import checkpoint, run_concurrently
from threadtone.sources import documents


def analysis_summary(comments: DataFrame, processed: DataFrame) -> DataFrame:
    """Count each video's newly ``processed`` comments, and all of its comments by label."""
    labelled = comments.selectExpr(
        "video_id", "sentiment_label", "false AS is_processed"
    )
    return (
        labelled.union(processed.selectExpr("video_id", "NULL", "true"))
        .groupBy("video_id")
        .agg(*exprs(processed="count_if(is_processed)", **label_counts()))
    )


def run_summary(videos: DataFrame, video_summary: DataFrame) -> DataFrame:
    """Return the ``analysis_summary`` for the given videos, zero-filled, plus a total row."""
    metrics = ["processed", *LABELS]
    details = checkpoint(
        videos.select("video_id")
        .join(video_summary, "video_id", "left")
        .fillna(0, metrics)
    )
    total = details.selectExpr(
        "true", "NULL", *(f"coalesce(sum({name}), 0)" for name in metrics)
    )
    return details.selectExpr("false AS is_total", "video_id", *metrics).union(total)


def label_counts_by_video(comments: DataFrame) -> DataFrame:
    """Count comments per video and label. Unanalysed comments are grouped under a null label."""
    return comments.groupBy("video_id", "sentiment_label").agg(
        *exprs(comment_count="count(*)")
    )


def preview_upsert(comments: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the comments per video that an upsert would insert, edit, refresh or leave unchanged.

    Stored comments absent from ``incoming`` are counted as untouched. ``incoming`` must have one
    row per comment, as returned by ``upsert.merge_versions``.
    """
    counts = f"struct({', '.join(LAST_VERSION_COLUMNS)}) AS counts"
    old = comments.selectExpr("comment_id", f"struct(video_id, text, {counts}) AS old")
    new = incoming.selectExpr(
        "comment_id", f"struct(video_id, cleaned_text, {counts}) AS new"
    )
    conditions = {
        "inserted": "old IS NULL",
        "untouched": "new IS NULL",
        "edited": f"new.cleaned_text != {clean_text('old.text')}",
        "refreshed": "new.counts != old.counts",
        "unchanged": "true",
    }
    return (
        old.join(new, "comment_id", "full")
        .select(
            *exprs(
                video_id="coalesce(old.video_id, new.video_id)",
                effect=first_matching_condition(conditions),
            )
        )
        .groupBy("video_id")
        .agg(*exprs(**{name: f"count_if(effect = '{name}')" for name in conditions}))
    )


def stale_sentiment(
    comments: DataFrame, incoming: DataFrame, lexicon: Vocabulary
) -> DataFrame:
    """Return the old and new sentiment of comments whose text has changed in ``incoming``."""
    edited = (
        comments.select("comment_id", "video_id", "text")
        .join(incoming.select("comment_id", "cleaned_text"), "comment_id")
        .filter(f"cleaned_text != {clean_text('text')}")
    )
    for prefix, text_column in (("old", "text"), ("new", "cleaned_text")):
        edited = with_sentiment(edited, lexicon, text_column).selectExpr(
            f"* EXCEPT ({text_column}, sentiment_label, sentiment_score)",
            f"sentiment_label AS {prefix}_label",
            f"sentiment_score AS {prefix}_score",
        )
    return edited.selectExpr("*", "old_label != new_label AS label_changed")


def engagement_changes(comments: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return comments whose like or reply counts have changed, with the new values and deltas."""
    stored = comments.selectExpr(
        "comment_id",
        "video_id",
        "bigint(like_count) AS old_likes",
        "bigint(reply_count) AS old_replies",
    )
    return (
        stored.join(new_counts, "comment_id")
        .filter("NOT (like_count <=> old_likes AND reply_count <=> old_replies)")
        .selectExpr(
            "* EXCEPT (old_likes, old_replies)",
            "like_count - old_likes AS like_gain",
            "reply_count - old_replies AS reply_gain",
        )
    )


def catalog_coverage(
    catalog: DataFrame, files: DataFrame, comments: DataFrame
) -> DataFrame:
    """Report per-source coverage for every video found in the catalog, files or comments."""
    saved_videos = files.filter(
        f"{documents.IS_VIDEO_FILE} AND entries_before = 0"
    ).selectExpr(f"{documents.VIDEO_ID_EXPR} AS video_id", "true AS is_saved")
    comment_stats = comments.groupBy(
        "video_id", *exprs(stored_category="category")
    ).agg(*exprs(comments="count(*)", latest="max(published_at)"))
    category_mismatch = "is_listed AND stored_category IS DISTINCT FROM category"
    return (
        catalog.selectExpr("video_id", "category", "true AS is_listed")
        .join(saved_videos, "video_id", "full")
        .join(comment_stats, "video_id", "full")
        .groupBy("video_id")
        .agg(
            *exprs(
                listed="count(is_listed) > 0",
                category="min(category)",
                has_file="count(is_saved) > 0",
                comment_count="coalesce(sum(comments), 0)",
                other_category=f"coalesce(sum(comments) FILTER (WHERE {category_mismatch}), 0)",
                last_published="max(latest)",
            )
        )
    )


def reconciliation(**sources: DataFrame) -> DataFrame:
    """Count the comments per video that occur in each combination of the named sources."""
    tagged_dfs = (
        df.selectExpr("video_id", "comment_id", f"'{name}' AS source")
        for name, df in sources.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("video_id", "comment_id")
        .agg(*exprs(**{name: f"bool_or(source = '{name}')" for name in sources}))
        .groupBy("video_id", *sources)
        .agg(*exprs(comment_count="count(*)"))
    )


def message_lateness(decoded: DataFrame) -> DataFrame:
    """Return duplicate and late message counts and the exact median and max delay per send date.

    A message is late if an earlier one held a comment that was published over a week after its own.
    """
    messages = checkpoint(
        decoded.select(
            "msg_offset",
            "comment_id",
            "published_at",
            *exprs(
                sent_date=utc_date("sent_at"),
                delay=micros_between("published_at", "sent_at"),
            ),
        )
    )
    with_max_event_time, delay_histogram = run_concurrently(
        decoded.sparkSession,
        lambda: ranking.with_running_max(
            messages.drop("comment_id", "delay"), [], ["msg_offset"], "published_at"
        ),
        lambda: ranking.histogram(messages, ["sent_date"], "delay"),
    )
    is_late = f"{micros_between('published_at', 'before')} > {MICROS_PER_WEEK}"
    daily_counts = with_max_event_time.groupBy("sent_date").agg(
        *exprs(message_count="count(*)", late_count=f"count_if({is_late})")
    )
    first_seen_counts = (
        messages.groupBy("comment_id")
        .agg(*exprs(sent_date="min_by(sent_date, msg_offset)"))
        .groupBy("sent_date")
        .agg(*exprs(first_count="count(*)"))
    )
    median_terms = [
        ranking.value_at_rank("delay", rank)
        for rank in ("(total + 1) DIV 2", "total DIV 2 + 1")
    ]
    delay_stats = delay_histogram.groupBy("sent_date").agg(
        *exprs(
            median_delay=f"({' + '.join(median_terms)}) / {2 * MICROS_PER_SECOND}",
            max_delay=f"max(delay) / {MICROS_PER_SECOND}",
        )
    )
    return (
        daily_counts.join(delay_stats, "sent_date")
        .join(first_seen_counts, "sent_date", "left")
        .selectExpr(
            "sent_date",
            "message_count",
            "message_count - coalesce(first_count, 0) AS repeat_count",
            "late_count",
            "median_delay",
            "max_delay",
        )
    )


def archive_summary(messages: DataFrame) -> DataFrame:
    """Return the message count, offset range and total payload bytes per send date."""
    return messages.groupBy(*exprs(sent_date=utc_date("sent_at"))).agg(
        *exprs(
            message_count="count(*)",
            first_offset="min(msg_offset)",
            last_offset="max(msg_offset)",
            value_bytes="coalesce(sum(octet_length(msg_value)), 0)",
        )
    )
