"""Streaming jobs.

Each job processes new data since its last run with the same ``state_dir`` and returns its result
table. With ``live``, it keeps running and triggers every 30 seconds. ``topic`` is a directory or
``kafka://host:port/name``; by default the landed ``comment_messages`` are streamed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtone.functions.scores import LABELS
from threadtone.operators.analysis import ANALYSIS_COLUMNS
from threadtone.pipeline import LANDED_TOPIC
from threadtone.project import Project
from threadtone.reports import audits
from threadtone.sources.comment_table import CONTENT_COLUMNS
from threadtone.sources.topic import DECODED_SCHEMA, REJECTED_SCHEMA, SCHEMA
from threadtone.streaming import batches, consumers, monitors


def consume_topic(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
    refresh_dashboard: bool = False,
) -> DataFrame:
    """Validate each message, upsert it into the comment table and analyse new comments.

    ``refresh_dashboard`` also incrementally updates and republishes all panels after each batch.
    """
    project = Project(spark, data_dir, state_dir)
    messages = project.message_stream(topic)
    source_id = (topic or LANDED_TOPIC).partition("?")[0]
    writer = consumers.upsert_comment_stream(
        project, messages, source_id, refresh_dashboard
    )
    batches.run(writer, project.path("progress/consume_topic"), live)
    return project.comment_table.comments().select(*CONTENT_COLUMNS, *ANALYSIS_COLUMNS)


def stream_documents(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Load video documents into the comment table as they arrive, processing each file once."""
    project = Project(spark, data_dir, state_dir, from_scratch=True)
    loader = consumers.DocumentLoader(project)
    batches.run(
        loader.writer(),
        project.path("progress/documents"),
        live,
        loader.load_passed_over,
    )
    return project.comment_table.read().select(*CONTENT_COLUMNS)


def stream_quarantine(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Route decoded and rejected messages to separate sinks; return rejected rows with reasons."""
    project = Project(spark, data_dir, state_dir)
    decoded_sink = project.log("routed/decoded", DECODED_SCHEMA)
    rejected_sink = project.log("routed/rejected", REJECTED_SCHEMA)
    writer = consumers.route_messages(
        project.message_stream(topic), decoded_sink, rejected_sink
    )
    batches.run(writer, project.path("progress/quarantine"), live)
    return rejected_sink.read()


def stream_new_comments(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Emit only new comments, dropping duplicates, later versions and IDs already stored."""
    project = Project(spark, data_dir, state_dir)
    sink = project.log("new_comments", DECODED_SCHEMA)
    dedup_table = project.table(
        "live/new_comments_seen", batches.build_first_message_layout()
    )
    writer = consumers.forward_new_comments(
        project.message_stream(topic), project.comment_table, dedup_table, sink
    )
    batches.run(writer, project.path("progress/new_comments"), live)
    return sink.read().selectExpr(
        "comment_id", "* EXCEPT (comment_id, sent_at, updated_at)"
    )


def archive_topic(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Archive every message, valid or not, exactly once and return a daily summary."""
    project = Project(spark, data_dir, state_dir)
    writer = consumers.archive(project.message_stream(topic), project.path("archive"))
    batches.run(writer, project.path("progress/archive"), live)
    return audits.archive_summary(
        spark.read.schema(SCHEMA).parquet(project.path("archive"))
    )


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate restarts of ``archive_topic`` and summarise the archive by day.

    The job runs three times: on the first half of the topic, on the second half, and with no new
    messages. Each message must appear in the archive exactly once.
    """
    project = Project(spark, data_dir)
    messages = project.landing.table("comment_messages")
    input_dir = project.path("inbox")
    split_offset = messages.selectExpr("coalesce(bigint(avg(msg_offset)), 0)").first()[
        0
    ]
    for offset_filter in (
        messages.msg_offset <= split_offset,
        messages.msg_offset > split_offset,
    ):
        messages.filter(offset_filter).write.mode("append").parquet(input_dir)
        archive_topic(spark, data_dir, project.state_dir, input_dir)
    return archive_topic(spark, data_dir, project.state_dir, input_dir)


def stream_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Maintain per-category KPIs: comment count, likes, label shares and mean score."""
    project = Project(spark, data_dir, state_dir)
    contributions_table = project.table(
        "live/contributions", monitors.CONTRIBUTIONS_LAYOUT
    )
    kpi_table = project.table("live/key_figures", monitors.KPI_LAYOUT)
    messages = project.message_stream(topic)
    writer = monitors.key_figures(
        messages, project.lexicon, contributions_table, kpi_table
    )
    batches.run(writer, project.path("progress/key_figures"), live)
    return kpi_table.read().drop(*LABELS, "points")


def stream_timeline(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Maintain comment counts by publication date and sentiment label."""
    project = Project(spark, data_dir, state_dir)
    counts_table = project.table("live/timeline", monitors.TIMELINE_LAYOUT)
    dedup_table = project.table("live/timeline_seen", monitors.SENTIMENT_DEDUP_LAYOUT)
    writer = monitors.timeline(
        project.message_stream(topic), project.lexicon, dedup_table, counts_table
    )
    batches.run(writer, project.path("progress/timeline"), live)
    return counts_table.read().filter("comment_count > 0")


def stream_top_phrases(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Maintain an exact ranking of the 20 most frequent phrases."""
    project = Project(spark, data_dir, state_dir)
    counts_table = project.table("live/phrase_counts", monitors.PHRASE_COUNTS_LAYOUT)
    ranking_table = project.table("live/top_phrases", monitors.PHRASE_RANKING_LAYOUT)
    messages = project.message_stream(topic)
    dedup_table = project.table("live/top_phrases_seen", monitors.PHRASE_DEDUP_LAYOUT)
    writer = monitors.top_phrases(
        messages, project.stop_words, dedup_table, counts_table, ranking_table
    )
    batches.run(writer, project.path("progress/top_phrases"), live)
    return ranking_table.read()


def stream_sentiment_alerts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Alert when a video's comments are mostly negative within a one-day sliding window."""
    project = Project(spark, data_dir, state_dir)
    alerts_table = project.table("live/alerts", monitors.ALERTS_LAYOUT)
    dedup_table = project.table("live/alerts_seen", monitors.SENTIMENT_DEDUP_LAYOUT)
    messages = project.message_stream(topic)
    writer = monitors.monitor_sentiment_alerts(
        messages, project.lexicon, dedup_table, alerts_table
    )
    batches.run(writer, project.path("progress/alerts"), live)
    return alerts_table.read().filter("comment_count > 0")


def stream_activity_bursts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Track each video's activity bursts as session windows with a one-day inactivity gap."""
    project = Project(spark, data_dir, state_dir)
    bursts_table = project.table("live/bursts", monitors.BURSTS_LAYOUT)
    dedup_table = project.table("live/bursts_seen", monitors.BURST_DEDUP_LAYOUT)
    writer = monitors.monitor_activity_bursts(
        project.message_stream(topic), dedup_table, bursts_table
    )
    batches.run(writer, project.path("progress/bursts"), live)
    return bursts_table.read().filter("comment_count > 0")
