"""Ingestion of saved documents and topic messages into the comment table, with related audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators import upsert
from threadtone.pipeline import load_landed_documents, rebuild_from_messages
from threadtone.project import Project
from threadtone.reports import audits
from threadtone.runtime import checkpoint
from threadtone.sources import api, catalog, documents, topic
from threadtone.sources.comment_table import CONTENT_COLUMNS


def read_documents(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Parse the saved documents into typed, valid comments, applying header values and defaults."""
    return documents.read_comments(Project(spark, data_dir, state_dir).files())


def document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed file is readable and that its name and total match its content."""
    return documents.audit_files(Project(spark, data_dir).landed_files())


def quarantine_comments(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Quarantine unreadable files and invalid comments with their content and rejection reason."""
    project = Project(spark, data_dir, state_dir)
    validated = documents.validate_files(project.landed_files(), with_content=True)
    project.document_quarantine.append(documents.select_rejected(validated))
    return project.document_quarantine.read_latest().drop("content")


def video_titles(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Extract each video's title from its saved file, with a fallback and a shortened form."""
    return documents.extract_titles(Project(spark, data_dir, state_dir).files())


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's JSON messages into typed, valid comments."""
    return topic.decode(Project(spark, data_dir).messages()).drop("sent_at")


def ingest_documents(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert the landed documents and return the comment table; ``run_time`` defaults to now."""
    project = Project(spark, data_dir, state_dir)
    load_landed_documents(project, run_time)
    return project.comment_table.read().select(
        *CONTENT_COLUMNS, "processed_at", "ingested_at"
    )


def replay_topic(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the comment table from topic messages only, without refetching."""
    project = Project(spark, data_dir, state_dir, from_scratch=True)
    rebuild_from_messages(project)
    return project.comment_table.read().selectExpr(
        *CONTENT_COLUMNS, "last_position.places[0] AS last_offset"
    )


def refresh_engagement(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update stored like and reply counts from landed API pages and return the changes."""
    project = Project(spark, data_dir, state_dir)
    counts = api.current_counts(project.landing.table("comment_pages"))
    changes = checkpoint(audits.engagement_changes(project.comments(), counts))
    project.comment_table.update(changes.select(counts.columns))
    return changes


def upsert_changes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Preview the document upsert: inserted, edited, refreshed and unchanged comments per video."""
    project = Project(spark, data_dir, state_dir)
    return audits.preview_upsert(project.comments(), _read_landed_comments(project))


def stale_sentiment(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find comments edited in the landed documents and score their old and new text."""
    project = Project(spark, data_dir, state_dir)
    return audits.stale_sentiment(
        project.comments(), _read_landed_comments(project), project.lexicon
    )


def catalog_coverage(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find videos that were never fetched, never loaded, or are no longer in the catalog."""
    project = Project(spark, data_dir, state_dir)
    catalog_videos = catalog.listed_videos(project.landing.table("video_catalog"))
    return audits.catalog_coverage(catalog_videos, project.files(), project.comments())


def topic_reconciliation(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Reconcile comments across the topic, saved files and comment table, with counts per video."""
    project = Project(spark, data_dir, state_dir)
    return audits.reconciliation(
        in_topic=topic.decode(project.messages()),
        in_files=documents.read_comments(project.files()),
        in_table=project.comments(),
    )


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's duplicate messages, late messages and delivery latency by day."""
    return audits.message_lateness(topic.decode(Project(spark, data_dir).messages()))


def _read_landed_comments(project: Project) -> DataFrame:
    comments = documents.read_comments(project.landed_files())
    return upsert.merge_versions(
        upsert.with_position(comments, "preview", "entry_no", "file_name")
    )
