"""Ingest the watch list and landed API responses into new comments, documents and messages."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators.joins import join_lookup, semi_join
from threadtone.project import Project
from threadtone.runtime import checkpoint, run_concurrently
from threadtone.sources import api, catalog, document_folder, documents, fetch
from threadtone.sources.topic import encode, publish


def catalog_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the watch list, keeping the category and position of each video's first listing."""
    return catalog.numbered_videos(
        Project(spark, data_dir).landing.table("video_catalog")
    )


def video_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest metadata, distinguishing found, removed and failed videos."""
    return Project(spark, data_dir).video_headers()


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed API pages into unvalidated comments with their video and category."""
    landing = Project(spark, data_dir).landing
    return fetch.categorised_items(
        landing.table("comment_pages"), landing.table("video_catalog")
    )


def quota_usage(
    spark: SparkSession, data_dir: str, daily_quota: int = api.DAILY_QUOTA
) -> DataFrame:
    """Report daily API quota usage, including the amount spent on failed and repeated requests."""
    landing = Project(spark, data_dir).landing
    responses = landing.table("video_responses")
    pages = landing.table("comment_pages")
    return api.quota_usage(responses, pages, daily_quota)


def fetch_outcomes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report each listed video's fetch status, where pagination stopped and what was found."""
    return Project(spark, data_dir, state_dir).fetch().outcomes()


def early_stop_audit(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compare requests saved and comments missed by stopping after three pages with no new comments."""
    return Project(spark, data_dir, state_dir).fetch().early_stop_audit()


def fetch_new_comments(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return fetched comments that are not yet in the saved files, and record failed videos."""
    project = Project(spark, data_dir, state_dir)
    fetch_result = project.fetch()
    project.quarantine_responses()
    project.report("fetch").publish(failed=fetch_result.videos.filter("status != 'ok'"))
    return fetch_result.new_comments()


def merge_video_documents(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Write each fetched video's document with its new comments merged in; return the entries."""
    project = Project(spark, data_dir, state_dir)
    headers, merged_entries = _build_merged_documents(project)
    project.document_table.merge(
        documents.encode(headers, merged_entries, datetime.now(UTC))
    )
    return join_lookup(merged_entries, headers, ["video_id"], "entry_no").selectExpr(
        "video_id",
        "int(entry_no)",
        "video_title",
        "channel_title",
        "category",
        "total AS total_comments",
        "record.comment_id",
        "record.author",
        "record.text",
        "record.published_at",
        "is_new",
    )


def export_documents(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    folder: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export each fetched video's merged document as a JSON file, and summarise the written files.

    ``folder`` defaults to ``exported/video_documents`` in the state directory. Other files in it are
    left unchanged, and it can be used as the landed ``video_documents`` input of any plan.
    """
    project = Project(spark, data_dir, state_dir)
    folder = str(folder or project.path("exported/video_documents"))
    fragments = documents.to_json_fragments(
        *_build_merged_documents(project), run_time or datetime.now(UTC)
    )
    file_names = checkpoint(fragments.filter("place = 0").select("file_name"))
    document_folder.write(fragments, folder)
    return documents.summarise_files(
        semi_join(document_folder.read(spark, folder), file_names, ["file_name"])
    )


def publish_messages(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish new comments to the topic as keyed JSON. Publish failures are logged, not raised."""
    project = Project(spark, data_dir, state_dir)
    encoded_df = encode(project.fetch().sightings())
    messages = checkpoint(
        encoded_df.select("video_id", *fetch.ORDER, "msg_key", "msg_value")
    )
    publish(messages, project.outgoing_topic(topic), fetch.ORDER)
    return messages.drop("block_no", "place")


def _build_merged_documents(project: Project) -> tuple[DataFrame, DataFrame]:
    """Return each fetched video's header, and its existing and new comments merged in order."""
    fetch_result = project.fetch()
    existing_entries, new_comments = run_concurrently(
        project.spark,
        lambda: checkpoint(fetch_result.saved_entries()),
        lambda: checkpoint(fetch_result.new_comments()),
    )
    headers = fetch_result.fetched_videos().select(
        "video_id", "video_title", "channel_title", "category"
    )
    return headers, fetch.merge_entries(existing_entries, new_comments)
