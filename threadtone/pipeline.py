"""The end-to-end pipeline from watch list to run summary, and the steps it shares with jobs."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from threadtone.functions.sql import exprs
from threadtone.operators.joins import join_lookup
from threadtone.operators.upsert import with_position
from threadtone.project import Project
from threadtone.reports import audits, dashboard
from threadtone.reports.filters import ALL
from threadtone.runtime import checkpoint, run_concurrently
from threadtone.sources import catalog, documents, fetch, topic
from threadtone.sources.comment_table import Analyser
from threadtone.sources.saved import SavedDocuments

LANDED_TOPIC = "landed messages"

SUMMARY_SCHEMA = """
    is_total boolean, video_id string, processed bigint,
    positive bigint, neutral bigint, negative bigint
"""


def load_documents(
    project: Project,
    files: DataFrame,
    feed: str,
    loaded_at: datetime,
    tag: str | None = None,
) -> None:
    """Upsert the valid comments from ``files`` in file name order and quarantine the rest."""
    validated_df = checkpoint(documents.validate_files(files, with_content=True))
    versions = with_position(
        documents.select_valid(validated_df), feed, "entry_no", "file_name"
    )
    run_concurrently(
        project.spark,
        lambda: project.document_quarantine.append(
            documents.select_rejected(validated_df), tag
        ),
        lambda: project.comment_table.upsert(versions, loaded_at, tag),
    )


def load_landed_documents(project: Project, loaded_at: datetime | None = None) -> None:
    """Load all landed documents as a new feed, so that they count as newer than existing rows."""
    feed = f"load {uuid.uuid4()}"
    load_documents(
        project, project.landed_files(), feed, loaded_at or datetime.now(UTC)
    )


def load_messages(
    project: Project, messages: DataFrame, feed: str, tag: str, analyser: Analyser
) -> None:
    """Upsert the valid messages in offset order and quarantine the rest."""
    validated_df = checkpoint(topic.check(messages))
    versions = with_position(topic.get_valid_comments(validated_df), feed, "msg_offset")
    run_concurrently(
        project.spark,
        lambda: project.message_quarantine.append(
            topic.get_rejected_messages(validated_df), tag
        ),
        lambda: project.comment_table.upsert(
            versions, datetime.now(UTC), tag, analyser
        ),
    )


def rebuild_from_messages(project: Project) -> None:
    """Rebuild the comment table from scratch by replaying the landed messages.

    The latest message timestamp is used as the load time, so replays are idempotent.
    """
    validated_df = checkpoint(topic.check(project.messages()))
    message_count, max_sent_at = validated_df.selectExpr(
        "count(*)", "unix_seconds(max(sent_at))"
    ).first()
    versions = with_position(
        topic.get_valid_comments(validated_df), LANDED_TOPIC, "msg_offset"
    )
    tag = f"replay-{message_count}-{max_sent_at}"
    loaded_at = datetime.fromtimestamp(max_sent_at or 0, UTC)
    run_concurrently(
        project.spark,
        lambda: project.message_quarantine.append(
            topic.get_rejected_messages(validated_df), tag
        ),
        lambda: project.comment_table.rebuild(versions, loaded_at),
    )


def bootstrap_comment_table(project: Project) -> None:
    """Create the comment table if it is missing, analysing pre-existing comments as they load."""
    if not project.comment_table.exists():
        project.comment_table.analyse_pending(project.analyse)


def analyse_and_report(project: Project, video_id: str | None = None) -> DataFrame:
    """Analyse pending comments, publish the counts per video, and return the processed rows."""
    table = project.comment_table
    processed_df = table.analyse_pending(project.analyse, video_id=video_id)
    project.report("analysis").publish(
        videos=audits.analysis_summary(table.read(), processed_df)
    )
    return processed_df


def publish_dashboard(
    project: Project,
    aggregates: dashboard.DashboardAggregates,
    category: str = ALL,
    label: str = ALL,
) -> dict[str, DataFrame]:
    """Publish all panels for one filter selection, with a refresh timestamp."""
    panels = dashboard.panels(aggregates, project.files(), category, label)
    now = datetime.now(UTC)
    timestamped_panels = {
        name: df.withColumn("refreshed_at", lit(now)) for name, df in panels.items()
    }
    return project.report("dashboard").publish(**timestamped_panels)


def collect(
    project: Project,
    output_topic: topic.Topic,
    tag: str,
    run_time: datetime,
    to_load: bool,
) -> DataFrame | None:
    """Fetch new comments, publish them, and rewrite the affected documents.

    Every write is tagged, so a retry skips completed writes. Returns the validated entries of the
    rewritten documents, or None if a previous call already wrote them. With ``to_load``, the caller
    is responsible for upserting these entries, and invalid ones are quarantined.
    """
    if project.document_table.has(tag):
        return None
    listed_videos = catalog.listed_videos(project.landing.table("video_catalog"))
    saved_documents = SavedDocuments(project.document_table.read(), listed_videos)
    fetch_result = project.fetch(saved_documents.known_ids())
    fetched_comments = checkpoint(fetch_result.sightings())

    def merge_new_comments() -> tuple[DataFrame, DataFrame, DataFrame]:
        new_comments = fetch.kept(fetched_comments)
        stale_videos = checkpoint(
            saved_documents.outdated(
                fetch_result.fetched_videos(), new_comments, to_load
            )
        )
        existing_entries = checkpoint(saved_documents.entries_of(stale_videos))
        return (
            stale_videos,
            existing_entries,
            fetch.merge_entries(existing_entries, new_comments),
        )

    def publish_comments(_: str) -> None:
        topic.publish(topic.encode(fetched_comments), output_topic, fetch.ORDER)

    (stale_videos, existing_entries, merged_entries), *_ = run_concurrently(
        project.spark,
        merge_new_comments,
        lambda: project.versions("published").add(publish_comments, tag),
        lambda: project.fetch_log.append(fetch_result.videos, tag),
        project.quarantine_responses,
        project.document_table.adopt_initial,
    )
    listings = stale_videos.select("video_id", "category", "block_no", "place")
    video_files = listings.withColumn("file_name", expr(documents.FILE_NAME_EXPR))
    validated_df = documents.validate_entries(
        join_lookup(merged_entries, video_files, ["video_id"], "entry_no")
    )

    # Unreadable files are about to be overwritten, so preserve their contents in quarantine.
    rejected_df = documents.select_rejected(
        documents.validate_entries(existing_entries.filter("entry_no = 0"))
    )
    if to_load:
        rejected_df = rejected_df.union(
            documents.select_rejected(validated_df.filter("is_loaded IS NOT TRUE"))
        )
    project.document_quarantine.append(rejected_df, tag)
    project.document_table.merge(
        documents.encode(stale_videos, merged_entries, run_time, to_load), tag
    )
    return validated_df


class Run:
    """One pipeline run for all listed videos: collect, load, analyse, summarise.

    Stages exchange data through persisted tables and tag their writes with the run number. A run is
    complete once its summary is written. Until then, a new ``Run`` reuses the same number, detects
    completed stages by their tags and resumes from the first incomplete stage.

    Runs are incremental. A previously loaded document is not parsed or upserted again unless it has
    a new comment or header, and a comment's row, including ``ingested_at``, is only updated if its
    counts or text change.
    """

    def __init__(
        self,
        project: Project,
        run_time: datetime | None = None,
        topic_address: str | None = None,
    ):
        if not project.landing.has("video_catalog"):
            raise FileNotFoundError("A run needs the watch list video_catalog.")
        self._project = project
        self._time = run_time or datetime.now(UTC)
        self._topic = project.outgoing_topic(topic_address)
        self._summaries = project.log("run_summaries", SUMMARY_SCHEMA)
        self._checked: DataFrame | None = None
        self.number = self._summaries.number + 1
        self._tag = f"run-{self.number}"

    def execute(self) -> DataFrame:
        """Execute the remaining stages and return the run summary."""
        self.collect()
        self.load()
        return self.analyse_and_summarise()

    def collect(self) -> None:
        """Fetch, publish and merge new comments while concurrently analysing the existing backlog."""
        project = self._project
        table = self._project.comment_table
        if not table.has(self._tag):
            self._checked, _ = run_concurrently(
                project.spark,
                lambda: collect(
                    project, self._topic, self._tag, self._time, to_load=True
                ),
                lambda: table.analyse_pending(project.analyse),
            )

    def load(self) -> None:
        """Upsert this run's documents in watch list order."""
        table = self._project.comment_table
        if not table.has(self._tag):
            validated_df = self._read_back() if self._checked is None else self._checked
            sequence_sql = "block_no, place, entry_no"
            versions = with_position(
                documents.select_valid(validated_df), self._tag, sequence_sql
            )
            table.upsert(versions, self._time, self._tag, only_differences=True)

    def analyse_and_summarise(self) -> DataFrame:
        """Analyse pending comments and complete the run by writing its summary."""
        table = self._project.comment_table
        table.analyse_pending(self._project.analyse, f"{self._tag}-analysis")
        inserted_df = table.written(self._tag).filter(
            col("first_position.feed") == self._tag
        )
        video_summary = audits.analysis_summary(table.read(), inserted_df)
        self._summaries.append(
            audits.run_summary(self._fetched_videos(), video_summary), self._tag
        )
        return self._summaries.written(self._tag)

    def _read_back(self) -> DataFrame:
        file_positions = self._fetched_videos().select(
            *exprs(file_name=documents.FILE_NAME_EXPR), "block_no", "place"
        )
        written_df = self._project.document_table.written(self._tag).select(
            *documents.FILE_COLUMNS
        )
        return documents.validate_files(
            join_lookup(written_df, file_positions, ["file_name"], "entries_before")
        )

    def _fetched_videos(self) -> DataFrame:
        return self._project.fetch_log.written(self._tag).filter("status = 'ok'")
