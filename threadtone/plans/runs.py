"""End-to-end pipeline runs: fetch, merge, publish, upsert, analyse and summarise."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from threadtone.functions.sql import exprs
from threadtone.operators.analysis import ANALYSIS_COLUMNS
from threadtone.pipeline import Run, collect
from threadtone.project import Project
from threadtone.sources.comment_table import CONTENT_COLUMNS
from threadtone.sources.topic import decode
from threadtone.streaming import batches, consumers


def full_run(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Run or resume the pipeline for all catalog videos and return the run summary."""
    return Run(Project(spark, data_dir, state_dir), topic_address=topic).execute()


def first_run_backfill(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Backfill the analysed comment table from scratch with each catalog video's full history.

    Raises ``FileExistsError`` if ``state_dir`` was already used, except by an incomplete backfill.
    """
    project = Project(spark, data_dir, state_dir, from_scratch=True)
    run = Run(project, topic_address=topic)
    backfill_marker = project.versions("backfill")
    has_tables = project.comment_table.exists() or project.document_table.exists()
    if run.number > 1 or (has_tables and not backfill_marker.exists()):
        raise FileExistsError(
            f"{project.state_dir} is in use; continue it with full_run."
        )
    backfill_marker.add(lambda folder: None, "begun")
    run.execute()
    return (
        project.comment_table.comments()
        .select(*CONTENT_COLUMNS, *ANALYSIS_COLUMNS)
        .drop("updated_at")
    )


def resume_full_run(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Simulate recovery: stop a run before analysis, resume it and return the comment table."""
    project = Project(spark, data_dir, state_dir)
    interrupted_run = Run(project)
    interrupted_run.collect()
    interrupted_run.load()

    resumed_project = Project(spark, data_dir, project.state_dir)
    Run(resumed_project).execute()
    return resumed_project.comment_table.comments().select(
        *CONTENT_COLUMNS, *ANALYSIS_COLUMNS
    )


def stream_full_run(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Fetch and publish new comments, then consume the topic into the analysed comment table.

    Documents are written but not loaded, so comments are ingested only through the topic.
    Returns the table with the number of valid messages per comment.
    """
    project = Project(spark, data_dir, state_dir)
    output_topic = project.outgoing_topic(topic)
    fetches = project.versions("relayed_fetches")
    tag = f"relay-{fetches.number + 1}"
    fetches.add(
        lambda folder: collect(
            project, output_topic, tag, datetime.now(UTC), to_load=False
        )
    )

    source_id = (topic or project.path("topic")).partition("?")[0]
    writer = consumers.upsert_comment_stream(
        project, output_topic.stream(spark), source_id
    )
    batches.run(writer, project.path("progress/stream_full_run"))
    message_counts = decode(output_topic.read(spark)).groupBy("comment_id").count()
    comments = project.comment_table.comments().join(
        message_counts, "comment_id", "left"
    )
    return comments.select(
        *CONTENT_COLUMNS, *ANALYSIS_COLUMNS, *exprs(message_count="coalesce(count, 0)")
    )
