"""Reports on volume and sentiment over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtone.project import Project
from threadtone.reports import trends


def volume_spikes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find the days on which a category's comment volume spikes or drops to zero."""
    return trends.volume_spikes(Project(spark, data_dir, state_dir).comments())


def spike_drivers(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Identify the top video and phrase for each volume spike."""
    project = Project(spark, data_dir, state_dir)
    return trends.spike_causes(project.comments(spread=True), project.phrased)


def hype_cycles(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Measure when each video's comment volume peaks and how quickly it decays."""
    return trends.hype_cycles(Project(spark, data_dir, state_dir).comments())


def sentiment_since_upload(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Aggregate sentiment by the number of weeks since the video was uploaded."""
    project = Project(spark, data_dir, state_dir)
    comments = trends.with_week_since_upload(
        project.comments(spread=True), project.video_headers()
    )
    return trends.sentiment_by_week(project.scored(comments))


def sentiment_anomalies(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Flag days when a category's negative share deviates from its trailing four-week baseline."""
    return trends.sentiment_anomalies(Project(spark, data_dir, state_dir).scored())
