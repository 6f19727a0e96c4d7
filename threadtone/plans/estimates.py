"""Fast approximate metrics with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtone.project import Project
from threadtone.reports import estimates


def approx_audience(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct authors by category and month, and overall."""
    return estimates.approx_distinct_authors(
        Project(spark, data_dir, state_dir).comments()
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Estimate each category's score quantiles, to show how polarised it is."""
    return estimates.score_quantiles(Project(spark, data_dir, state_dir).scored())


def approx_frequent_phrases(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find all heavy-hitter phrases, with approximate counts, without counting every phrase."""
    return estimates.frequent_phrases(Project(spark, data_dir, state_dir).phrased())


def approx_kpis(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Estimate each category's sentiment from a sample, before the full backlog is analysed."""
    project = Project(spark, data_dir, state_dir)
    return estimates.preview_kpis(project.comments(spread=True), project.scored)
