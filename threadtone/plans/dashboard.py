"""Dashboard filters, KPIs and chart data.

For plans that take a ``category`` or ``label``, passing 'All' disables that filter.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators.analysis import ANALYSIS_COLUMNS
from threadtone.pipeline import publish_dashboard
from threadtone.project import Project
from threadtone.reports import dashboard, filters, phrases, word_cloud
from threadtone.reports.filters import ALL, apply_filters


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    category: str = ALL,
    label: str = ALL,
) -> DataFrame:
    """Publish all panels for a filter selection from one table snapshot; return them in long format."""
    project = Project(spark, data_dir, state_dir)
    scored_df = project.scored()
    aggregates = dashboard.build_aggregates(
        scored_df, project.phrased(apply_filters(scored_df, category, label))
    )
    return dashboard.panels_to_long_format(
        publish_dashboard(project, aggregates, category, label)
    )


def panels_by_filter(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Publish timeline, word and video charts for every filter selection; return them in long format."""
    project = Project(spark, data_dir, state_dir)
    aggregates = dashboard.build_aggregates(project.scored(), project.analysed())
    charts = dashboard.charts_by_filter(aggregates, project.files())
    return dashboard.charts_to_long_format(project.report("charts").publish(**charts))


def filter_values(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the options for the category and sentiment filters."""
    return filters.filter_values(Project(spark, data_dir, state_dir).scored())


def filtered_comments(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    category: str = ALL,
    label: str = ALL,
) -> DataFrame:
    """Return the analysed comments that match the selected filters."""
    analysed_df = Project(spark, data_dir, state_dir).analysed()
    return apply_filters(analysed_df, category, label).select(
        "comment_id",
        "video_id",
        "category",
        "text",
        "like_count",
        "published_at",
        *ANALYSIS_COLUMNS,
    )


def kpi_by_filter(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compute count, label shares and mean score for every combination of the two filters."""
    return dashboard.kpi_by_filter(Project(spark, data_dir, state_dir).scored())


def sentiment_by_category(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count comments by category and sentiment label."""
    return dashboard.sentiment_by_category(Project(spark, data_dir, state_dir).scored())


def label_distribution(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    category: str = ALL,
) -> DataFrame:
    """Count comments by sentiment label, optionally filtered by category."""
    scored_df = Project(spark, data_dir, state_dir).scored()
    return dashboard.label_distribution(apply_filters(scored_df, category))


def timeline_daily(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    start: date = dashboard.TRACKING_START,
    category: str = ALL,
    label: str = ALL,
) -> DataFrame:
    """Count comments per UTC day and sentiment label from the start of tracking."""
    scored_df = Project(spark, data_dir, state_dir).scored()
    return dashboard.timeline(apply_filters(scored_df, category, label), start)


def top_phrases(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the 20 most frequent phrases for every combination of the two filters."""
    return phrases.top_phrases_by_filter(Project(spark, data_dir, state_dir).analysed())


def label_word_weights(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    category: str = ALL,
    label: str = ALL,
) -> DataFrame:
    """Compute weights for the 50 most frequent words in each label's phrases."""
    analysed_df = Project(spark, data_dir, state_dir).analysed()
    return phrases.label_word_weights(apply_filters(analysed_df, category, label))


def word_cloud_terms(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    category: str = ALL,
    label: str = ALL,
) -> DataFrame:
    """Compute weights for each label's 50 word cloud terms, merging plurals and keeping collocations."""
    analysed_df = Project(spark, data_dir, state_dir).analysed()
    return word_cloud.terms(apply_filters(analysed_df, category, label))


def video_volume(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    category: str = ALL,
    label: str = ALL,
) -> DataFrame:
    """Report every video's title, category, comment count and mean score."""
    project = Project(spark, data_dir, state_dir)
    return dashboard.video_volume(
        apply_filters(project.scored(), category, label), project.files()
    )


def top_videos(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    k: int = dashboard.TOP_VIDEOS,
    category: str = ALL,
    label: str = ALL,
) -> DataFrame:
    """List the ``k`` most commented videos with display titles and the total video count."""
    project = Project(spark, data_dir, state_dir)
    filtered_df = apply_filters(project.scored(), category, label)
    return dashboard.top_videos(filtered_df, project.files(), k)
