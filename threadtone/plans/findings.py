"""Published metrics: the headline report and profiles of labels, categories and videos."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadtone.project import Project
from threadtone.reports import findings, profiles


def findings_report(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    first_day: date = findings.FIRST_DAY,
    last_day: date = findings.LAST_DAY,
) -> DataFrame:
    """Publish and return the period's headline metrics, excluding spam and non-English videos."""
    project = Project(spark, data_dir, state_dir)
    comments = project.all_scored()
    headers = project.video_headers()
    counts_by_flags = findings.count_by_exclusion_flags(
        comments, headers, first_day, last_day
    )
    published_tables = project.report("findings").publish(
        figures=findings.headline_metrics(counts_by_flags),
        removals=findings.removals(counts_by_flags),
    )
    return published_tables["figures"]


def exclusion_counts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    first_day: date = findings.FIRST_DAY,
    last_day: date = findings.LAST_DAY,
) -> DataFrame:
    """Count the comments excluded from the findings by the spam, language and date range filters."""
    project = Project(spark, data_dir, state_dir)
    comments = project.all_scored()
    headers = project.video_headers()
    counts_by_flags = findings.count_by_exclusion_flags(
        comments, headers, first_day, last_day
    )
    return findings.removals(counts_by_flags)


def corpus_coverage(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report the size and time range of the comment corpus."""
    return profiles.corpus_coverage(Project(spark, data_dir, state_dir).comments())


def label_profile(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report each label's count, share and mean score, and how often scores are extreme."""
    return profiles.label_profile(Project(spark, data_dir, state_dir).scored())


def category_profile(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report each category's volume, share, videos and mean score."""
    return profiles.category_profile(Project(spark, data_dir, state_dir).scored())


def channel_profile(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report each channel's sentiment and its comment volume relative to reach."""
    project = Project(spark, data_dir, state_dir)
    return profiles.channel_profile(project.scored(), project.video_headers())


def category_comparison(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compare categories pairwise by volume, and test whether their mean scores differ."""
    return profiles.category_comparison(Project(spark, data_dir, state_dir).scored())


def category_spread(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find each category's highest- and lowest-scoring videos and the gap between them."""
    return profiles.category_spread(Project(spark, data_dir, state_dir).scored())


def score_distribution(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compute a histogram of sentiment scores with cumulative shares."""
    return profiles.score_distribution(Project(spark, data_dir, state_dir).scored())


def volume_score_corr(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Test whether videos with more comments have more positive or more extreme sentiment."""
    return profiles.volume_score_correlation(
        Project(spark, data_dir, state_dir).scored()
    )


def video_metadata_corr(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Correlate video views, likes and upload time with comment volume and sentiment."""
    project = Project(spark, data_dir, state_dir)
    return profiles.metadata_correlation(project.scored(), project.video_headers())


def engagement_by_sentiment(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report likes and replies by category and sentiment."""
    return profiles.engagement_by_sentiment(
        Project(spark, data_dir, state_dir).scored()
    )


def evidence_comments(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Select the three most liked comments per category and label as example quotes."""
    return profiles.evidence_comments(Project(spark, data_dir, state_dir).scored())
