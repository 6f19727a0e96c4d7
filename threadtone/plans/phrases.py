"""Reports on the words and phrases used in comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtone.project import Project
from threadtone.reports import phrases
from threadtone.sources.comment_table import to_storage_format


def report_phrases(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Explode the stored phrase lists into one row per report phrase, excluding filler."""
    exploded = phrases.explode_report_phrases(
        to_storage_format(Project(spark, data_dir, state_dir).phrased())
    )
    return exploded.select("comment_id", "phrase_rank", "video_id", "phrase")


def phrase_filter_audit(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count the candidate phrases each noise filter removes, to tune word lists and thresholds."""
    project = Project(spark, data_dir, state_dir)
    return phrases.filter_audit(project.comments(spread=True), project.stop_words)


def phrase_sentiment(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the 50 most frequent phrases with their reach and the sentiment of their comments."""
    return phrases.phrase_sentiment(Project(spark, data_dir, state_dir).analysed())


def trending_phrases(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find the top ten trending phrases for each week."""
    return phrases.trending_phrases(Project(spark, data_dir, state_dir).phrased())


def distinctive_phrases(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find each video's five most distinctive phrases relative to the other videos."""
    return phrases.distinctive_phrases(Project(spark, data_dir, state_dir).phrased())


def sentiment_drivers(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the words that contribute most to positive and negative sentiment in each category."""
    project = Project(spark, data_dir, state_dir)
    return phrases.top_sentiment_words(project.comments(spread=True), project.lexicon)
