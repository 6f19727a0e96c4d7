"""Data and label quality checks: spam detection, language filtering and manual review."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators import language, spam
from threadtone.project import Project
from threadtone.reports import findings, reviews
from threadtone.runtime import checkpoint


def spam_filter(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Flag links and duplicate texts as spam.

    Writes the comments partitioned by ``is_spam`` and publishes the spam rate.
    """
    project = Project(spark, data_dir, state_dir)
    flagged = spam.with_spam_flags(project.comments(spread=True))
    output_store = project.versions("screened_comments")
    output_store.add(flagged.write.partitionBy("is_spam").parquet)
    saved_comments = spark.read.schema(flagged.schema).parquet(output_store.latest())
    project.report("spam").publish(share=findings.spam_share(saved_comments))
    return saved_comments.select(
        "comment_id", "video_id", "has_link", "is_repeat", "is_spam"
    )


def spam_share(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report the spam rate per category, with a breakdown by detection rule."""
    comments = Project(spark, data_dir, state_dir).comments(spread=True)
    projected = comments.select("comment_id", "category", "author", "text")
    return findings.spam_share(
        spam.with_spam_flags(projected, keep_text=False), "category"
    )


def bot_rings(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find bot rings: connected components of spam accounts linked by shared texts."""
    return spam.find_bot_rings(
        Project(spark, data_dir, state_dir).comments(spread=True)
    )


def language_exclusion(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Flag non-English videos for exclusion from an English-only analysis."""
    project = Project(spark, data_dir, state_dir)
    counts = language.script_counts(project.comments())
    return language.flag_excluded_videos(counts, project.video_headers())


def review_sample(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    size: int = reviews.SAMPLE_SIZE,
) -> DataFrame:
    """Draw a deterministic sample of labelled comments and write it as a manual review sheet."""
    project = Project(spark, data_dir, state_dir)
    comments = project.comments()
    # If labels are stored, sample only labelled rows. Otherwise, score only the sampled rows.
    eligible = (
        project.scored(comments) if "sentiment_label" in comments.columns else comments
    )
    labelled = project.scored(reviews.sample(eligible, size))
    sample = checkpoint(
        labelled.select(
            "sample_no", "comment_id", "video_id", "text", "sentiment_label"
        )
    )
    project.versions("review_sheets").add(partial(reviews.write_sheet, sample))
    return sample


def label_agreement(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the confusion matrix and overall agreement rate of predicted and manual labels."""
    return reviews.label_agreement(
        _score_reviewed_comments(Project(spark, data_dir, state_dir))
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Measure agreement with manual labels at each classification threshold from 0.01 to 0.5."""
    return reviews.threshold_sweep(
        _score_reviewed_comments(Project(spark, data_dir, state_dir))
    )


def verdict_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inter-rater agreement, which bounds achievable model accuracy."""
    return reviews.inter_rater_agreement(
        Project(spark, data_dir).landing.table("manual_reviews")
    )


def misjudged_words(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find words, such as slang and sarcasm markers, linked to rule-based misclassifications."""
    project = Project(spark, data_dir, state_dir)
    return reviews.misjudged_words(
        _score_reviewed_comments(project), project.stop_words
    )


def _score_reviewed_comments(project: Project) -> DataFrame:
    manual_reviews = project.landing.table("manual_reviews")
    return project.scored(
        reviews.join_verdicts(project.comments(spread=True), manual_reviews)
    )
