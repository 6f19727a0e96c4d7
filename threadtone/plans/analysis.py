"""Sentiment and key phrases per comment, and the jobs that write them to the comment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtone.functions import text
from threadtone.functions.sql import exprs
from threadtone.operators.analysis import (
    ANALYSIS_COLUMNS,
    with_valence_sum,
    with_ranked_phrases,
    with_sentiment,
)
from threadtone.pipeline import (
    analyse_and_report,
    load_landed_documents,
    bootstrap_comment_table,
)
from threadtone.project import Project
from threadtone.reports import audits
from threadtone.sources import topic
from threadtone.sources.comment_table import IS_PENDING


def clean_text(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Trim every comment and collapse consecutive Unicode whitespace into a single space."""
    comments = Project(spark, data_dir, state_dir).comments(spread=True)
    return comments.select("comment_id", *exprs(cleaned_text=text.clean_text("text")))


def sentiment_scores(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Score and label comments by lexicon, caps, degree modifiers, negation, contrast and punctuation."""
    project = Project(spark, data_dir, state_dir)
    texts = project.comments(spread=True).select("comment_id", "text")
    return with_sentiment(texts, project.lexicon).drop("text")


def lexicon_sum(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Score every comment by summing its word valences, as a baseline that ignores context."""
    project = Project(spark, data_dir, state_dir)
    texts = project.comments(spread=True).select("comment_id", "text")
    return with_valence_sum(texts, project.lexicon).drop("text")


def key_phrases(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Extract up to five ranked key phrases from every comment."""
    project = Project(spark, data_dir, state_dir)
    texts = project.comments(spread=True).select("comment_id", "text")
    return (
        with_ranked_phrases(texts, project.stop_words)
        .selectExpr("comment_id", "posexplode(ranked) AS (slot, it)")
        .selectExpr(
            "comment_id", "slot + 1 AS phrase_rank", "it.phrase", "it.phrase_score"
        )
    )


def analyse_comments(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    video_id: str | None = None,
) -> DataFrame:
    """Store labels, scores and phrases for pending comments of one or all videos; return all rows."""
    project = Project(spark, data_dir, state_dir)
    analyse_and_report(project, video_id)
    return project.comment_table.comments().select(
        "comment_id", "video_id", "cleaned_text", *ANALYSIS_COLUMNS
    )


def incremental_analysis(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Load the landed documents, analyse only the pending comments, and return the table."""
    project = Project(spark, data_dir, state_dir)
    bootstrap_comment_table(project)
    load_landed_documents(project)
    processed_df = analyse_and_report(project)
    return (
        project.comment_table.comments()
        .join(
            processed_df.selectExpr("comment_id", "true AS was_pending"),
            "comment_id",
            "left",
        )
        .selectExpr(
            "comment_id",
            "video_id",
            "cleaned_text",
            *ANALYSIS_COLUMNS,
            "was_pending IS NOT NULL AS analysed_now",
        )
    )


def apply_analysis(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Analyse each comment's latest text on the topic and write the results to stored comments."""
    project = Project(spark, data_dir, state_dir)
    project.comment_table.update(
        project.analyse(_get_latest_texts(project), "text").drop("text")
    )
    return project.comment_table.comments().selectExpr(
        "comment_id", "video_id", *ANALYSIS_COLUMNS, f"{IS_PENDING} AS pending"
    )


def label_counts_by_video(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count each video's comments by their latest message's label; unlabelled ones are backlog."""
    project = Project(spark, data_dir, state_dir)
    labels = with_sentiment(_get_latest_texts(project), project.lexicon)
    comments = project.comments().select("comment_id", "video_id")
    return audits.label_counts_by_video(comments.join(labels, "comment_id", "left"))


def _get_latest_texts(project: Project) -> DataFrame:
    messages = topic.decode(project.messages())
    return messages.groupBy("comment_id").agg(*exprs(text="max_by(text, msg_offset)"))
