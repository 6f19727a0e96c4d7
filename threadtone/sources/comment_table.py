"""The comment table: one current row per comment, with its analysis results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from threadtone.functions.phrases import parse_stored_phrases
from threadtone.functions.text import clean_text
from threadtone.operators.analysis import ANALYSIS_COLUMNS
from threadtone.operators.upsert import POSITION_TYPE, merge_versions, compute_upserts
from threadtone.runtime import checkpoint, run_concurrently, empty_frame
from threadtone.sources.tables import TableLayout, Table

SCHEMA = f"""
    comment_id string, video_id string, category string, author string, text string,
    cleaned_text string, like_count int, reply_count int, published_at timestamp,
    updated_at timestamp, processed_at timestamp, ingested_at timestamp,
    sentiment_label string, sentiment_score double, phrases string,
    first_position {POSITION_TYPE}, last_position {POSITION_TYPE}
"""

CONTENT_COLUMNS = (
    "comment_id",
    "video_id",
    "category",
    "author",
    "text",
    "cleaned_text",
    "like_count",
    "reply_count",
    "published_at",
    "updated_at",
)
IS_PENDING = "(sentiment_label IS NULL OR phrases IS NULL)"

# Takes comments and adds ``sentiment_label``, ``sentiment_score`` and the ``phrases`` array.
Analyser = Callable[[DataFrame], DataFrame]


class CommentTable(Table):
    """A table of comments keyed by ``comment_id``. Phrases are stored as a JSON array string.

    ``initial_comments`` holds comments that predate the first write, without derived columns.
    Writes use optimistic concurrency: each starts from the latest state and retries if another job
    commits first, so a streaming consumer and batch jobs can share the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial_comments: DataFrame | None = None
    ):
        if initial_comments is not None:
            cleaned = initial_comments.withColumn(
                "cleaned_text", expr(clean_text("text"))
            )
            initial_comments = empty_frame(spark, SCHEMA).unionByName(
                cleaned, allowMissingColumns=True
            )
        super().__init__(
            spark,
            path,
            TableLayout(SCHEMA, key=("comment_id",), bucketed=True),
            initial_comments,
        )

    def comments(self) -> DataFrame:
        """Return the current rows with ``phrases`` parsed into an array."""
        return self.read().withColumn("phrases", expr(parse_stored_phrases("phrases")))

    def upsert(
        self,
        versions: DataFrame,
        loaded_at: datetime,
        tag: str | None = None,
        analyse: Analyser | None = None,
        only_differences: bool = False,
    ) -> None:
        """Upsert comments, first running ``analyse``, if given, on those pending analysis."""

        def commit() -> None:
            upserts = compute_upserts(
                self.lookup(incoming), incoming, loaded_at, only_differences
            )
            if analyse:
                upserts = _fill_pending_analysis(
                    checkpoint(upserts), expr(IS_PENDING), analyse
                )
            self.merge(upserts, tag)

        if not self.has(tag):
            incoming = self._prepared(merge_versions(versions))
            self.retrying(commit)

    def rebuild(self, versions: DataFrame, loaded_at: datetime) -> None:
        """Rebuild the table from ``versions`` alone, without reading its existing rows."""
        rebuilt = compute_upserts(
            empty_frame(self.spark, SCHEMA), merge_versions(versions), loaded_at
        )
        self.retrying(lambda: self.replace(rebuilt))

    def update(self, updates: DataFrame) -> None:
        """Update matching comments with the columns in ``updates``. No rows are inserted."""
        updates = self._prepared(
            to_storage_format(updates) if "phrases" in updates.columns else updates
        )
        update_cols = [name for name in updates.columns if name not in self.key]
        self.retrying(
            lambda: self.merge(
                self.lookup(updates).drop(*update_cols).join(updates, self.key)
            )
        )

    def analyse_pending(
        self, analyse: Analyser, tag: str | None = None, video_id: str | None = None
    ) -> DataFrame:
        """Analyse comments missing a label or phrases, optionally for one video; return the inputs."""
        is_pending = expr(IS_PENDING) & (
            lit(True) if video_id is None else col("video_id") == video_id
        )

        def commit() -> DataFrame:
            snapshot = self.read(self.before(tag))
            if not self.exists():
                self.replace(_fill_pending_analysis(snapshot, is_pending, analyse), tag)
            elif tag or not snapshot.filter(is_pending).isEmpty():
                self.merge(_analyse_pending(snapshot, is_pending, analyse), tag)
            return snapshot.filter(is_pending)

        return self.retrying(commit)

    def _prepared(self, changes: DataFrame) -> DataFrame:
        """Checkpoint ``changes`` while concurrently seeding the table with any initial comments."""
        return run_concurrently(
            self.spark,
            lambda: checkpoint(changes),
            lambda: self.retrying(self.adopt_initial),
        )[0]


def _analyse_pending(df: DataFrame, is_pending: Column, analyse: Analyser) -> DataFrame:
    return to_storage_format(analyse(df.filter(is_pending).drop(*ANALYSIS_COLUMNS)))


def _fill_pending_analysis(
    df: DataFrame, is_pending: Column, analyse: Analyser
) -> DataFrame:
    return df.filter(~is_pending).unionByName(_analyse_pending(df, is_pending, analyse))


def to_storage_format(df: DataFrame) -> DataFrame:
    """Serialise ``phrases`` to the JSON array string stored in the table."""
    return df.withColumn("phrases", expr("to_json(phrases)"))
