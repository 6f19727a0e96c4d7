"""Project context linking the landing zone to the state directory where jobs store their tables."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators.analysis import ANALYSIS_COLUMNS, with_phrases, with_sentiment
from threadtone.operators.vocabulary import Vocabulary
from threadtone.runtime import checkpoint, empty_frame, shared_dir
from threadtone.sources import api, documents, topic
from threadtone.sources.comment_table import CommentTable
from threadtone.sources.fetch import VIDEOS_SCHEMA, Fetch
from threadtone.sources.landing import LandingZone
from threadtone.sources.tables import TableLayout, Table
from threadtone.sources.versions import AppendOnlyTable, Report, VersionStore

_COMMENTS_TABLE = "comments"


class Project:
    """Provides access to the inputs in ``data_dir`` and the persisted state in ``state_dir``.

    Without a ``state_dir``, jobs write to a new directory under ``spark.checkpoint.dir``. The
    comment and document tables are seeded from the landed ``stored_comments`` and
    ``video_documents``, if present, unless ``from_scratch`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        state_dir: str | None = None,
        from_scratch: bool = False,
    ):
        self.spark = spark
        self.landing = LandingZone(spark, data_dir)
        state_dir = state_dir or f"{shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self.state_dir = str(state_dir).rstrip("/")
        self._from_scratch = from_scratch

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def table(
        self, name: str, layout: TableLayout, seed_data: DataFrame | None = None
    ) -> Table:
        return Table(self.spark, self.path(name), layout, seed_data)

    def log(self, name: str, schema: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.path(name), schema)

    def versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, self.path(name))

    def report(self, name: str) -> Report:
        return Report(self.spark, self.path(f"reports/{name}"))

    @cached_property
    def comment_table(self) -> CommentTable:
        return CommentTable(
            self.spark, self.path(_COMMENTS_TABLE), self._inherited("stored_comments")
        )

    @cached_property
    def document_table(self) -> Table:
        seed_data = self._inherited("video_documents")
        if seed_data is not None:
            seed_data = empty_frame(self.spark, documents.LAYOUT.schema).unionByName(
                documents.as_single_part_files(seed_data), allowMissingColumns=True
            )
        return self.table("documents", documents.LAYOUT, seed_data)

    @cached_property
    def fetch_log(self) -> AppendOnlyTable:
        return self.log("fetch_outcomes", VIDEOS_SCHEMA)

    @cached_property
    def document_quarantine(self) -> AppendOnlyTable:
        return self.log("quarantine/documents", documents.REJECTED_SCHEMA)

    @cached_property
    def message_quarantine(self) -> AppendOnlyTable:
        return self.log("quarantine/messages", topic.REJECTED_SCHEMA)

    @cached_property
    def response_quarantine(self) -> AppendOnlyTable:
        return self.log("quarantine/responses", api.REJECTED_SCHEMA)

    def quarantine_responses(self) -> None:
        """Quarantine invalid lines from landed API logs, skipping those already quarantined."""
        for log_name in api.LOG_SPECS:
            if path := self.landing.other_form(log_name):
                rejected = api.read_rejected_lines(self.spark, path, log_name)
                newly_rejected = checkpoint(
                    rejected.subtract(self.response_quarantine.read())
                )
                if not newly_rejected.isEmpty():
                    self.response_quarantine.append(newly_rejected)

    @cached_property
    def lexicon(self) -> Vocabulary:
        return Vocabulary.of_lexicon(self.landing.table("sentiment_lexicon"))

    @cached_property
    def stop_words(self) -> Vocabulary:
        """The landed stop words, falling back to Spark's default English list."""
        if self.landing.has("stop_words"):
            return Vocabulary.of_words(self.landing.table("stop_words"))
        return Vocabulary.of_english_stop_words(self.spark)

    def analyse(self, comments: DataFrame, text: str = "cleaned_text") -> DataFrame:
        """Add sentiment label, score and phrases using the project's lexicon and stop words."""
        return with_phrases(
            with_sentiment(comments, self.lexicon, text), self.stop_words, text
        )

    def comments(self, spread: bool = False) -> DataFrame:
        """Return the persisted comment table, falling back to the landed comments."""
        if self.versions(_COMMENTS_TABLE).exists():
            return self.comment_table.comments()
        return self.landing.table("stored_comments", spread)

    def scored(self, comments: DataFrame | None = None) -> DataFrame:
        """Return labelled comments, computing sentiment only if the label column is missing."""
        comments = self.comments(spread=True) if comments is None else comments
        if "sentiment_label" in comments.columns:
            return comments.filter("sentiment_label IS NOT NULL")
        return with_sentiment(comments, self.lexicon)

    def all_scored(self) -> DataFrame:
        """Return all comments with a label and score, scoring pending rows on the fly."""
        comments = self.comments(spread=True).drop("phrases")
        if "sentiment_label" not in comments.columns:
            return self.scored(comments)
        pending = comments.filter("sentiment_label IS NULL").drop(*ANALYSIS_COLUMNS)
        return self.scored(comments).unionByName(self.scored(pending))

    def phrased(self, comments: DataFrame | None = None) -> DataFrame:
        """Return comments with a ``phrases`` column, computing it if missing."""
        comments = self.comments(spread=True) if comments is None else comments
        if "phrases" in comments.columns:
            return comments
        return with_phrases(comments, self.stop_words)

    def analysed(self) -> DataFrame:
        """Return labelled comments with their scores and phrases."""
        return self.phrased(self.scored())

    def files(self) -> DataFrame:
        """Return the persisted video documents, falling back to the landed documents."""
        return self.document_table.read().select(*documents.FILE_COLUMNS)

    def landed_files(self) -> DataFrame:
        return documents.as_single_part_files(
            self.landing.table("video_documents", spread=True)
        )

    def messages(self) -> DataFrame:
        return self.landing.table("comment_messages", spread=True)

    def message_stream(self, address: str | None = None) -> DataFrame:
        """Read the topic at ``address`` as a stream, defaulting to the landed messages."""
        if address:
            return topic.open_topic(address).stream(self.spark)
        return self.landing.stream("comment_messages", **topic.FILE_SOURCE_OPTIONS)

    def outgoing_topic(self, address: str | None = None) -> topic.Topic:
        """Open the output topic for new comments, defaulting to a directory in ``state_dir``."""
        return topic.open_topic(address or self.path("topic"))

    def video_headers(self) -> DataFrame:
        return api.video_headers(self.landing.table("video_responses"))

    def fetch(self, known: DataFrame | None = None) -> Fetch:
        """Build an incremental fetch of the catalog videos. Fails if the catalog is missing."""
        return Fetch(
            catalog=self.landing.table("video_catalog"),
            responses=self.landing.table("video_responses"),
            pages=self.landing.table("comment_pages"),
            files=self.files(),
            known=known,
        )

    def _inherited(self, name: str) -> DataFrame | None:
        if self._from_scratch or not self.landing.has(name):
            return None
        return self.landing.table(name, spread=True)
