"""Streaming consumers that load messages and documents into tables."""

from __future__ import annotations

import threading
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from threadtone.operators.joins import semi_join
from threadtone.pipeline import load_documents, load_messages, publish_dashboard
from threadtone.project import Project
from threadtone.runtime import checkpoint
from threadtone.sources import document_folder, documents, topic
from threadtone.sources.tables import Table
from threadtone.sources.versions import AppendOnlyTable
from threadtone.streaming.batches import for_each_batch, for_each_first_message
from threadtone.streaming.panels import refresh_aggregates


class OutOfOrderMessageError(RuntimeError):
    """Raised when a lower-offset message arrives for a comment that was already forwarded."""


def upsert_comment_stream(
    project: Project, messages: DataFrame, feed: str, refresh_dashboard: bool = False
) -> DataStreamWriter:
    """Upsert valid messages, analysing each new comment in the same write; quarantine the rest.

    Analysis reads ``text``, which later versions never overwrite, so it does not matter whether an
    edit arrives in the same batch as the original. Comments left pending by other jobs are analysed
    before the stream starts.
    """
    analyse = partial(project.analyse, text="text")
    project.comment_table.analyse_pending(analyse)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        load_messages(project, batch_df, feed, tag, analyse)
        if refresh_dashboard:
            publish_dashboard(project, refresh_aggregates(project))

    return for_each_batch(messages, process_batch)


class DocumentLoader:
    """Loads each landed document once. Versions are ordered by file name, not arrival time."""

    def __init__(self, project: Project):
        self._project = project
        self._one_at_a_time = threading.Lock()

    def writer(self) -> DataStreamWriter:
        landed_df = self._project.landing.stream(
            "video_documents", **topic.FILE_SOURCE_OPTIONS
        )
        return for_each_batch(landed_df, self._load)

    def load_passed_over(self) -> None:
        """Batch-load new hidden files from a JSON directory, which Spark's streaming source skips.

        Paths are logged before loading, so the next call can complete an interrupted load.
        """
        project = self._project
        folder = self._project.landing.other_form("video_documents")
        if folder is None:
            return
        path_log = project.log("progress/passed_over_documents", "path string")

        def load_latest() -> None:
            tag = f"passed-over-{path_log.number}"
            if path_log.exists() and not self._is_loaded(tag):
                self._load(document_folder.read_paths(path_log.read_latest()), tag)

        load_latest()
        new_paths = checkpoint(
            document_folder.list_hidden_documents(project.spark, folder).subtract(
                path_log.read()
            )
        )
        if not new_paths.isEmpty():
            path_log.append(new_paths)
            load_latest()

    def _is_loaded(self, tag: str) -> bool:
        return self._project.comment_table.has(
            tag
        ) and self._project.document_quarantine.has(tag)

    def _load(self, landed_df: DataFrame, tag: str) -> None:
        with self._one_at_a_time:
            files = documents.as_single_part_files(landed_df)
            load_documents(
                self._project, files, "landed documents", datetime.now(UTC), tag
            )


def route_messages(
    messages: DataFrame, decoded_sink: AppendOnlyTable, quarantine: AppendOnlyTable
) -> DataStreamWriter:
    """Route valid messages to ``decoded_sink`` and the rest to ``quarantine`` with a reason."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        checked_df = checkpoint(topic.check(batch_df))
        decoded_sink.append(topic.get_valid_comments(checked_df), tag)
        quarantine.append(topic.get_rejected_messages(checked_df), tag)

    return for_each_batch(messages, process_batch)


def forward_new_comments(
    messages: DataFrame, comment_table: Table, dedup_table: Table, sink: AppendOnlyTable
) -> DataStreamWriter:
    """Append each comment's first message unless the comment is in ``comment_table`` on arrival.

    Appended rows cannot be retracted, so a lower offset for an already forwarded comment raises
    ``OutOfOrderMessageError``.
    """

    def append_new_comments(changes: DataFrame, tag: str) -> None:
        retractions = changes.filter("weight < 0")
        if not retractions.isEmpty():
            for emitted in semi_join(sink.read(), retractions, ["comment_id"]).take(1):
                raise OutOfOrderMessageError(
                    f"Comment {emitted.comment_id} was passed on at offset {emitted.msg_offset}, "
                    "but a lower offset has arrived since. Land its messages in offset order."
                )
        comment_table.refresh()
        additions = changes.filter("weight > 0").drop("weight")
        new_comments = additions.join(retractions, "comment_id", "left_anti")
        sink.append(
            new_comments.join(
                comment_table.lookup(additions), "comment_id", "left_anti"
            ),
            tag,
        )

    return for_each_first_message(messages, dedup_table, append_new_comments)


def archive(messages: DataFrame, path: str) -> DataStreamWriter:
    """Archive messages to Parquet, relying on the file sink's commit log for exactly-once writes."""
    return messages.writeStream.format("parquet").option("path", path)
