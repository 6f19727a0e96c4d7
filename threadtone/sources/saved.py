"""Read the data a fetch needs from saved documents with minimal parsing.

Documents written by this library store their ids and header in separate columns, so they are parsed
only when they need updating. External documents are parsed once for their fields and once for the
raw JSON of their entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadtone.functions.sql import exprs
from threadtone.operators.joins import join_lookup
from threadtone.runtime import checkpoint
from threadtone.sources import documents
from threadtone.sources.documents import FILE_NAME_EXPR, VIDEO_ID_EXPR


class SavedDocuments:
    """A view of the document table for the ``listed`` videos."""

    def __init__(self, table: DataFrame, listed: DataFrame):
        self._own = table.filter("header IS NOT NULL")
        self._foreign_entries = checkpoint(
            _entries(table.filter("header IS NULL"), listed)
        )

    def known_ids(self) -> DataFrame:
        """Return the distinct comment ids, valid or not, in each video's document."""
        stored_ids = self._own.selectExpr(
            "file_name", "explode(comment_ids) AS comment_id"
        )
        all_ids = stored_ids.union(
            self._foreign_entries.select("file_name", "record.comment_id")
        )
        return (
            all_ids.dropna()
            .select(*exprs(video_id=VIDEO_ID_EXPR), "comment_id")
            .distinct()
        )

    def outdated(
        self, fetched: DataFrame, new_comments: DataFrame, include_unloaded: bool
    ) -> DataFrame:
        """Return fetched videos with new comments, a new header or, optionally, a pending load."""
        up_to_date = self._own.filter("entries_before = 0").filter(
            "is_loaded" if include_unloaded else "true"
        )
        up_to_date = up_to_date.select(*exprs(video_id=VIDEO_ID_EXPR), "header").join(
            new_comments.select("video_id").distinct(), "video_id", "left_anti"
        )
        with_header = fetched.select("*", *exprs(header=documents.HEADER_JSON_EXPR))
        return with_header.join(up_to_date, ["video_id", "header"], "left_anti").drop(
            "header"
        )

    def entries_of(self, videos: DataFrame) -> DataFrame:
        """Return the document entries for the given videos, with ``content`` and ``is_loaded``."""
        external = join_lookup(
            self._foreign_entries, _to_file_names(videos), ["file_name"], "entry_no"
        )
        return (
            external
            if self._own.isEmpty()
            else external.unionByName(_entries(self._own, videos))
        )


def _to_file_names(videos: DataFrame) -> DataFrame:
    return videos.select(*exprs(file_name=FILE_NAME_EXPR))


def _entries(table: DataFrame, videos: DataFrame) -> DataFrame:
    files = table.select(*documents.FILE_COLUMNS, "is_loaded")
    matched_files = join_lookup(
        files, _to_file_names(videos), ["file_name"], "entries_before"
    )
    return documents.entries(matched_files, with_content=True)
