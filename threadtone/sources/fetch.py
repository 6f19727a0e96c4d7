"""Incremental fetch, computed for all videos at once from landed API responses.

A fetch reads a video's pages in order, newest comments first, and keeps the comments missing from
the video's saved file. It stops at the last page, on a failure, or, for a video with known
comments, after several consecutive pages without new comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadtone.functions.records import RECORD_FIELDS, comment_json
from threadtone.functions.sql import exprs
from threadtone.operators.joins import join_lookup
from threadtone.operators.ranking import with_row_number
from threadtone.runtime import checkpoint
from threadtone.sources import api, documents
from threadtone.sources.catalog import listed_videos

MAX_PAGES_WITHOUT_NEW_COMMENTS = 3
# The order in which comments are fetched.
ORDER = ("block_no", "place", "page_no", "item_no")

VIDEOS_SCHEMA = """
    video_id string, block_no bigint, place int, category string, video_title string,
    channel_title string, status string, known_ids bigint, pages_read int, stopped_early boolean
"""
ITEM_COLUMNS = (
    "video_id",
    "page_no",
    "item_no",
    "comment_id",
    "category",
    "author",
    "text",
    "like_count",
    "reply_count",
    "published_at",
)


def categorised_items(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return all comments on landed pages with their video's category (null if not in the catalog)."""
    categories = listed_videos(catalog).select("video_id", "category")
    items = api.page_items(pages)
    return join_lookup(items, categories, ["video_id"], "page_no", "left").select(
        *ITEM_COLUMNS
    )


class Fetch:
    """One fetch of the catalog's videos, given their saved ``files`` or ``known`` comment ids.

    ``videos`` has one row per catalog video, with its catalog fields, titles, ``status``,
    ``known_ids``, ``pages_read`` and ``stopped_early``.
    """

    def __init__(
        self,
        catalog: DataFrame,
        responses: DataFrame,
        pages: DataFrame,
        files: DataFrame,
        known: DataFrame | None = None,
        early_stop_pages: int = MAX_PAGES_WITHOUT_NEW_COMMENTS,
    ):
        known = checkpoint(documents.known_ids(files) if known is None else known)
        self._files = files
        self._pages = pages.filter("page_no >= 1")
        # Including comment_id in the join key avoids partition skew from large videos.
        self._unknown = checkpoint(
            api.page_items(self._pages).join(
                known, ["video_id", "comment_id"], "left_anti"
            )
        )
        known_counts = known.groupBy("video_id").agg(*exprs(known_ids="count(*)"))
        fetch_state = (
            listed_videos(catalog)
            .join(api.video_headers(responses), "video_id", "left")
            .join(known_counts, "video_id", "left")
            .join(
                _find_stop_pages(self._pages, self._unknown, early_stop_pages),
                "video_id",
                "left",
            )
        )
        self.videos = checkpoint(_resolve_fetch_status(fetch_state))

    def fetched_videos(self) -> DataFrame:
        """Return the ``videos`` that were fetched successfully."""
        return self.videos.filter("status = 'ok'")

    def sightings(self) -> DataFrame:
        """Return unsaved comments on all pages read, with their video's catalog fields and status."""
        videos_read = self.videos.filter("pages_read > 0").select(
            "video_id", "block_no", "place", "category", "status", "pages_read"
        )
        return (
            join_lookup(self._unknown, videos_read, ["video_id"], "page_no")
            .filter("page_no <= pages_read")
            .select(*ITEM_COLUMNS, "block_no", "place", "status")
        )

    def new_comments(self) -> DataFrame:
        """Return the new comments from successfully fetched videos."""
        return kept(self.sightings())

    def outcomes(self) -> DataFrame:
        """Return each catalog video's fetch outcome and ``new_comments`` count."""
        counts = self.new_comments().groupBy("video_id").count()
        return self.videos.join(counts, "video_id", "left").selectExpr(
            "video_id",
            "status",
            "known_ids",
            "pages_read",
            "stopped_early",
            "coalesce(count, 0) AS new_comments",
        )

    def early_stop_audit(self) -> DataFrame:
        """Count the requests saved and comments missed for each video that stopped early."""
        pages = self._pages.selectExpr(
            "video_id", "page_no", "true AS is_page"
        ).distinct()
        first_seen = (
            self._unknown.groupBy("video_id", "comment_id")
            .agg(*exprs(page_no="min(page_no)"))
            .selectExpr("video_id", "page_no", "false AS is_page")
        )
        stopped_videos = self.videos.filter("stopped_early").select(
            "video_id", "pages_read"
        )
        return (
            join_lookup(
                pages.unionByName(first_seen), stopped_videos, ["video_id"], "page_no"
            )
            .groupBy("video_id", "pages_read")
            .agg(
                *exprs(
                    pages_saved="count_if(page_no > pages_read AND is_page)",
                    missed_comments="count_if(page_no > pages_read AND NOT is_page)",
                )
            )
        )

    def saved_entries(self) -> DataFrame:
        """Return the previously saved entries of the fetched videos, including ``content``."""
        file_names = self.fetched_videos().select(
            *exprs(file_name=documents.FILE_NAME_EXPR)
        )
        files = join_lookup(self._files, file_names, ["file_name"], "entries_before")
        return documents.entries(files, with_content=True)


def kept(candidate_comments: DataFrame) -> DataFrame:
    """Filter the output of ``Fetch.sightings`` to successfully fetched videos."""
    return candidate_comments.filter("status = 'ok'").select(*ITEM_COLUMNS)


def merge_entries(saved_entries: DataFrame, new_comments: DataFrame) -> DataFrame:
    """Union saved and new comments, numbered per video by publish time with saved first on ties.

    No rows are validated or dropped, and ``content`` preserves every field of a saved comment.
    """
    saved_rows = saved_entries.filter("entry_no > 0").selectExpr(
        f"{documents.VIDEO_ID_EXPR} AS video_id",
        "* EXCEPT (file_name, entry_no, video_id, category)",
        "false AS is_new",
        "0 AS page_no",
        "entry_no AS item_no",
    )
    record = f"""CAST(struct(comment_id, video_id, category, author, text, like_count, reply_count,
        published_at, NULL) AS STRUCT<{RECORD_FIELDS}>)"""
    entry_columns = exprs(record=record, content=comment_json(), is_new="true")
    new_rows = new_comments.select("video_id", *entry_columns, "page_no", "item_no")
    merged = saved_rows.unionByName(new_rows, allowMissingColumns=True).selectExpr(
        "*", "record.published_at"
    )
    order_by = ["published_at", "is_new", "page_no", "item_no"]
    return with_row_number(merged, ["video_id"], order_by, "entry_no").drop(
        "published_at"
    )


def _find_stop_pages(
    pages: DataFrame, new_items: DataFrame, early_stop_pages: int
) -> DataFrame:
    """Find each video's first terminal page and first page that meets the early-stop condition.

    To avoid iterating over pages, each page marks the next page and page 1 as expected, and each
    new comment flags the ``early_stop_pages`` pages starting at its own as ineligible for an early
    stop. Pages can then be evaluated independently, and the fetch stops at the lowest match.
    """
    page_statuses = api.latest_pages(pages).selectExpr(
        "video_id",
        f"""inline(array(
            struct(bigint(page_no) AS page_no, CASE
                WHEN http_status = {api.HTTP_DENIED} THEN 'denied'
                WHEN http_status IS DISTINCT FROM {api.HTTP_OK} THEN 'error'
                WHEN next_page_token != '' THEN 'more' ELSE 'ok' END AS answer),
            struct(page_no + 1L AS page_no, string(NULL) AS answer),
            struct(1L AS page_no, string(NULL) AS answer)))""",
        "false AS has_news",
    )
    new_comment_flags = (
        new_items.select("video_id", "page_no")
        .distinct()
        .selectExpr(
            "video_id",
            f"explode(sequence(bigint(page_no), page_no + {early_stop_pages - 1}L)) AS page_no",
            "string(NULL) AS answer",
            "true AS has_news",
        )
    )
    return (
        page_statuses.unionByName(new_comment_flags)
        .groupBy("video_id", "page_no")
        .agg(
            *exprs(
                answer="coalesce(max(answer), 'absent')", has_news="bool_or(has_news)"
            )
        )
        .groupBy("video_id")
        .agg(
            *exprs(
                last_page="min(struct(page_no, answer)) FILTER (WHERE answer != 'more')",
                quiet_page=f"min(page_no) FILTER (WHERE page_no >= {early_stop_pages} AND NOT has_news)",
            )
        )
    )


def _resolve_fetch_status(fetch_state: DataFrame) -> DataFrame:
    """Derive each video's outcome from its header ``status`` and ``_find_stop_pages`` result."""
    stops_early = "status = 'ok' AND known_ids > 0 AND quiet_page < last_page.page_no"
    status = """CASE
        WHEN status IS DISTINCT FROM 'ok' THEN coalesce(status, 'error')
        WHEN stopped_early THEN 'ok'
        WHEN last_page.answer != 'absent' THEN last_page.answer
        ELSE 'error' END"""
    pages_read = """CASE
        WHEN status IS DISTINCT FROM 'ok' OR last_page IS NULL THEN 0
        WHEN stopped_early THEN quiet_page
        WHEN last_page.answer = 'absent' THEN last_page.page_no - 1
        ELSE last_page.page_no END"""
    return fetch_state.selectExpr(
        "*", f"coalesce({stops_early}, false) AS stopped_early"
    ).selectExpr(
        "video_id",
        "block_no",
        "place",
        "category",
        "video_title",
        "channel_title",
        f"{status} AS status",
        "coalesce(known_ids, 0) AS known_ids",
        f"int({pages_read}) AS pages_read",
        "stopped_early",
    )
