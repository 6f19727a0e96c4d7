"""Read and parse raw responses from the video platform's API: video metadata and comment pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import StructType

from threadtone.functions.records import (
    UNREADABLE,
    parse_json_object,
    rejection_reason,
    typed_fields,
    utc_time,
)
from threadtone.functions.sql import (
    exprs,
    first_matching_condition,
    evaluate_once,
    percent,
)
from threadtone.functions.times import utc_date
from threadtone.operators.ranking import top_k

HTTP_OK, HTTP_DENIED = 200, 403
DAILY_QUOTA = 10_000

_THREAD_ITEMS_TYPE = """array<struct<id: string, snippet: struct<
    total_reply_count: bigint,
    top_level_comment: struct<snippet: struct<
        author_display_name: string, text_display: string, like_count: bigint,
        published_at: string>>>>>"""
_VIDEO_ITEMS_TYPE = """array<struct<
    id: string,
    snippet: struct<
        title: string, channel_title: string, published_at: string, default_audio_language: string>,
    stats: struct<view_count: bigint, like_count: bigint>>>"""

_REQUEST_FIELDS = (
    "response_id bigint, video_id string, fetched_at timestamp, http_status int"
)
PAGES_SCHEMA = f"{_REQUEST_FIELDS}, page_no int, thread_items {_THREAD_ITEMS_TYPE}, next_page_token string"
RESPONSES_SCHEMA = f"{_REQUEST_FIELDS}, video_items {_VIDEO_ITEMS_TYPE}"
REJECTED_SCHEMA = "input string, line string, reason string"

# Response bodies with the API's field names. Their items match the types above by position.
_PAGE_BODY_TYPE = """struct<nextPageToken: string, items: array<struct<id: string, snippet: struct<
    totalReplyCount: string,
    topLevelComment: struct<snippet: struct<
        authorDisplayName: string, textDisplay: string, likeCount: string,
        publishedAt: string>>>>>>"""
_VIDEO_BODY_TYPE = """struct<items: array<struct<
    id: string,
    snippet: struct<
        title: string, channelTitle: string, publishedAt: string, defaultAudioLanguage: string>,
    statistics: struct<viewCount: string, likeCount: string>>>>"""

# Maps each JSON Lines log to its schema and the fields required to match a line to a request.
LOG_SPECS = {
    "comment_pages": (
        f"{_REQUEST_FIELDS}, page_no int, body {_PAGE_BODY_TYPE}",
        ("response_id", "video_id", "page_no"),
    ),
    "video_responses": (
        f"{_REQUEST_FIELDS}, body {_VIDEO_BODY_TYPE}",
        ("response_id", "video_id"),
    ),
}


def read_page_log(spark: SparkSession, path: str) -> DataFrame:
    """Read comment pages from a JSON Lines log of request fields and the response ``body``."""
    return _read_valid_lines(spark, path, "comment_pages").selectExpr(
        "* EXCEPT (body)",
        f"try_cast(body.items AS {_THREAD_ITEMS_TYPE}) AS thread_items",
        "body.nextPageToken AS next_page_token",
    )


def read_video_log(spark: SparkSession, path: str) -> DataFrame:
    """Read video metadata from a JSON Lines log of request fields and the response ``body``."""
    return _read_valid_lines(spark, path, "video_responses").selectExpr(
        "* EXCEPT (body)", f"try_cast(body.items AS {_VIDEO_ITEMS_TYPE}) AS video_items"
    )


def read_rejected_lines(spark: SparkSession, path: str, log_name: str) -> DataFrame:
    """Return the raw log lines that fail validation, with the rejection reason."""
    rejected = _validate_lines(spark, path, log_name).filter("reason IS NOT NULL")
    return rejected.select(lit(log_name).alias("input"), "line", "reason")


def _read_valid_lines(spark: SparkSession, path: str, log_name: str) -> DataFrame:
    valid = _validate_lines(spark, path, log_name).filter("reason IS NULL")
    return valid.select(
        [
            f"response.{name}"
            for name in StructType.fromDDL(LOG_SPECS[log_name][0]).names
        ]
    )


def _validate_lines(spark: SparkSession, path: str, log_name: str) -> DataFrame:
    schema, required_fields = LOG_SPECS[log_name]
    rejection_rules = {UNREADABLE: "response IS NULL"} | {
        name: f"response.{name} IS NULL" for name in required_fields
    }
    lines = spark.read.text(path).toDF("line").filter("trim(line) != ''")
    parsed = lines.select(
        "line", *exprs(response=evaluate_once(parse_json_object("line", schema)))
    )
    return parsed.select("*", *exprs(reason=first_matching_condition(rejection_rules)))


def video_headers(responses: DataFrame) -> DataFrame:
    """Return the ``status`` of each video's latest response and, if it is 'ok', the metadata."""
    status = f"""CASE
        WHEN http_status = {HTTP_DENIED} THEN 'denied'
        WHEN http_status IS DISTINCT FROM {HTTP_OK} THEN 'error'
        WHEN size(video_items) > 0 THEN 'ok' ELSE 'not_found' END"""
    return (
        top_k(responses, 1, ["video_id"], [desc("response_id")], "_attempt")
        .selectExpr(
            "video_id",
            f"{status} AS status",
            f"IF(http_status = {HTTP_OK}, get(video_items, 0), NULL) AS item",
        )
        .selectExpr(
            "video_id",
            "status",
            "item.snippet.title AS video_title",
            "item.snippet.channel_title",
            "item.snippet.default_audio_language AS audio_language",
            f"{utc_time('item.snippet.published_at')} AS uploaded_at",
            "item.stats.view_count",
            "item.stats.like_count",
        )
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest response for each page, whether or not the request succeeded."""
    return top_k(pages, 1, ["video_id", "page_no"], [desc("response_id")], "_attempt")


def page_items(pages: DataFrame) -> DataFrame:
    """Explode each page's latest response, if successful, into one unvalidated row per comment."""
    comment_path = "item.snippet.top_level_comment.snippet"
    return (
        latest_pages(pages)
        .filter(f"http_status = {HTTP_OK}")
        .selectExpr("*", "posexplode(thread_items) AS (place, item)")
        .filter("item.id IS NOT NULL")
        .selectExpr(
            "response_id",
            "video_id",
            "page_no",
            "place + 1 AS item_no",
            "item.id AS comment_id",
            f"{comment_path}.author_display_name AS author",
            f"{comment_path}.text_display AS text",
            f"{comment_path}.like_count",
            "item.snippet.total_reply_count AS reply_count",
            f"{comment_path}.published_at",
        )
    )


def current_counts(pages: DataFrame) -> DataFrame:
    """Return ``like_count`` and ``reply_count`` from each comment's latest valid page item."""
    record = """struct(comment_id, author, text, published_at, string(NULL) AS updated_at,
                       string(like_count) AS like_count, string(reply_count) AS reply_count)"""
    fields = typed_fields("record", "video_id", "NULL")
    counts = f"struct({fields['like_count']} AS like_count, {fields['reply_count']} AS reply_count)"
    return (
        page_items(pages)
        .withColumn("record", expr(record))
        .filter(f"{rejection_reason('record', 'video_id')} IS NULL")
        .groupBy("comment_id")
        .agg(*exprs(counts=f"max_by({counts}, struct(response_id, item_no))"))
        .select("comment_id", "counts.*")
    )


def quota_usage(responses: DataFrame, pages: DataFrame, daily_quota: int) -> DataFrame:
    """Summarise request outcomes and quota usage per UTC day, at one quota unit per request.

    A request counts as repeated if the same page or metadata was already requested that day.
    """
    request_cols = (
        f"{utc_date('fetched_at')} AS fetch_date",
        "video_id",
        "http_status",
    )
    received_count = f"IF(http_status = {HTTP_OK}, greatest(size(thread_items), 0), 0)"
    requests = pages.selectExpr(
        *request_cols, "page_no", f"{received_count} AS comments"
    ).union(responses.selectExpr(*request_cols, "NULL", "0"))
    return requests.groupBy("fetch_date").agg(
        *exprs(
            requests="count(*)",
            failed_requests=f"count_if(http_status IS DISTINCT FROM {HTTP_OK})",
            repeated_requests="count(*) - count(DISTINCT struct(video_id, page_no))",
            comments_received="sum(comments)",
            quota_pct=percent("count(*)", str(daily_quota)),
        )
    )
