"""Saved video documents: one JSON object per video, with a header and a list of comments.

A *files* DataFrame has the columns ``file_name``, ``body`` and ``entries_before``. In the document
table, every document written by this library is split into one or more parts to limit the row size
for very large videos. Each part is a complete JSON document with the same file name and includes
``part_no``, ``part_count`` and its own ``part_comments``; ``entries_before`` is the number of
comments in earlier parts. An exported document is a single file without these fields.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from threadtone.functions import records
from threadtone.functions.sql import exprs, let, evaluate_once
from threadtone.functions.text import short_title
from threadtone.operators.joins import join_lookup
from threadtone.sources.tables import TableLayout

LANDED_SCHEMA = "file_name string, body string"
FILE_COLUMNS = ("file_name", "body", "entries_before")
# The last three columns are null for documents imported unchanged from the landing zone.
LAYOUT = TableLayout(
    f"""{LANDED_SCHEMA}, entries_before int,
        comment_ids array<string>, header string, is_loaded boolean""",
    key=("file_name", "entries_before"),
)
REJECTED_SCHEMA = (
    "file_name string, entry_no int, comment_id string, reason string, content string"
)

# Documents only grow, so new parts overwrite all old ones as long as this size is fixed per table.
COMMENTS_PER_PART = 5_000

FILE_EXTENSION = ".json"
IS_VIDEO_FILE = f"endswith(file_name, '{FILE_EXTENSION}')"
VIDEO_ID_EXPR = f"left(file_name, length(file_name) - {len(FILE_EXTENSION)})"
FILE_NAME_EXPR = f"concat(video_id, '{FILE_EXTENSION}')"
HEADER_JSON_EXPR = "to_json(struct(video_title, channel_title, category))"

_WRITTEN_FIELDS = (
    "video_id, video_title, channel_title, category, total_comments, last_updated"
)
_HEADER_FIELDS = "video_id string, category string, total_comments string"


def as_single_part_files(landed: DataFrame) -> DataFrame:
    """Convert landed documents to a files DataFrame with one part per document."""
    return landed.selectExpr("file_name", "body", "0 AS entries_before")


def _parse_documents(
    files: DataFrame, comment_fields: str = records.RECORD_FIELDS
) -> DataFrame:
    """Parse ``body`` into ``document``; null unless the body and all comments are JSON objects."""
    schema = f"{_HEADER_FIELDS}, comments array<struct<{comment_fields}>>"
    document_expr = let(
        whole=records.parse_json_object("body", schema),
        result="IF(exists(whole.comments, entry -> entry IS NULL), NULL, whole)",
    )
    return files.selectExpr("*", f"{evaluate_once(document_expr)} AS document")


def entries(files: DataFrame, with_content: bool = False) -> DataFrame:
    """Explode files into one row per raw comment; an unreadable file yields ``entry_no`` 0.

    ``record`` holds the comment's fields as strings. With ``with_content``, ``content`` holds its
    full JSON text, or the body of the unreadable file. Other columns of ``files`` pass through.
    """
    extra_columns = [
        name for name in files.columns if name not in ("body", "entries_before")
    ]
    raw_json = (
        "from_json(body, 'comments array<string>').comments"
        if with_content
        else "array()"
    )
    zip_lambda = "(fields, json) -> struct(fields AS record, string(json) AS json)"
    return (
        _parse_documents(files)
        .filter("document IS NULL OR size(document.comments) > 0")
        .selectExpr(
            *extra_columns,
            "entries_before",
            "document.video_id",
            "document.category",
            "IF(document IS NULL, body, NULL) AS unreadable_body",
            f"zip_with(document.comments, {raw_json}, {zip_lambda}) AS found",
        )
        .selectExpr("* EXCEPT (found)", "posexplode_outer(found) AS (slot, entry)")
        .selectExpr(
            *extra_columns,
            "coalesce(entries_before + slot + 1, 0) AS entry_no",
            "video_id",
            "category",
            "entry.record",
            "coalesce(entry.json, unreadable_body) AS content",
        )
    )


def validate_entries(raw_entries: DataFrame) -> DataFrame:
    """Cast the fields returned by ``entries`` and add a rejection ``reason`` (null if valid)."""
    reason = records.rejection_reason("record", "video_id")
    typed_fields = records.typed_fields("record", "video_id", "category")
    return raw_entries.selectExpr(
        "* EXCEPT (video_id, category, record)",
        *(f"{expr} AS {name}" for name, expr in typed_fields.items()),
        f"IF(entry_no = 0, '{records.UNREADABLE}', {reason}) AS reason",
    ).withColumn("content", F.expr("IF(reason IS NULL, NULL, content)"))


def validate_files(files: DataFrame, with_content: bool = False) -> DataFrame:
    """Parse, cast and validate all entries in the files."""
    return validate_entries(entries(files, with_content))


def select_valid(validated: DataFrame) -> DataFrame:
    """Return the comments that passed validation."""
    return validated.filter("reason IS NULL").drop("reason", "content")


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the entries that failed validation: unreadable files and invalid comments."""
    return validated.filter("reason IS NOT NULL").selectExpr(
        "file_name", "int(entry_no)", "comment_id", "reason", "content"
    )


def read_comments(files: DataFrame) -> DataFrame:
    """Return the valid comments in all readable files, with video and category from the header."""
    return select_valid(validate_files(files))


def known_ids(files: DataFrame) -> DataFrame:
    """Return the distinct comment ids, valid or not, in the file named after each video."""
    return (
        _parse_documents(files.filter(IS_VIDEO_FILE), "comment_id string")
        .selectExpr(
            f"{VIDEO_ID_EXPR} AS video_id",
            "explode(document.comments.comment_id) AS comment_id",
        )
        .filter("comment_id IS NOT NULL")
        .distinct()
    )


def extract_titles(files: DataFrame) -> DataFrame:
    """Return each video file's ``title`` and ``short_title``, falling back to the video id."""
    header = records.parse_json_object("body", "video_title string")
    return (
        files.filter(f"{IS_VIDEO_FILE} AND entries_before = 0")
        .select(
            *exprs(
                video_id=VIDEO_ID_EXPR,
                title=f"coalesce({header}.video_title, {VIDEO_ID_EXPR})",
            )
        )
        .withColumn("short_title", F.expr(short_title("title")))
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each landed file's parse status, declared and actual counts, and file name match."""
    reason = records.rejection_reason("entry", "document.video_id")
    metrics = {
        "declared_comments": records.integer("document.total_comments", "bigint"),
        "entries": "bigint(size(found))",
        "valid_comments": "bigint(size(valid_ids))",
        "distinct_ids": "bigint(size(array_distinct(valid_ids)))",
        "name_matches": f"file_name <=> concat(document.video_id, '{FILE_EXTENSION}')",
    }
    return (
        _parse_documents(files)
        .withColumn("found", F.expr("coalesce(document.comments, array())"))
        .withColumn(
            "valid_ids", F.expr(f"filter(found, entry -> {reason} IS NULL).comment_id")
        )
        .selectExpr(
            "file_name",
            f"""CASE WHEN document IS NULL THEN '{records.UNREADABLE}'
                     WHEN size(found) = 0 THEN 'empty' ELSE 'ok' END AS status""",
            "document.video_id",
            *(
                f"IF(document IS NULL, NULL, {expr}) AS {name}"
                for name, expr in metrics.items()
            ),
        )
    )


def encode(
    headers: DataFrame,
    comments: DataFrame,
    updated_at: datetime,
    is_loaded: bool = False,
    comments_per_part: int = COMMENTS_PER_PART,
) -> DataFrame:
    """Build document table rows for all videos in ``headers``, including those without comments.

    ``comments`` has ``video_id``, ``entry_no``, the video's ``total``, ``record`` and ``content``.
    """
    # A placeholder row guarantees at least one part per video; array_join skips its null content.
    placeholders = headers.selectExpr(
        "video_id", "1L AS entry_no", "0L AS total", "NULL", "NULL"
    )
    json_items = r"array_join(sort_array(collect_list(struct(entry_no, content))).content, ',\n')"
    parts = (
        comments.select("video_id", "entry_no", "total", "record.comment_id", "content")
        .union(placeholders)
        .groupBy(
            "video_id",
            *exprs(part_no=f"int((entry_no - 1) DIV {comments_per_part}) + 1"),
        )
        .agg(
            *exprs(
                total_comments="max(total)",
                part_count=f"greatest(ceil(max(total) / {comments_per_part}), 1)",
                part_comments="count(content)",
                comment_ids="collect_set(comment_id)",
                listed=json_items,
            )
        )
    )
    json_prefix = _json_prefix_expr(
        f"{_WRITTEN_FIELDS}, part_no, part_count, part_comments"
    )
    return join_lookup(
        parts, _with_last_updated(headers, updated_at), ["video_id"], "part_no"
    ).select(
        *exprs(
            file_name=FILE_NAME_EXPR,
            body=rf"concat({json_prefix}, listed, '\n]}}')",
            entries_before=f"(part_no - 1) * {comments_per_part}",
            comment_ids="comment_ids",
            header=HEADER_JSON_EXPR,
            is_loaded=str(is_loaded),
        )
    )


def to_json_fragments(
    headers: DataFrame, comments: DataFrame, updated_at: datetime
) -> DataFrame:
    """Serialise each document as ``text`` fragments that form one file when ordered by ``place``.

    Slashes in a video id are escaped as ``%2F`` in the file name to keep the file in its directory.
    """
    file_name_expr = f"replace({FILE_NAME_EXPR}, '/', '%2F') AS file_name"
    totals = comments.filter("entry_no = 1").selectExpr(
        "video_id", "total AS total_comments"
    )
    headers_with_totals = _with_last_updated(headers, updated_at).join(
        totals, "video_id", "left"
    )
    envelope_fragments = headers_with_totals.fillna(0, "total_comments").selectExpr(
        file_name_expr,
        rf"""stack(2, 0L, {_json_prefix_expr(_WRITTEN_FIELDS)}, total_comments + 1, '\n]}}\n')
            AS (place, text)""",
    )
    return envelope_fragments.union(
        comments.selectExpr(
            file_name_expr, "entry_no", r"concat(IF(entry_no > 1, ',\n', ''), content)"
        )
    )


def summarise_files(files: DataFrame) -> DataFrame:
    """Return each file's header fields, valid comment count and ``body``."""
    reason = records.rejection_reason("entry", "document.video_id")
    schema = f"""{_HEADER_FIELDS}, video_title string, channel_title string,
        comments array<struct<{records.RECORD_FIELDS}>>"""
    return files.select(
        "*", *exprs(document=evaluate_once(records.parse_json_object("body", schema)))
    ).select(
        "file_name",
        *(
            f"document.{name}"
            for name in ("video_id", "video_title", "channel_title", "category")
        ),
        *exprs(
            total_comments=records.integer("document.total_comments", "bigint"),
            valid_comments=f"bigint(size(filter(document.comments, entry -> {reason} IS NULL)))",
        ),
        "body",
    )


def _with_last_updated(headers: DataFrame, updated_at: datetime) -> DataFrame:
    return headers.withColumn(
        "last_updated", lit(updated_at.astimezone(UTC).isoformat())
    )


def _json_prefix_expr(fields: str) -> str:
    """Build the SQL expression for a document's JSON text up to its first comment."""
    return let(
        head=records.to_json_object(fields),
        result=r"""concat(left(head, length(head) - 1), ',"comments":[\n')""",
    )
