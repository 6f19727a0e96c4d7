"""Test data builders for the landing tables. All names and texts are synthetic."""

import json
import os
import time
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtone.sources.landing import SCHEMAS

NOON = "2025-08-01T12:00:00Z"

VALENCES = {
    "good": 1.9,
    "great": 3.1,
    "bad": -2.5,
    "awful": -3.1,
    "meh": 0.0,
    "naïve": -1.1,
}
BOOSTS = {"very": 0.293, "slightly": -0.293}
NEGATIONS = {"not", "isn't"}
LEXICON = [
    {
        "token": t,
        "valence": VALENCES.get(t),
        "boost": BOOSTS.get(t),
        "negates": t in NEGATIONS,
    }
    for t in [*VALENCES, *BOOSTS, *NEGATIONS]
]
STOP_WORDS = [{"word": word} for word in "a and but is it not of the the very".split()]


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def stored(comment_id: str, text: str | None = "plain words", **fields) -> dict:
    """Build a ``stored_comments`` row."""
    timestamps = {
        "published_at": utc_datetime(NOON),
        "processed_at": utc_datetime(NOON),
        "ingested_at": utc_datetime(NOON),
    }
    return record(comment_id, text) | timestamps | fields


def record(comment_id: str | None, text: str | None = "plain words", **fields) -> dict:
    """Build a comment record in the format used by document and message payloads."""
    return {
        "comment_id": comment_id,
        "video_id": "v",
        "category": "demos",
        "author": "ann",
        "text": text,
        "like_count": 1,
        "reply_count": 0,
        "published_at": NOON,
    } | fields


def document(name: str, comments: list | None, **metadata) -> dict:
    """Build a ``video_documents`` row, using ``name`` as the file stem and default video id."""
    body = {"video_id": name, "category": "demos", "comments": comments} | metadata
    return {
        "file_name": f"{name}.json",
        "body": json.dumps(body, indent=2, ensure_ascii=False),
    }


def make_message(
    offset: int, value: dict | str | None, sent_at: datetime = utc_datetime(NOON)
) -> dict:
    """Build a ``comment_messages`` row."""
    key = None
    if isinstance(value, dict):
        key = str(value.get("comment_id"))
        value = json.dumps(value)
    return {
        "msg_offset": offset,
        "msg_key": key,
        "msg_value": value,
        "sent_at": sent_at,
    }


def thread(comment: dict) -> dict:
    """Convert a comment record to a thread item in an API response page."""
    snippet = {
        "author_display_name": comment["author"],
        "text_display": comment["text"],
        "like_count": comment["like_count"],
        "published_at": comment["published_at"],
    }
    return {
        "id": comment["comment_id"],
        "snippet": {
            "total_reply_count": comment["reply_count"],
            "top_level_comment": {"snippet": snippet},
        },
    }


def pages(video_id: str, *contents: list[dict] | int | None) -> list[dict]:
    """Build a video's ``comment_pages`` rows, numbered from 1.

    Each item in ``contents`` is a list of records, an HTTP error status, or None for a missing page.
    """
    return [
        {
            "video_id": video_id,
            "page_no": page_no,
            "fetched_at": utc_datetime(NOON),
            "http_status": 200 if isinstance(content, list) else content,
            "thread_items": (
                list(map(thread, content)) if isinstance(content, list) else None
            ),
            "next_page_token": "more" if page_no < len(contents) else None,
        }
        for page_no, content in enumerate(contents, start=1)
        if content is not None
    ]


def response(video_id: str, http_status: int | None = 200, **snippet) -> dict:
    """Build a ``video_responses`` row."""
    item = {"id": video_id, "snippet": {"title": f"About {video_id}"} | snippet}
    return {
        "video_id": video_id,
        "fetched_at": utc_datetime(NOON),
        "http_status": http_status,
        "video_items": [item] if http_status == 200 else None,
    }


def block(block_no: int, category: str | None, *video_ids: str | None) -> dict:
    """Build a ``video_catalog`` row."""
    videos = [{"video_id": video_id} for video_id in video_ids]
    return {"block_no": block_no, "category": category, "videos": videos}


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def _arrow_table(name: str, rows: list[dict]) -> pa.Table:
    rows_with_ids = [{"response_id": i} | row for i, row in enumerate(rows)]
    return pa.Table.from_pylist(rows_with_ids, _arrow_schema(name))


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_arrow_table(name, rows))


def write_landing_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each table, using the default lexicon and stop words if missing."""
    for name, default in (("sentiment_lexicon", LEXICON), ("stop_words", STOP_WORDS)):
        if not (folder / f"{name}.parquet").exists():
            tables.setdefault(name, default)
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        staging_path = table_dir / ".arriving"
        pq.write_table(_arrow_table(name, rows), staging_path)
        # Streaming file sources order files by modification time, so each needs a distinct mtime.
        os.utime(staging_path, (time.time() + part_index,) * 2)
        staging_path.rename(table_dir / f"part-{part_index:03d}.parquet")
    return str(folder)
