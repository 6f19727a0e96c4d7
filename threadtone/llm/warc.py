"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with an offset index.

An archive is a folder with ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps each
record id to a bundle, a frame and an offset within that frame. Spark commits the index atomically,
and only the bundles it references belong to the archive, so a failed or retried task can leave an
orphaned file, but never a missing or duplicate record.

Executors access the folder through ``pyarrow.fs``: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, md5, regexp_replace, sha2, struct, to_json
from pyspark.sql.pandas.types import from_arrow_schema

from threadtone.functions.sql import exprs
from threadtone.llm.seekable import SeekableReader, SeekableWriter
from threadtone.operators.joins import join_groups
from threadtone.runtime import checkpoint
from threadtone.sources.files import HadoopFileSystem, task_file_system

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30

# Standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_ROWS_PER_BATCH = 256

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    date: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one record per distinct ``page_id``, ``url`` and ``html`` to a new archive.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the lowest ``page_id``
    (nulls last, ties broken by record id) gets the response record and the rest get revisit
    records. Null html becomes an empty payload and a null url becomes ``about:blank``; spaces and
    control characters in a url are percent-encoded. Other columns are ignored. Empty input gives
    an empty index. Fails if the folder already has an index.
    """
    stamp = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", *exprs(payload="binary(coalesce(html, ''))"))
    pages = pages.withColumn("content", sha2("payload", 256))
    pages = pages.withColumn(
        "record_id", _name_based_urn(struct("page_id", "url", "content"))
    )

    revisits_df = _find_revisits(pages.where(F.length("payload") >= revisit_from_bytes))
    records = pages.join(revisits_df, "record_id", "left").selectExpr(
        "record_id", "refers_to", "string(page_id) AS page_id", "url", "payload"
    )
    bundle_folder = _bundle_folder(pages.sparkSession, folder)
    write_partition = partial(
        _write_bundles,
        folder=bundle_folder,
        stamp=stamp,
        frame_bytes=frame_bytes,
        limit=bundle_bytes,
    )
    index_df = _deduplicate_records(records).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    typed_df = index_df.withColumn(
        "page_id", col("page_id").cast(pages.schema["page_id"].dataType)
    )
    typed_df.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index.

    Columns: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``.
    """
    return spark.read.parquet(f"{folder}/index")


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given index rows, decompressing only their frames.

    All columns come from the bundles. A revisit has a null ``payload`` and the original's record
    id in ``refers_to``. Fails if a response payload does not match its digest.
    """
    # Set the partition count explicitly: index rows are tiny and do not reflect the read cost.
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations_df = index_df.select("bundle", "frame", "offset", "length").repartition(
        num_partitions, "bundle", expr("frame DIV 16")
    )
    read_partition = partial(
        _read_bundles, folder=_bundle_folder(index_df.sparkSession, folder)
    )
    sorted_df = locations_df.sortWithinPartitions("bundle", "frame", "offset")
    records = sorted_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn(
        "page_id", col("page_id").cast(index_df.schema["page_id"].dataType)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill in each revisit's ``columns`` and ``original_page_id`` from its response record.

    Pass ``payload`` to restore full pages; passing only columns derived from it is cheaper.
    """
    records = checkpoint(records)
    revisits_df = records.where("refers_to IS NOT NULL").drop(*columns)
    originals_df = records.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_page_id"),
        *columns,
    )
    counts_df = revisits_df.groupBy("refers_to").agg(*exprs(size="count(*)"))
    resolved_df = join_groups(
        revisits_df,
        counts_df.join(originals_df, "refers_to", "left"),
        ["refers_to"],
        "record_id",
    )
    responses_df = records.where("refers_to IS NULL")
    return responses_df.unionByName(resolved_df.drop("size"), allowMissingColumns=True)


def _name_based_urn(name: Column) -> Column:
    """Build a version 3 UUID URN, so record ids are stable across retries and archives."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(to_json(name)), uuid_pattern, "urn:uuid:$1-$2-3$3-8$4-$5")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map duplicates (``record_id``) to originals (``refers_to``) without shuffling payloads."""
    pages = checkpoint(pages.select("record_id", "page_id", "content"))
    original_id_expr = "min(struct(page_id IS NULL, page_id, record_id)).record_id"
    groups_df = pages.groupBy("content").agg(
        *exprs(size="count(*)", refers_to=original_id_expr)
    )
    duplicates_df = join_groups(
        pages, groups_df.where("size > 1"), ["content"], "record_id"
    )
    return (
        duplicates_df.where("record_id != refers_to")
        .select("record_id", "refers_to")
        .distinct()
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    row_number = expr("row_number() OVER (PARTITION BY record_id ORDER BY record_id)")
    ranked_df = records.repartition("record_id").withColumn("place", row_number)
    return ranked_df.where("place = 1").drop("place")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def _iter_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )


def _bundle_folder(spark: SparkSession, folder: str) -> str:
    return HadoopFileSystem(spark, folder).address(f"{folder}/bundles")


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    stamp: str,
    frame_bytes: int,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = task_file_system(folder)

    def write_bundle(pages: Iterator[dict]) -> Iterator[dict]:
        bundle_id = uuid.uuid4()
        filename = f"{bundle_id}.warc.zst"
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{filename}.open", compression=None
        ) as stream:
            writer = SeekableWriter(stream, frame_bytes)
            writer.add(_build_info_record(bundle_id.urn, filename, stamp))
            for page in pages:
                record = _build_page_record(page, stamp)
                frame, offset = writer.add(record)
                location = {
                    "bundle": filename,
                    "frame": frame,
                    "offset": offset,
                    "length": len(record),
                }
                yield {
                    "record_id": page["record_id"],
                    "page_id": page["page_id"],
                    **location,
                }
                if writer.written >= limit:
                    break
            writer.finish()
        fs.move(f"{path}/{filename}.open", f"{path}/{filename}")

    rows = _iter_rows(batches)
    for first_row in rows:
        yield from _iter_batches(write_bundle(chain([first_row], rows)), _INDEX_SCHEMA)


def _read_bundles(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = task_file_system(folder)

    def iter_records() -> Iterator[dict]:
        for filename, bundle_rows in groupby(_iter_rows(batches), itemgetter("bundle")):
            with fs.open_input_file(f"{path}/{filename}") as stream:
                reader = SeekableReader(stream)
                for frame_index, frame_rows in groupby(
                    bundle_rows, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    for offset, length in map(
                        itemgetter("offset", "length"), frame_rows
                    ):
                        yield _parse_record(frame[offset : offset + length])

    return _iter_batches(iter_records(), _RECORD_SCHEMA)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(
    record_type: str, urn: str, stamp: str, fields: dict[str, str], block: bytes
) -> bytes:
    all_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": stamp,
        **fields,
    }
    lines = [f"{name}: {value}" for name, value in all_fields.items()]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _build_info_record(urn: str, filename: str, stamp: str) -> bytes:
    fields = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    block = b"software: threadtone\r\nformat: WARC File Format 1.1\r\n"
    return _record("warcinfo", urn, stamp, fields, block)


def _build_page_record(page: dict, stamp: str) -> bytes:
    url = _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{_digest(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = quote(page["page_id"])
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + _BLANK_LINE
    if page["refers_to"] is None:
        return _record(
            "response", page["record_id"], stamp, fields, http_header + page["payload"]
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{page['refers_to']}>",
    }
    return _record("revisit", page["record_id"], stamp, fields, http_header)


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if _digest(payload) != digest:
            raise ValueError(f"The payload of {fields['WARC-Record-ID']} is damaged.")
    refers_to = fields.get("WARC-Refers-To")
    page_id = fields.get("Page-ID")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and refers_to.strip("<>"),
        "page_id": page_id and unquote(page_id),
        "url": fields["WARC-Target-URI"],
        "payload_digest": digest,
        "payload": payload,
    }
