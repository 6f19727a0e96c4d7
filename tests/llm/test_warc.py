import base64
import hashlib
import io
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    RandomTextGenerator,
    frame,
    collect_records,
    with_clashing_columns,
)
from tests.support import rows
from threadtone.llm import warc
from threadtone.llm.seekable import SeekableReader, SeekableWriter

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic injection inputs: a page body and a URL that mimic WARC record framing.
FORGED_HTML = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
FORGED_URL = "https://a.example/x y\r\nWARC-Type: revisit"


def archive(spark, folder, pages, **options):
    pages_df = with_clashing_columns(frame(spark, pages, PAGE_SCHEMA), "payload")
    warc.write_archive(pages_df, folder, **options)
    return warc.read_index(spark, folder)


def test_frames_are_readable_via_seek_table_and_standard_decoder():
    stream = io.BytesIO()
    chunks = [bytes([n]) * n for n in range(1, 60)]
    writer = SeekableWriter(stream, frame_bytes=100)
    locations = [writer.add(chunk) for chunk in chunks]
    writer.finish()

    reader = SeekableReader(stream)
    assert len(reader) == locations[-1][0] + 1 > 10
    for chunk, (frame_index, offset) in reversed(list(zip(chunks, locations))):
        assert reader.frame(frame_index)[offset : offset + len(chunk)] == chunk
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        stream.getvalue(), read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(chunks)
    for truncated in (stream.getvalue()[:-1], b"abc"):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(io.BytesIO(truncated))


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, as_if_large):
    generator = RandomTextGenerator(10)
    folder = f"file:{tmp_path}/an archive"
    bodies = ["hot" if n % 3 == 2 else generator.text(90) for n in range(90)]
    pages = [(n, f"https://a.example/{n}", html) for n, html in enumerate(bodies)]
    pages += [(100, None, None), (101, "", ""), (102, FORGED_URL, FORGED_HTML)]
    pages += [(103, "u", generator.text(400_000)), (None, "u", "hot")]
    index_df = archive(
        spark, folder, pages + pages[:3], frame_bytes=1500, bundle_bytes=2000
    )
    records = collect_records(
        warc.resolve_revisits(warc.read_records(index_df, folder), "payload"), "page_id"
    )

    first_id_by_payload = {}
    for row, (page_id, _, html) in zip(records, pages, strict=True):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        assert (row["page_id"], row["payload"]) == (page_id, payload)
        assert (
            row["payload_digest"]
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        expected = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        assert (row["record_type"], row["original_page_id"]) == expected
    assert [row["url"] for row in records[90:93]] == [
        "about:blank",
        "about:blank",
        "https://a.example/x%20y%0D%0AWARC-Type:%20revisit",
    ]
    assert index_df.select("bundle").distinct().count() > 8


def test_bundle_is_standard_warc_and_record_lookup_reads_one_frame(spark, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    options = {
        "revisit_from_bytes": 3,
        "frame_bytes": 1,
        "date": datetime(2025, 1, 2, tzinfo=UTC),
    }
    index_df = archive(spark, str(tmp_path), pages, **options)
    record_types = rows(
        warc.read_records(index_df, str(tmp_path)), "page_id", "record_type"
    )
    assert record_types == [
        (1, "response"),
        (2, "response"),
        (3, "response"),
        (4, "revisit"),
    ]

    target_df = index_df.filter("page_id = 3")
    bundle_path = tmp_path / "bundles" / target_df.first().bundle
    compressed = bundle_path.read_bytes()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert b"WARC-Date: 2025-01-02T00:00:00Z" in decompressed
    assert b"Content-Length: 3\r\n\r\nabc\r\n\r\n" in decompressed

    # Deliberately corrupt the first frame, which does not contain the target record.
    bundle_path.write_bytes(bytes(20) + compressed[20:])
    assert rows(warc.read_records(target_df, str(tmp_path)), "payload") == [(b"abc",)]


def test_empty_archive_can_be_read_but_not_overwritten(spark, tmp_path):
    index_df = archive(spark, str(tmp_path), [])
    assert (
        warc.resolve_revisits(
            warc.read_records(index_df, str(tmp_path)), "payload"
        ).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        archive(spark, str(tmp_path), [])
