"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_ENTRY_WITH_CHECKSUM_FORMAT = "<II4x"
_FOOTER_FORMAT = "<IBI"
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Groups whole records into frames of about ``frame_bytes`` before compression."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int = 3):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; return its frame index and its offset in the decompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        self._end_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_TABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table))
            + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._stream.write(frame)
            self._entries.append(
                struct.pack(_ENTRY_FORMAT, len(frame), len(self._pending))
            )
            self.written += len(frame)
            self._pending.clear()


class SeekableReader:
    """Decompresses individual frames, located through the seek table at the end of the file."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = stream.seek(0, 2) - footer_size
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, footer_size)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a seek table.")
        entry_format = (
            _ENTRY_WITH_CHECKSUM_FORMAT if flags & _CHECKSUM_FLAG else _ENTRY_FORMAT
        )
        table_size = num_frames * struct.calcsize(entry_format)
        self._sizes = list(
            struct.iter_unpack(
                entry_format, self._read(footer_offset - table_size, table_size)
            )
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in self._sizes),
        ]

    def __len__(self) -> int:
        return len(self._sizes)

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size = self._sizes[index]
        return self._decompressor.decompress(
            self._read(self._starts[index], compressed_size), decompressed_size
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise ValueError("The file is too short to hold a seek table.")
        self._stream.seek(offset)
        return self._stream.read(size)
