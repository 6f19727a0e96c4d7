"""Vectorized tokenization and word hashing for batches of texts, using flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadtone.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    window_hashes,
)

SPACE_BYTE = ord(" ")

# Byte translation tables for tokenization. Each maps word delimiters to spaces.
# Split on ASCII whitespace and leave words unchanged.
WHITESPACE_TABLE = bytes(
    SPACE_BYTE if bytes([byte]).isspace() else byte for byte in range(256)
)
# Keep runs of ASCII letters, digits and non-ASCII characters, and lowercase A-Z.
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE_BYTE for byte in range(256)
).lower()
# Like ALPHANUMERIC_TABLE, but digits are delimiters.
ALPHABETIC_TABLE = ALPHANUMERIC_TABLE.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_lowercase(texts: pa.Array) -> pa.Array:
    """Lowercase the texts. Invalid UTF-8 bytes become replacement characters."""
    try:
        return pc.utf8_lower(texts)
    except pa.ArrowInvalid:
        sanitized = [text.decode(errors="replace") for text in as_bytes(texts)]
        return pc.utf8_lower(pa.array(sanitized))


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and has
    ``counts[t]`` words starting at index ``bounds[t]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        padded = b" ".join([b"", *as_bytes(texts), b" " * 8])
        self.data = np.frombuffer(padded.translate(translation_table), np.uint8)
        self.text_starts = lengths_to_offsets(byte_lengths(texts) + 1) + 1

        is_word_byte = self.data != SPACE_BYTE
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def spelled(self) -> pa.Array:
        """Return the bytes of each word."""
        if not len(self.starts):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        lengths = self.ends - self.starts
        hashes = self._hash_bytes(self.starts, lengths, seed)
        long_indices = np.flatnonzero(lengths > 8)
        num_tail_blocks = (lengths[long_indices] - 1) // 8
        offsets = 8 * concat_ranges(1, num_tail_blocks)
        word_indices = np.repeat(long_indices, num_tail_blocks)
        tail_hashes = self._hash_bytes(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets, seed
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(num_tail_blocks)[:-1]
        )
        return hashes

    def stems(self, prefix_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and prefix hashes of words longer than ``prefix_bytes`` (at most 8)."""
        word_indices = np.flatnonzero(self.ends - self.starts > prefix_bytes)
        return word_indices, self._hash_bytes(
            self.starts[word_indices], np.array([prefix_bytes]), seed=-1
        )

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return lengths_to_segment_ids(window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def shingles(self, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each ``width``-word shingle.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        hashes = self.hashes(seed)
        text_indices, start_indices = self.window_starts(width)
        index_chunks = [text_indices]
        hash_chunks = [window_hashes(hashes, width)[start_indices]]
        for word_count in range(1, width):
            text_indices = np.flatnonzero(self.counts == word_count)
            word_indices = (
                self.bounds[text_indices, None] + np.arange(word_count)
            ).ravel()
            index_chunks.append(text_indices)
            hash_chunks.append(
                window_hashes(hashes[word_indices], word_count)[::word_count]
            )
        return np.concatenate(index_chunks), np.concatenate(hash_chunks)

    def _hash_bytes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray, seed: int
    ) -> np.ndarray:
        """Hash up to eight bytes at each start offset, salted with ``remaining_bytes``."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
        salts = (remaining_bytes + (seed << 32)).astype(np.uint64) * GOLDEN_GAMMA
        return mix64((uint64_view[starts] << unused_bits) + salts)
