"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json``.

The distinct words of a batch are merged together. Their symbols lie in one flat array; each round
finds the rank of every new pair by binary search over the sorted pair keys, and merges the pair of
the lowest rank in each word. Nothing is shuffled.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from threadtone.llm.arrays import (
    lengths_to_offsets,
    list_array,
    lengths_to_segment_ids,
    run_offsets,
    search,
    struct_array,
)
from threadtone.llm.corpus import with_struct_fields
from threadtone.llm.pretokenizer import Pretokenizer, byte_alphabet
from threadtone.llm.tasks import make_batch_udf, broadcast_model, chunk_slices
from threadtone.llm.words import byte_lengths

DEFAULT_VOCABULARY = "word_bpe_49k.json"
MAX_VOCABULARY_BYTES = 64 << 20

# Words are deduplicated per chunk, so larger chunks mean fewer words are encoded more than once.
_SHARED_WORDS_BYTES = 16 << 20
_DECODE_BATCH_ROWS = 256
# Vectorized merging takes up to one round per symbol, so longer words use a heap instead.
_MAX_BATCHED_WORD_LENGTH = 256
_NO_MERGE = np.iinfo(np.int32).max
_TOKENS_SCHEMA = "n_tokens bigint, token_ids array<int>"


def encode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Tokenize ``text``, adding ``n_tokens`` and ``token_ids``. Null or empty text has no tokens.

    ``vocabulary_path`` is a file on the driver and defaults to ``word_bpe_49k.json`` in
    ``$TOKENIZER_DIR``. Special tokens in the text map to their IDs, but none are inserted. No
    truncation or padding is applied, regardless of text or word length. Equal pairs merge leftmost
    first. Duplicate rows get identical results, empty input gives empty output, and existing
    columns with the same names are overwritten.
    """
    codec = _broadcast_codec(docs.sparkSession, vocabulary_path)

    def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
        return (struct_array(**_token_fields(ids)) for ids in codec.value.encode(texts))

    return with_struct_fields(
        docs, make_batch_udf(encode_batch, _TOKENS_SCHEMA)("text")
    )


def decode(df: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column.

    Null and unknown IDs are skipped, and a null list decodes to an empty string. If the vocabulary
    specifies no decoder, its raw token strings are joined with spaces.
    """
    codec = _broadcast_codec(df.sparkSession, vocabulary_path)

    def decode_batch(ids: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(ids), _DECODE_BATCH_ROWS):
            yield codec.value.decode(ids[start : start + _DECODE_BATCH_ROWS])

    return df.withColumn("decoded", make_batch_udf(decode_batch, "string")("token_ids"))


def round_trip(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single Python UDF."""
    codec = _broadcast_codec(docs.sparkSession, vocabulary_path)

    def round_trip_batch(texts: pa.Array) -> Iterator[pa.Array]:
        for ids in codec.value.encode(texts):
            yield struct_array(**_token_fields(ids), decoded=codec.value.decode(ids))

    return with_struct_fields(
        docs,
        make_batch_udf(round_trip_batch, f"{_TOKENS_SCHEMA}, decoded string")("text"),
    )


def _token_fields(ids: pa.Array) -> dict:
    return {"n_tokens": ids.value_lengths().cast(pa.int64()), "token_ids": ids}


def _broadcast_codec(spark: SparkSession, vocabulary_path: str | None) -> Broadcast:
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor.")
    return broadcast_model(spark, Codec(json.loads(path.read_text("utf-8"))))


class MergeTable:
    """BPE merge rules: sorted symbol-pair keys, their ranks, and the merged token ID per rank."""

    def __init__(self, pairs: list[list[str]], ids: dict[str, int]):
        self.span = max(ids.values()) + 1
        ranks = {
            ids[left] * self.span + ids[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self.keys = np.array(sorted(ranks), dtype=np.int64)
        self.ranks = np.array([*map(ranks.get, self.keys.tolist()), _NO_MERGE])
        self.results = np.array(
            [ids[left + right] for left, right in pairs], dtype=np.int64
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[search(self.keys, left * self.span + right)]

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Apply the merges to the flat ``symbols`` array and return the token IDs of each word."""
        word_ids = lengths_to_segment_ids(lengths)
        offsets = lengths_to_offsets(lengths)
        is_long = lengths > _MAX_BATCHED_WORD_LENGTH
        merged = list(
            self._merge_in_rounds(
                word_ids[~is_long[word_ids]], symbols[~is_long[word_ids]]
            )
        )
        for word_id in np.flatnonzero(is_long):
            tokens = self._merge_through_heap(
                symbols[offsets[word_id] : offsets[word_id + 1]].copy()
            )
            merged.append((np.full(len(tokens), word_id), tokens))
        word_ids, tokens = np.concatenate(
            [np.empty((2, 0), dtype=np.int64), *merged], axis=1
        )
        ordered_tokens = tokens[np.argsort(word_ids, kind="stable")].astype(np.int32)
        return list_array(
            lengths_to_offsets(np.bincount(word_ids, minlength=len(lengths))),
            ordered_tokens,
        )

    def _merge_in_rounds(
        self, word_ids: np.ndarray, symbols: np.ndarray
    ) -> Iterator[tuple]:
        """Merge one pair per word each round, yielding (word IDs, tokens) for finished words."""
        ranks = np.empty_like(symbols)
        changed = np.arange(len(symbols))
        while len(symbols):
            ranks[changed] = _NO_MERGE
            changed = changed[changed < len(symbols) - 1]
            changed = changed[word_ids[changed] == word_ids[changed + 1]]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])

            offsets = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE
            yield word_ids[~is_active], symbols[~is_active]

            candidates = np.flatnonzero((ranks == min_ranks) & is_active)
            leftmost = candidates[run_offsets(word_ids[candidates])[:-1]]
            symbols[leftmost] = self.results[ranks[leftmost]]
            is_active[leftmost + 1] = False
            is_changed = np.zeros(len(symbols), dtype=bool)
            is_changed[leftmost] = is_changed[leftmost - 1] = True
            active = np.flatnonzero(is_active)
            word_ids = word_ids[active]
            symbols = symbols[active]
            ranks = ranks[active]
            changed = np.flatnonzero(is_changed[active])

    def _merge_through_heap(self, symbols: np.ndarray) -> np.ndarray:
        n_symbols = len(symbols)
        ranks = [*self.rank(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, n_symbols))
        next_pos = list(range(1, n_symbols + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap and heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = self.results[rank], -1
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            ranks[pos] = ranks[removed_pos] = _NO_MERGE
            lefts = [
                left
                for left in (prev_pos[pos], pos)
                if left >= 0 and next_pos[left] < n_symbols
            ]
            rights = [next_pos[left] for left in lefts]
            for left, rank in zip(
                lefts, self.rank(symbols[lefts], symbols[rights]).tolist()
            ):
                ranks[left] = rank
                heapq.heappush(heap, (rank, left))
        return symbols[symbols >= 0]


class Codec:
    """Byte-level BPE encoder and decoder with an optional end-of-word suffix."""

    def __init__(self, config: dict):
        model = config["model"]
        decoder = (config.get("decoder") or {}).get("type")
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"Only plain BPE is supported, without {', '.join(unsupported_options)}."
            )
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {decoder} is not supported.")

        ids, alphabet = model["vocab"], byte_alphabet()
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.pretokenizer = Pretokenizer(config)
        self.merges = MergeTable(pairs, ids)
        self.inner_symbols = np.array([ids[char] for char in alphabet])
        self.final_symbols = np.array([ids[char + word_suffix] for char in alphabet])

        ids = ids | self.pretokenizer.special_ids
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        token_bytes = [None] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            is_byte_level = decoder and char_to_byte.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self.spellings = pa.array([*token_bytes, None], pa.binary())
        self.joins_bytes = decoder is not None

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode the texts, yielding chunks with one list of token IDs per text."""
        for chunk in chunk_slices(texts, _SHARED_WORDS_BYTES):
            piece_batches = [
                self.pretokenizer.pieces(texts[chunk][part])
                for part in chunk_slices(texts[chunk])
            ]
            dict_array = pa.concat_arrays(
                [pieces.values for pieces in piece_batches]
            ).dictionary_encode()
            distinct, indices = dict_array.dictionary, dict_array.indices
            encoded = [
                self._encode_pieces(distinct[part])
                for part in chunk_slices(distinct, 8 << 20)
            ]
            encoded = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
            for pieces in piece_batches:
                tokens = encoded.take(indices[: len(pieces.values)])
                indices = indices[len(pieces.values) :]
                yield _concat_lists(tokens, pieces.offsets.to_numpy())

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        in_range = (flat_ids >= 0) & (flat_ids < unknown_id)
        tokens = self.spellings.take(np.where(in_range, flat_ids, unknown_id))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            list_array(offsets, tokens.drop_null()), b"" if self.joins_bytes else b" "
        )
        if not self.joins_bytes:
            return joined.view(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        words = []
        word_counts = []
        special_ids_by_word = {}
        for piece in pieces.to_pylist():
            piece = piece.decode(errors="replace")
            if piece in self.pretokenizer.special_ids:
                special_ids_by_word[len(words)] = self.pretokenizer.special_ids[piece]
                piece_words = [b" "]
            else:
                piece_words = self.pretokenizer.words(piece)
            words += piece_words
            word_counts.append(len(piece_words))

        lengths = byte_lengths(pa.array(words, pa.binary()))
        word_bytes = np.frombuffer(b"".join(words), np.uint8)
        last_indices = np.cumsum(lengths) - 1
        symbols = self.inner_symbols[word_bytes]
        symbols[last_indices] = self.final_symbols[word_bytes[last_indices]]
        symbols[last_indices[list(special_ids_by_word)]] = list(
            special_ids_by_word.values()
        )
        return _concat_lists(
            self.merges.apply(symbols, lengths), lengths_to_offsets(word_counts)
        )


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists within each group delimited by ``offsets``."""
    return list_array(
        lengths_to_offsets(lists.value_lengths().to_numpy())[offsets], lists.flatten()
    )
