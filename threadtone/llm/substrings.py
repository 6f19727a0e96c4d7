"""Exact substring deduplication by relative Lempel-Ziv parsing (Kuruppu et al., 2010).

The corpus serves as its own reference. Parsing each document against every reference block would
be quadratic, so blocks are partitioned by content such that only one can hold a given long match:

1. Each sliding window of words gets an *anchor* (minimiser), the minimum hash of its shorter
   n-grams. Consecutive windows sharing an anchor form a *segment*. Equal windows have equal anchors.
2. A segment whose anchor occurs once cannot match. Only the remaining segments are shuffled, with
   their words, to the reference block for their anchor.
3. A block is indexed by a suffix array, and each segment is greedily factored against it. Factors
   at least one window long are duplicate spans.
4. A skewed anchor with more text than fits in a block is salted across several blocks. Each emits
   a 128-bit hash per distinct window, which is used to find cross-block matches.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, inline

from threadtone.functions.sql import exprs, let
from threadtone.llm.arrays import (
    list_array,
    concat_ranges,
    run_offsets,
    rolling_reduce,
    struct_array,
    window_hashes,
)
from threadtone.llm.corpus import (
    keyed_texts,
    row_key_ddl,
    row_key,
    with_struct_fields,
    join_results,
)
from threadtone.llm.tasks import map_groups, map_texts, make_text_udf
from threadtone.llm.words import WHITESPACE_TABLE, TokenizedTexts
from threadtone.operators.joins import join_groups

WINDOW = 35
BLOCK_BYTES = 256 << 10

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` all occurrences of any ``window``-word span that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. Each is removed with its trailing
    whitespace; all other text is preserved, and a null text stays null. Adds ``n_words``,
    ``n_removed`` and ``removed_spans`` (zero-based word indices, end-exclusive), all relative to
    the input. Repeats within a document count, as do duplicate rows, which get identical results.
    Texts shorter than a window are never changed, and long texts are never truncated. Empty input
    gives empty output, and existing columns with the same names are replaced. ``block_bytes``
    affects only how the work is partitioned, not the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    spans = _duplicate_spans(docs.select("doc_id", "text"), window, block_bytes)
    spans_by_row = spans.groupBy("row").agg(
        *exprs(removed_spans="collect_list(struct(start, end))")
    )
    remove_spans_udf = make_text_udf(
        _remove_spans,
        f"text string, n_words bigint, n_removed bigint, removed_spans {_SPANS_TYPE}",
    )
    return with_struct_fields(
        join_results(docs, spans_by_row), remove_spans_udf("text", "removed_spans")
    )


def _duplicate_spans(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    segments = _assign_segments_to_blocks(docs, window, block_bytes)
    span_ddl = "start bigint, end bigint, is_factor boolean, high bigint, low bigint"
    parsed = map_groups(
        segments,
        "block",
        "words",
        partial(_parse_block, window=window),
        f"{row_key_ddl(segments)}, {span_ddl}",
    )
    # Factors are confirmed duplicates. They share this shuffle, keyed by position to avoid skew.
    by_hash = Window.partitionBy(
        expr("IF(is_factor, xxhash64(row, start), high)"), "low"
    )
    with_counts = parsed.withColumn("blocks", count("*").over(by_hash))
    return with_counts.filter("is_factor OR blocks > 1").select("row", "start", "end")


def _assign_segments_to_blocks(
    docs: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return the ``words`` and assigned reference ``block`` of each candidate duplicate segment."""
    texts = keyed_texts(docs)
    segments = map_texts(
        texts,
        partial(_split_segments, window=window),
        f"{row_key_ddl(texts)}, anchor bigint, start bigint, offset bigint, bytes bigint, copies int",
    )
    anchor_stats = segments.groupBy("anchor").agg(
        *exprs(size="sum(copies)", blocks=f"ceil(sum(bytes) / {block_bytes})")
    )
    candidates = join_groups(
        segments, anchor_stats.filter("size > 1"), ["anchor"], "row, start"
    )
    block_sql = "xxhash64(anchor, pmod(xxhash64(row, start), blocks)) AS block"
    candidates_by_row = candidates.groupBy("row").agg(
        *exprs(places=f"collect_set(struct(start, offset, bytes, blocks, {block_sql}))")
    )
    segments_sql = let(
        encoded="binary(text)",
        result="""transform(places, p -> struct(
            p.block AS block, p.blocks > 1 AS is_salted, p.start AS start,
            substring(encoded, int(p.offset) + 1, int(p.bytes)) AS words))""",
    )
    # Use the same join as for the spans, so that Spark can reuse one shuffle of the texts for both.
    return join_results(docs, candidates_by_row).select(
        row_key().alias("row"), inline(expr(segments_sql))
    )


def _split_segments(rows: pa.RecordBatch, window: int) -> dict:
    words = TokenizedTexts(rows["text"], WHITESPACE_TABLE)
    ngram_size = (window + 3) // 4
    ngrams_per_window = window - ngram_size + 1
    ngram_hashes = window_hashes(words.hashes(), ngram_size)
    text_ids, starts = words.window_starts(window)
    anchors = rolling_reduce(ngram_hashes, ngrams_per_window, np.minimum)[starts]

    # Periodic text has a constant anchor, so split it every ``ngrams_per_window`` windows. A
    # segment that may contain an internal repeat counts as two copies.
    first_windows = np.flatnonzero(
        concat_ranges(0, np.diff(run_offsets(text_ids, anchors))) % ngrams_per_window
        == 0
    )
    last_windows = np.append(first_windows, len(starts))[1:] - 1
    has_repeat = np.zeros(len(ngram_hashes), dtype=bool)
    for distance in range(1, ngrams_per_window):
        has_repeat[:-distance] |= ngram_hashes[:-distance] == ngram_hashes[distance:]

    text_ids = text_ids[first_windows]
    offsets = words.starts[starts[first_windows]]
    return {
        "row": rows["row"].take(text_ids),
        "anchor": anchors[first_windows].view(np.int64),
        "start": starts[first_windows] - words.bounds[text_ids],
        "offset": offsets - words.text_starts[text_ids],
        "bytes": words.ends[starts[last_windows] + window - 1] - offsets,
        "copies": 1
        + np.logical_or.reduceat(has_repeat[starts], first_windows).astype(np.int32),
    }


class ReferenceBlock:
    """A word-level suffix array over a block's segments, built by prefix doubling.

    Each segment is followed by a unique sentinel, so that no match extends past its end.
    """

    def __init__(self, words: TokenizedTexts):
        encoded = words.spelled().dictionary_encode()
        segment_ids = np.arange(len(words.counts))
        self.starts = words.bounds[:-1] + segment_ids
        self.ends = words.bounds[1:] + segment_ids
        symbols = encoded.indices.to_numpy().astype(np.int64)
        ranks = np.insert(
            symbols, words.bounds[1:], len(encoded.dictionary) + segment_ids
        )

        # Level k ranks the suffixes by their first 2**k symbols.
        self.levels = [ranks]
        while ranks.max() + 1 < len(ranks):
            shifted_ranks = np.roll(ranks, -(1 << (len(self.levels) - 1)))
            ranks = np.unique(ranks * len(ranks) + shifted_ranks, return_inverse=True)[
                1
            ]
            self.levels.append(ranks)
        self.suffixes = np.argsort(ranks)

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return each position's longest common prefix length with any other suffix, in words."""
        neighbours = self.suffixes.take(
            self.levels[-1][positions] + [[-1], [1]], mode="wrap"
        )
        lengths = np.zeros_like(neighbours)
        for level, ranks in reversed(list(enumerate(self.levels))):
            lengths += (ranks[positions + lengths] == ranks[neighbours + lengths]) * (
                1 << level
            )
        return lengths.max(axis=0)

    def long_factors(self, window: int) -> np.ndarray:
        """Parse greedily; return segment id, word offset and length of factors >= ``window`` words.

        Resuming at the end of a factor would miss matches that straddle the boundary, so parsing
        resumes at the first window that crosses it.
        """
        segment_ids = np.arange(len(self.starts))
        cursors = self.starts
        factors = []
        while len(segment_ids):
            lengths = self.longest_matches(cursors)
            matches = np.stack(
                [segment_ids, cursors - self.starts[segment_ids], lengths]
            )
            factors.append(matches[:, lengths >= window])
            cursors = cursors + np.maximum(lengths - window + 1, 1)
            is_active = cursors + window <= self.ends[segment_ids]
            segment_ids = segment_ids[is_active]
            cursors = cursors[is_active]
        return np.concatenate(factors, axis=1)


def _parse_block(rows: pa.RecordBatch, window: int) -> dict:
    """Return a block's long factors, followed by the distinct windows of its salted segments."""
    factors = ReferenceBlock(
        TokenizedTexts(rows["words"], WHITESPACE_TABLE)
    ).long_factors(window)
    windows, digests = _distinct_windows(rows, window)
    segment_ids, offsets, lengths = np.concatenate([factors, windows], axis=1)
    high, low = np.pad(digests, [(0, 0), (factors.shape[1], 0)])
    starts = rows["start"].to_numpy()[segment_ids] + offsets
    return {
        "row": rows["row"].take(segment_ids),
        "start": starts,
        "end": starts + lengths,
        "is_factor": np.arange(len(starts)) < factors.shape[1],
        "high": high,
        "low": low,
    }


def _distinct_windows(
    rows: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one location and both 64-bit hash halves per distinct window of the salted segments."""
    salted_rows = np.flatnonzero(rows["is_salted"])
    words = TokenizedTexts(rows["words"].take(salted_rows), WHITESPACE_TABLE)
    segment_ids, starts = words.window_starts(window)
    digests = np.stack(
        [window_hashes(words.hashes(seed), window)[starts] for seed in (1, 2)]
    )
    order = np.lexsort(digests)
    unique_indices = order[run_offsets(*digests[:, order])[:-1]]
    locations = np.stack(
        [
            salted_rows[segment_ids],
            starts - words.bounds[segment_ids],
            np.full(len(starts), window),
        ]
    )
    return locations[:, unique_indices], digests[:, unique_indices].astype(np.int64)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    text_ids, starts, ends = _merge_spans(spans, words.bounds)
    byte_starts = words.starts[starts] - words.text_starts[text_ids]
    byte_ends = (
        np.append(words.starts, len(words.data))[ends] - words.text_starts[text_ids]
    )
    span_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))

    cleaned = texts.cast(pa.large_binary()).to_pylist()
    for text_id in np.unique(text_ids):
        span_slice = slice(span_offsets[text_id], span_offsets[text_id + 1])
        retained_ranges = zip(
            [0, *byte_ends[span_slice]], [*byte_starts[span_slice], None]
        )
        cleaned[text_id] = b"".join(
            cleaned[text_id][start:stop] for start, stop in retained_ranges
        )

    word_offsets = words.bounds[text_ids]
    return struct_array(
        text=pa.array(cleaned, pa.binary()).view(pa.string()),
        n_words=words.counts,
        n_removed=np.bincount(text_ids, ends - starts, len(texts)).astype(np.int64),
        removed_spans=list_array(
            span_offsets,
            struct_array(start=starts - word_offsets, end=ends - word_offsets),
        ),
    )


def _merge_spans(spans: pa.Array, word_offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans; return text ids and chunk-level word starts and ends."""
    flat_spans = spans.flatten()
    text_ids = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts = np.sort(flat_spans.field("start").to_numpy() + word_offsets[text_ids])
    ends = np.sort(flat_spans.field("end").to_numpy() + word_offsets[text_ids])
    group_offsets = run_offsets(text_ids, np.cumsum(starts > np.roll(ends, 1)))
    return (
        text_ids[group_offsets[:-1]],
        starts[group_offsets[:-1]],
        ends[group_offsets[1:] - 1],
    )
