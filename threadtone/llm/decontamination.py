"""Benchmark decontamination using a prefix-filtered set similarity join (Chaudhuri et al., 2006).

Each sliding window of a benchmark item is a *probe*: a set of word shingles. A document matches a
probe if a window of the same size contains enough of that set. Any window containing ``needed`` of
a probe's ``n`` shingles must contain one of its ``n - needed + 1`` rarest (the *prefix*), so only
those are joined to the corpus.

The corpus is scanned twice: once to count shingle frequencies and once to locate prefix shingles.
Only the few words of context around each occurrence are shuffled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    regexp_extract_all,
    row_number,
    split,
    translate,
)

from threadtone.functions.sql import exprs, let
from threadtone.llm.arrays import list_array, struct_array, window_hashes
from threadtone.llm.corpus import keyed_texts, join_results
from threadtone.llm.tasks import broadcast_model, map_texts, make_text_udf
from threadtone.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from threadtone.operators.joins import join_lookup
from threadtone.runtime import checkpoint

# Matches the same words as ``words.ALPHANUMERIC_TABLE`` once A-Z have been lowercased.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_OCCURRENCE_TYPE = (
    "struct<shingle: bigint, place: int, nearby: int, first: int, context: string>"
)
_FILTER_BITS_PER_SHINGLE = 1024
_MAX_FILTER_BITS = 1 << 27


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching benchmark text in a document.

    Items are split into sliding windows of ``window`` words. A shorter item forms a single window,
    so a large value compares whole items. A document window of the same size must contain at least
    a ``containment`` fraction of the item window's distinct shingles of ``shingle_words`` words.
    ``verbatim`` also requires the same words in the same order; disable it to find near-duplicates.
    """

    window: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    verbatim: bool = True

    def __post_init__(self):
        if not 0 < self.containment <= 1 or min(self.window, self.shingle_words) < 1:
            raise ValueError("Containment lies in (0, 1], and sizes are positive.")
        if self.verbatim and self.containment < 1:
            raise ValueError("A verbatim match is fully contained; set verbatim=False.")


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag the word spans in each document that match a window of a ``benchmark`` item's ``text``.

    Adds ``n_words``, ``n_hit``, ``hit_windows`` (0-based, end-exclusive word ranges), the sorted
    ``item_ids`` as strings, and ``contaminated``, overwriting existing columns with those names.

    Words are delimited by ASCII punctuation, control characters and whitespace, and A-Z are
    lowercased. Null and empty texts in either input have no words. Texts are never truncated.
    Duplicate items count once, and duplicate documents get identical results. An item with a null
    ``item_id`` still matches but is omitted from ``item_ids``. An empty benchmark matches nothing,
    and an empty corpus gives empty output.
    """
    texts = keyed_texts(docs)
    items = checkpoint(_item_windows(benchmark, config.window))
    shingles = checkpoint(_probe_shingles(items, config.shingle_words))
    widths = sorted(row.width for row in shingles.select("width").distinct().collect())
    shingle_filter = _build_shingle_filter(shingles)
    prefixes = checkpoint(
        _prefix_shingles(
            shingles, _count_corpus_shingles(texts, shingle_filter, widths), config
        )
    )

    find_occurrences = partial(
        _find_prefix_occurrences,
        known=shingle_filter,
        rare=_build_shingle_filter(prefixes),
        widths=widths,
        reach=config.window,
    )
    scan_udf = make_text_udf(
        find_occurrences, f"n_words bigint, sightings array<{_OCCURRENCE_TYPE}>"
    )
    scanned = texts.select("row", scan_udf("text").alias("scan")).select(
        "row", "scan.*"
    )
    scanned = checkpoint(scanned)
    occurrences = scanned.select("row", "n_words", inline("sightings"))
    matches = _verify_candidates(
        join_lookup(occurrences, prefixes, ["shingle"], "row, place"), config
    )

    hits = _hits_by_row(join_lookup(matches, items, ["probe"], "row, start"))
    results = scanned.select("row", "n_words").distinct().join(hits, "row", "left")
    output_columns = exprs(
        n_hit="coalesce(n_hit, 0)",
        hit_windows="coalesce(hit_windows, array())",
        item_ids="coalesce(item_ids, array())",
        contaminated="hit_windows IS NOT NULL",
    )
    return join_results(docs, results.select("row", "n_words", *output_columns))


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct (``item_id``, ``probe``) pairs; a probe is a window's space-joined words."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)
    items = benchmark.select("item_id", words.alias("words"))
    probes = exprs(
        item_id="string(item_id)", probe=f"explode({_word_ngrams('words', window)})"
    )
    return items.filter("size(words) > 0").select(*probes).distinct()


def _word_ngrams(words: str, width: int | str) -> str:
    return f"""transform(sequence(1, greatest(size({words}) - {width} + 1, 1)),
        i -> array_join(slice({words}, i, {width}), ' '))"""


def _probe_shingles(items: DataFrame, width: int) -> DataFrame:
    def hash_shingles(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
        text_indices, hashes = words.shingles(width)
        return {
            "probe": batch["text"].take(text_indices),
            "length": words.counts[text_indices].astype(np.int32),
            "shingle": hashes.view(np.int64),
        }

    probes = items.selectExpr("probe AS text").distinct()
    shingles = map_texts(
        probes, hash_shingles, "probe string, length int, shingle bigint"
    )
    return shingles.distinct().withColumn("width", least("length", lit(width)))


class ShingleFilter:
    """Single-hash Bloom filter for shingles, with no false negatives and few false positives."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.bits[((hashes >> 6) & (len(self.bits) - 1)).view(np.int64)]
        return ((cells >> (hashes & 63)) & 1).astype(bool)


def _build_shingle_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 16 MiB.

    A more saturated filter gives more false positives, which the downstream joins discard.
    """
    target_bits = (shingles.count() + 1) * _FILTER_BITS_PER_SHINGLE
    bits = np.zeros(
        min(1 << target_bits.bit_length(), _MAX_FILTER_BITS) // 64, dtype=np.int64
    )
    by_cell = shingles.groupBy(*exprs(cell=f"shiftright(shingle, 6) & {len(bits) - 1}"))
    cells = by_cell.agg(
        *exprs(bits="bit_or(shiftleft(1L, int(shingle & 63)))")
    ).toArrow()
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return broadcast_model(shingles.sparkSession, ShingleFilter(bits.view(np.uint64)))


def _candidate_shingles(
    words: TokenizedTexts, known: ShingleFilter, widths: list[int]
) -> np.ndarray:
    """Return the text index, position and hash of shingles passing the filter, in word order."""
    hashes = words.hashes()
    candidates = [np.empty((3, 0), dtype=np.int64)]
    for width in widths:
        shingles = window_hashes(hashes, width)
        positions = np.flatnonzero(known.passes(shingles))
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        within_text = positions + width <= words.bounds[text_indices + 1]
        candidates.append(
            np.stack([text_indices, positions, shingles[positions].view(np.int64)])[
                :, within_text
            ]
        )
    candidates = np.concatenate(candidates, axis=1)
    return candidates[:, np.argsort(candidates[1], kind="stable")]


def _count_corpus_shingles(
    texts: DataFrame, known: Broadcast, widths: list[int]
) -> DataFrame:
    def count_shingles(batch: pa.RecordBatch) -> dict:
        _, _, hashes = _candidate_shingles(
            TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE), known.value, widths
        )
        shingles, counts = np.unique(hashes, return_counts=True)
        return {"shingle": shingles, "uses": counts}

    counts = map_texts(
        texts.select("text"), count_shingles, "shingle bigint, uses bigint"
    )
    return counts.groupBy("shingle").agg(*exprs(uses="sum(uses)"))


def _prefix_shingles(
    shingles: DataFrame, counts: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select the rarest shingles of each probe; any match must contain at least one of them."""
    probe_window = Window.partitionBy("probe")
    ranked = join_lookup(shingles, counts, ["shingle"], "probe", "left").withColumns(
        {
            "rarity": row_number().over(
                probe_window.orderBy(asc_nulls_first("uses"), "shingle")
            ),
            "shingles": count("*").over(probe_window),
        }
    )
    min_overlap = expr(f"int(ceil(shingles * {config.containment}BD))")
    prefixes = ranked.withColumn("needed", min_overlap).filter(
        "rarity <= shingles - needed + 1"
    )
    return prefixes.filter("uses > 0").select(
        "shingle", "probe", "length", "width", "needed"
    )


def _find_prefix_occurrences(
    texts: pa.Array, known: Broadcast, rare: Broadcast, widths: list[int], reach: int
) -> pa.Array:
    """Find each text's prefix shingles, with their context and nearby candidate shingle count."""
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    candidates = _candidate_shingles(words, known.value, widths)
    text_indices, positions, shingles = candidates[
        :, rare.value.passes(candidates[2].astype(np.uint64))
    ]
    starts = np.maximum(positions - reach + 1, words.bounds[text_indices])
    ends = np.minimum(positions + reach, words.bounds[text_indices + 1])
    byte_spans = zip(words.starts[starts], words.ends[ends - 1])
    occurrences = struct_array(
        shingle=shingles,
        place=pa.array(positions - words.bounds[text_indices], pa.int32()),
        nearby=pa.array(
            candidates[1].searchsorted(ends) - candidates[1].searchsorted(starts),
            pa.int32(),
        ),
        first=pa.array(starts - words.bounds[text_indices], pa.int32()),
        context=pa.array(
            [
                b" ".join(words.data[start:end].tobytes().split())
                for start, end in byte_spans
            ],
            pa.binary(),
        ).view(pa.string()),
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return struct_array(
        n_words=words.counts, sightings=list_array(offsets, occurrences)
    )


def _verify_candidates(candidates: DataFrame, config: OverlapConfig) -> DataFrame:
    """Apply length and count filters, then verify each probe-sized window around an occurrence."""
    length_filter = "n_words - width + 1 >= needed"
    count_filter = "nearby >= needed"
    starts = (
        "sequence(greatest(place + width - length, 0), least(place, n_words - span))"
    )
    window = "slice(runs, start - first + 1, span - width + 1)"
    is_match = f"size(array_intersect(wanted, {window})) >= needed"
    if config.verbatim:
        is_match += (
            " AND array_join(slice(words, start - first + 1, span), ' ') = probe"
        )
    verified_starts = let(
        probe_words="split(probe, ' ')",
        wanted=_word_ngrams("probe_words", "width"),
        runs=_word_ngrams("words", "width"),
        result=f"filter({starts}, start -> {is_match})",
    )
    filtered = candidates.filter(f"{length_filter} AND {count_filter}").withColumns(
        {"words": split("context", " "), "span": least("length", "n_words")}
    )
    matches = filtered.select(
        "row", "probe", "span", explode(expr(verified_starts)).alias("start")
    )
    return matches.select("row", "probe", "start", *exprs(end="start + span"))


def _hits_by_row(matches: DataFrame) -> DataFrame:
    covered_word_count = """aggregate(hit_windows, struct(0L AS words, 0L AS end),
        (seen, w) -> struct(
            seen.words + greatest(w.end - greatest(w.start, seen.end), 0) AS words,
            greatest(w.end, seen.end) AS end),
        seen -> seen.words)"""
    hits = matches.groupBy("row").agg(
        *exprs(
            hit_windows="sort_array(collect_set(struct(start, end)))",
            item_ids="sort_array(collect_set(item_id))",
        )
    )
    return hits.withColumn("n_hit", expr(covered_word_count))
