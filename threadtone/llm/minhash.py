"""Near-duplicate document detection using ProbMinHash (Ertl, 2020) over weighted word shingles.

Each document is represented as a frequency distribution over its shingles. Two documents are linked
if their probability Jaccard similarity (Moulton and Jiang, 2018) meets the threshold. When no
shingle repeats, this equals the standard Jaccard similarity.

Exact duplicates share a single sketch. Sketches that share an LSH band and have a high enough
estimated similarity form *candidate groups*. Only those texts are fetched and verified with the
exact similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from threadtone.functions.sql import exprs
from threadtone.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    count_by_segment,
    mix64,
    concat_ranges,
)
from threadtone.llm.corpus import keyed_texts, filter_by_row_keys, join_results
from threadtone.llm.linking import link_within_groups
from threadtone.llm.tasks import make_text_udf
from threadtone.llm.words import WHITESPACE_TABLE, TokenizedTexts, to_lowercase
from threadtone.operators.joins import join_groups
from threadtone.runtime import checkpoint

# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 4.5
_ROUNDING_TOLERANCE = 1e-9
_DIGEST = "unhex(sha2(coalesce(text, ''), 256))"
_FIRST_ROW = "min_by(row, struct(row.doc_id IS NULL, row))"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection.

    A pair at the threshold shares no band with probability ``(1 - threshold**band_rows)**bands``:
    three in a million by default. Reduce ``band_rows`` when lowering the threshold. ``block_bytes``
    limits the data compared per call and is for performance tuning only.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_bytes: int = 256 << 10

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold lies in (0, 1], and all sizes are positive."
            )

    @property
    def slots(self) -> int:
        return self.bands * self.band_rows


def with_duplicate_classes(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add ``class_id`` (the component's minimum id), ``class_size`` (its row count) and ``kept``.

    Texts are lowercased and split on whitespace. A text shorter than a shingle counts as one
    shingle. Texts without words, including null and empty ones, match only their exact duplicates.
    ``kept`` flags the row with the minimum id and any copies of that row; null ids sort last.
    Long texts are not truncated, empty input gives empty output, and existing columns with the
    same names are overwritten.
    """
    texts = keyed_texts(docs)
    row_digests = texts.select("row", *exprs(digest=_DIGEST)).distinct()
    classes = join_groups(
        row_digests, _assign_duplicate_classes(texts, likeness), ["digest"], "row"
    )
    new_columns = exprs(
        class_id="first.doc_id", class_size="class_size", kept="row = first"
    )
    return join_results(docs, classes.select("row", *new_columns))


def drop_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per ``with_duplicate_classes`` class, with its columns unchanged."""
    nodes = _find_class_roots(keyed_texts(docs), likeness)
    return filter_by_row_keys(docs, nodes.groupBy("root").agg(*exprs(row=_FIRST_ROW)))


def _assign_duplicate_classes(texts: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Return each ``digest``, its row count (``size``), and its class's ``first`` row and size."""
    nodes = checkpoint(_find_class_roots(texts, likeness))
    classes = nodes.groupBy("root").agg(
        *exprs(size="count(*)", first=_FIRST_ROW, class_size="sum(copies)")
    )
    return join_groups(nodes, classes, ["root"], "digest").selectExpr(
        "digest", "copies AS size", "first", "class_size"
    )


def _find_class_roots(texts: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Return the ``digest``, first ``row``, ``copies`` and class ``root`` of each distinct text."""
    sketch_udf = make_text_udf(partial(_sketch_texts, likeness=likeness), "binary")
    sketched_df = texts.select(
        "row",
        sketch_udf("text").alias("sketch"),
        *exprs(digest=_DIGEST, bytes="octet_length(text)"),
    )
    distinct_df = sketched_df.groupBy("digest").agg(
        *exprs(
            row=_FIRST_ROW,
            copies="count(*)",
            sketch="first(sketch)",
            bytes="max(bytes)",
        )
    )
    # Node ids are only read from the checkpoint, so a task retry cannot change them.
    nodes = checkpoint(distinct_df.withColumn("node", monotonically_increasing_id()))

    candidates = nodes.join(_find_candidate_groups(nodes, likeness), "node")
    candidate_texts = texts.join(
        candidates.select("row", "group", "node", "bytes"), "row"
    )
    candidate_texts = checkpoint(candidate_texts.dropDuplicates(["row"]))
    roots = link_within_groups(
        candidate_texts.select("group", "node", "bytes"),
        candidate_texts.selectExpr("node", "text AS payload"),
        partial(_exact_matcher, likeness=likeness),
        likeness.block_bytes,
    )
    return nodes.join(roots, "node", "left").select(
        "digest", "row", "copies", *exprs(root="coalesce(root, node)")
    )


def _find_candidate_groups(nodes: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Return the ``group`` of each ``node`` that shares an LSH bucket with a similar sketch."""
    sketches = nodes.filter("sketch IS NOT NULL")
    band_rows = likeness.band_rows
    bands = sketches.withColumn(
        "band", expr(f"explode(sequence(0, {likeness.bands - 1}))")
    )
    bucket_sql = (
        f"xxhash64(band, substring(sketch, band * {band_rows} + 1, {band_rows}))"
    )
    roots = link_within_groups(
        bands.select("node", *exprs(group=bucket_sql, bytes=str(likeness.slots))),
        sketches.selectExpr("node", "sketch AS payload"),
        partial(_sketch_matcher, likeness=likeness),
        likeness.block_bytes,
    )
    return roots.union(roots.select("root", "root").distinct()).toDF("node", "group")


class WeightedShingles:
    """The distinct shingles of a batch of texts, grouped by text. Each text's weights sum to 1."""

    def __init__(self, texts: pa.Array, width: int, seed: int = 0):
        words = TokenizedTexts(to_lowercase(texts), WHITESPACE_TABLE)
        self.owners, self.hashes, counts = count_by_segment(
            *words.shingles(width, seed)
        )
        self.weights = counts / np.bincount(self.owners, counts)[self.owners]
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self.bounds = lengths_to_offsets(self.sizes)


def prob_min_hash(shingles: WeightedShingles, slots: int) -> np.ndarray:
    """Compute a ``slots``-byte sketch per text; the fraction of equal bytes estimates similarity.

    Each shingle drives a Poisson process, seeded by its hash and with its weight as the rate, and
    each arrival is assigned to a random slot. A slot stores a one-byte fingerprint of its earliest
    arrival. A shingle stops early once its arrival time exceeds the maximum over its text's slots,
    since it can no longer update any of them.
    """
    min_times = np.full(len(shingles.sizes) * slots, np.inf)
    sketches = np.zeros(len(min_times), dtype=np.uint8)
    text_ids = shingles.owners
    seeds = shingles.hashes
    rates = shingles.weights
    elapsed, num_arrivals = np.zeros(len(seeds)), 0
    while len(seeds):
        counters = (
            np.arange(
                num_arrivals, num_arrivals + 1 + num_arrivals // 3, dtype=np.uint64
            )
            + 1
        )
        # Each draw uses 16 bits for the slot, 8 for the fingerprint and 40 for the waiting time.
        draws = mix64(seeds + (counters * GOLDEN_GAMMA)[:, None])
        wait_times = -np.log(((draws >> 24).view(np.int64) + 0.5) * 2.0**-40)
        times = elapsed + np.cumsum(wait_times, axis=0) / rates
        slot_ids = text_ids * slots + ((draws & 0xFFFF).view(np.int64) * slots >> 16)
        np.minimum.at(min_times, slot_ids.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[slot_ids])
        sketches[slot_ids.ravel()[min_indices]] = draws.ravel()[min_indices] >> 16

        stop_times = min_times.reshape(-1, slots).max(axis=1)
        active = np.flatnonzero(times[-1] < stop_times[text_ids])
        text_ids = text_ids[active]
        seeds = seeds[active]
        rates = rates[active]
        elapsed = times[-1, active]
        num_arrivals += len(counters)
    return sketches.reshape(-1, slots)


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the similarity of two distributions from their weights on the shared elements."""
    order = np.argsort(right / left)
    left, right = left[order], right[order]
    left_mass = 1 - left.sum() + np.cumsum(left)
    right_mass = 1 - np.cumsum(right)
    return float(np.sum(1 / (left_mass / left + right_mass / right)))


def _sketch_texts(texts: pa.Array, likeness: MinHashConfig) -> pa.Array:
    shingles = WeightedShingles(texts, likeness.shingle_words)
    sketches = [row.tobytes() for row in prob_min_hash(shingles, likeness.slots)]
    return pa.array(sketches, pa.binary(), mask=shingles.sizes == 0)


def _sketch_matcher(sketches: pa.Array, likeness: MinHashConfig):
    slots = likeness.slots
    threshold = likeness.threshold
    matrix = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, slots)
    min_matches = slots * threshold - _ESTIMATE_MARGIN * math.sqrt(
        slots * threshold * (1 - threshold)
    )
    return (
        lambda row, candidates: (matrix[candidates] == matrix[row]).sum(
            axis=1, dtype=np.int32
        )
        >= min_matches
    )


def _exact_matcher(texts: pa.Array, likeness: MinHashConfig):
    # Use a different seed from the sketch so that one hash collision cannot affect both checks.
    shingles = WeightedShingles(texts, likeness.shingle_words, seed=1)
    unique_hashes, shingle_ids = np.unique(shingles.hashes, return_inverse=True)
    weight_lookup = np.zeros(len(unique_hashes))
    threshold = likeness.threshold - _ROUNDING_TOLERANCE

    def are_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        row_slice = slice(shingles.bounds[row], shingles.bounds[row + 1])
        candidate_indices = concat_ranges(
            shingles.bounds[candidates], shingles.sizes[candidates]
        )
        weight_lookup[shingle_ids[row_slice]] = shingles.weights[row_slice]
        left = weight_lookup[shingle_ids[candidate_indices]]
        right = shingles.weights[candidate_indices] * (left > 0)
        weight_lookup[shingle_ids[row_slice]] = 0

        # Prefilter on an upper bound: merging all shared shingles can only raise the similarity.
        offsets = lengths_to_offsets(shingles.sizes[candidates])
        left_sum = np.add.reduceat(left, offsets[:-1])
        right_sum = np.add.reduceat(right, offsets[:-1])
        is_similar = (left_sum > 0) & (
            left_sum * right_sum
            >= threshold * (left_sum + right_sum - left_sum * right_sum)
        )
        for pair in np.flatnonzero(is_similar):
            shared = offsets[pair] + np.flatnonzero(
                left[offsets[pair] : offsets[pair + 1]]
            )
            is_similar[pair] = (
                probability_jaccard(left[shared], right[shared]) >= threshold
            )
        return is_similar

    return are_similar
