"""Quality scoring by k-nearest neighbours in a latent semantic space (Deerwester et al., 1990).

A text's terms are its words, word shapes, and repetition and length features. The space comes from
a truncated SVD of the labelled examples' term matrix. Documents are then compared with every
example in batches and scored by a weighted vote of their nearest neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from threadtone.llm.arrays import (
    count_by_segment,
    list_array,
    lengths_to_segment_ids,
    struct_array,
    normalise_rows,
    window_hashes,
)
from threadtone.llm.corpus import (
    binary_labels,
    keyed_texts,
    bottom_k_sample,
    with_struct_fields,
)
from threadtone.llm.tasks import broadcast_model, make_text_udf
from threadtone.llm.words import WHITESPACE_TABLE, TokenizedTexts

# A word's shape combines the classes of its first byte and last two bytes. Bytes not listed here,
# such as lowercase letters and all non-ASCII bytes, are in class 0.
_BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"<>[]{}|\\/=_",
    b"#$%&*+@^`~",
]
_BYTE_TO_CLASS = np.array(
    [
        sum(n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members)
        for byte in range(256)
    ]
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_WORD_HASH_BUCKETS = 1024
_LENGTH_BUCKETS = 16
_REPEAT_WIDTHS = (1, 2, 4)
_BLOCK_ROWS = 256


def term_matrix(texts: pa.Array) -> np.ndarray:
    """Return one row of relative term frequencies per text, square-rooted to damp common terms."""
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    text_ids = lengths_to_segment_ids(words.counts)
    hashes = words.hashes()
    totals = np.maximum(words.counts, 1)

    def term_frequencies(buckets: np.ndarray, num_buckets: int) -> np.ndarray:
        counts = np.bincount(
            text_ids * num_buckets + buckets, minlength=len(texts) * num_buckets
        )
        return counts.reshape(-1, num_buckets) / totals[:, None]

    def repetition_rate(width: int) -> np.ndarray:
        ngram_text_ids, starts = words.window_starts(width)
        ngram_text_ids, _, counts = count_by_segment(
            ngram_text_ids, window_hashes(hashes, width)[starts]
        )
        return np.bincount(ngram_text_ids, counts - 1, len(texts)) / totals

    first, second_last, last = (
        _BYTE_TO_CLASS[words.data[positions]]
        for positions in (
            words.starts,
            np.maximum(words.ends - 2, words.starts),
            words.ends - 1,
        )
    )
    length_bucket = np.minimum(
        np.log2(words.counts + 1).astype(int), _LENGTH_BUCKETS - 1
    )
    features = [
        term_frequencies(
            (hashes % _WORD_HASH_BUCKETS).view(np.int64), _WORD_HASH_BUCKETS
        ),
        term_frequencies(
            (first * _NUM_BYTE_CLASSES + second_last) * _NUM_BYTE_CLASSES + last,
            _NUM_BYTE_CLASSES**3,
        ),
        term_frequencies(
            np.minimum(words.ends - words.starts, _LENGTH_BUCKETS) - 1, _LENGTH_BUCKETS
        ),
        np.transpose([repetition_rate(width) for width in _REPEAT_WIDTHS]),
        (np.arange(_LENGTH_BUCKETS) >= length_bucket[:, None]) / _LENGTH_BUCKETS,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN classifier holding the latent axes and each example's unit vector and label."""

    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return normalise_rows(term_matrix(texts) @ self.axes)

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = self.embed(texts)
        blocks = np.split(vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS))
        return np.concatenate([self._vote(block) for block in blocks])

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.examples.T
        k = min(self.neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k]
        rows, neighbour_ids = np.nonzero(
            similarities >= kth_similarity[:, None] - 1e-12
        )
        weights = 1 / (1.001 - similarities[rows, neighbour_ids]) ** 2
        return np.bincount(rows, weights * self.labels[neighbour_ids]) / np.bincount(
            rows, weights
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    examples: int = 4096,
    dimensions: int = 48,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a model on at most ``examples`` documents that have a ``label`` of 0 or 1 in ``labels``.

    Documents are deduplicated by text and label, then sampled by hash. Each becomes a fixed-size
    vector, so ``examples`` bounds the size of both the collect and the broadcast. Null labels,
    conflicting labels and labels without a matching document are ignored.
    """
    texts = keyed_texts(docs)
    labelled = texts.selectExpr("row", "row.*").join(binary_labels(labels), "doc_id")
    deduplicated = labelled.groupBy("text_hash", "label").agg(F.min("row").alias("row"))
    sampled_keys = bottom_k_sample(
        deduplicated.withColumn("draw", xxhash64("text_hash", "label")), examples
    )
    terms_udf = make_text_udf(_term_lists, "array<float>")
    sample = texts.join(broadcast(sampled_keys), "row").dropDuplicates(["row"])
    sample = sample.select("draw", "label", terms_udf("text").alias("terms")).toArrow()
    if not len(sample):
        return QualityModel(np.empty((0, 0)), np.empty((0, 0)), np.empty(0), neighbours)

    sample = sample.sort_by("draw")
    terms = (
        sample["terms"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    terms = normalise_rows(terms.astype(np.float64))
    axes = _singular_axes(terms, dimensions)
    return QualityModel(
        axes, normalise_rows(terms @ axes), sample["label"].to_numpy(), neighbours
    )


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the weighted fraction of nearest neighbours with label 1, and ``predicted``.

    Weights increase with cosine similarity, and all ties with the k-th neighbour are included.
    Null and empty texts are scored as having no words; without examples every score is 0.5.
    Scores depend only on the full ``text``, so duplicate rows get identical results. Empty input
    gives empty output, existing columns with the same names are replaced, and no shuffle is needed.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        scores = model_broadcast.value.score(texts)
        return struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    return with_struct_fields(
        docs, make_text_udf(predict, "score double, predicted int")("text")
    )


def _term_lists(texts: pa.Array) -> pa.Array:
    terms = term_matrix(texts)
    return list_array(np.arange(len(terms) + 1) * terms.shape[1], terms.ravel())


def _singular_axes(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the leading right singular vectors by subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal((terms.shape[1], 2 * dimensions))
    for _ in range(4):
        basis = np.linalg.qr(terms.T @ (terms @ basis)).Q
    return basis @ np.linalg.svd(terms @ basis, full_matrices=False).Vh[:dimensions].T
