"""Toxicity scoring with weak supervision.

1. Lexicon and regex labeling functions vote on every document (``voters``).
2. A generative label model estimates their accuracies and correlations from the counts of all vote
   patterns in the corpus (``label_model``).
3. A linear classifier over hashed words and hit counts is trained on the posterior labels
   (``linear``), and scores the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from threadtone.llm.arrays import count_by_segment, lengths_to_segment_ids, struct_array
from threadtone.llm.corpus import (
    binary_labels,
    sample_texts,
    temp_column_name,
    with_struct_fields,
)
from threadtone.llm.label_model import LabelModel
from threadtone.llm.linear import Features, LinearClassifier
from threadtone.llm.tasks import broadcast_model, chunk_slices, make_text_udf
from threadtone.llm.voters import (
    LEXICONS,
    PATTERNS,
    Lexicon,
    VoterEnsemble,
    mine_lexicons,
    tokenize_words,
)
from threadtone.operators.joins import join_lookup
from threadtone.runtime import checkpoint

THRESHOLD = 0.7
# Limits the vote patterns collected to the driver. Each lexicon multiplies the number of possible
# patterns by five, and each regex voter by two.
MAX_VOTE_PATTERNS = 1 << 21

_WORD_HASH_BUCKETS = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """A voter ensemble, its fitted label model, and the classifier used for scoring."""

    panel: VoterEnsemble
    label_model: LabelModel
    classifier: LinearClassifier

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.classifier.probabilities(_featurize(texts, self.panel)[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_mined_terms: int = 20_000,
    sample_rows: int = 20_000,
    sample_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Fit a model from the votes on all ``docs`` and from ``labels`` (``doc_id``, 0/1 ``label``).

    Labels anchor the label model and are used to mine up to ``max_mined_terms`` terms in any
    language, supplementing ``lexicons`` (whitespace-separated words). ``labels`` may be empty; null
    and conflicting labels are ignored. Only the classifier is fitted on a sample: at most
    ``sample_rows`` distinct, untruncated texts totalling at most ``sample_bytes``, each with its
    posterior label.
    """
    if 5 ** (len(lexicons) + 2) * 2 ** len(patterns) > MAX_VOTE_PATTERNS:
        raise ValueError("There are too many voters; unite some lexicons or patterns.")
    docs = docs.select("doc_id", "text")
    labels = checkpoint(binary_labels(labels))
    labelled_df = checkpoint(
        join_lookup(docs, labels, ["doc_id"], "text").select("text", "label")
    )
    seed_lexicons = {name: Lexicon.of_words(words) for name, words in lexicons.items()}
    ensemble = VoterEnsemble(
        seed_lexicons | mine_lexicons(labelled_df, max_mined_terms), patterns
    )
    label_model = _fit_label_model(docs, labels, ensemble)

    sample = sample_texts(docs, sample_rows, sample_bytes).toArrow().sort_by("text")
    votes, features = _featurize_all(sample["text"].combine_chunks(), ensemble)
    classifier = LinearClassifier.fit(
        features,
        label_model.posterior(votes),
        _prior_weights(ensemble),
        _WORD_HASH_BUCKETS,
    )
    return ToxicityModel(ensemble, label_model, classifier)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``), using only ``text``.

    Null and empty texts score the same as a text with no words, and identical texts get identical
    scores. Long texts are not truncated, empty input gives empty output, and existing columns with
    the same names are replaced.
    """
    return with_struct_fields(docs, _predict_toxicity(docs, model, threshold))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    prediction_col = temp_column_name(docs)
    scored_df = docs.withColumn(
        prediction_col, _predict_toxicity(docs, model, threshold)
    )
    return scored_df.where(f"{prediction_col}.predicted = 0").drop(prediction_col)


def _predict_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> Column:
    model_bc = broadcast_model(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        scores = model_bc.value.score(texts)
        return struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    return make_text_udf(predict, "score double, predicted int")("text")


def _fit_label_model(
    docs: DataFrame, labels: DataFrame, ensemble: VoterEnsemble
) -> LabelModel:
    ensemble_bc = broadcast_model(docs.sparkSession, ensemble)
    bits = np.arange(len(ensemble.voters))

    def encode_votes(texts: pa.Array) -> pa.Array:
        voters = ensemble_bc.value
        words = tokenize_words(texts)
        hits = voters.count_hits(words, words.hashes())
        return pa.array(
            voters.vote(hits, words.counts, voters.match_patterns(texts)) @ (1 << bits)
        )

    votes_df = docs.select(
        "doc_id", make_text_udf(encode_votes, "bigint")("text").alias("ballot")
    )
    counts_pdf = (
        votes_df.join(labels, "doc_id", "left")
        .groupBy("ballot", "label")
        .count()
        .toPandas()
    )
    counts_pdf = counts_pdf.sort_values(["ballot", "label"])
    votes = (counts_pdf["ballot"].to_numpy(np.int64)[:, None] >> bits) & 1
    counts = counts_pdf["count"].to_numpy(float)
    known_labels = counts_pdf["label"].to_numpy(float)
    return LabelModel.fit(
        votes, counts, known_labels, guess=1 - 0.25 ** votes.sum(axis=1)
    )


def _featurize(texts: pa.Array, ensemble: VoterEnsemble) -> tuple[np.ndarray, Features]:
    """Return the vote matrix and classifier features for a batch of texts."""
    words = tokenize_words(texts)
    hashes = words.hashes()
    matches = ensemble.match_patterns(texts)
    hits = ensemble.count_hits(words, hashes)
    word_counts = words.counts[:, None]
    max_hits = hits.max(axis=1, keepdims=True)
    dense = [
        np.ones_like(max_hits),
        max_hits > 0,
        np.log1p(100 * max_hits / np.maximum(word_counts, 1)),
    ]
    row_indices, unique_hashes, _ = count_by_segment(
        lengths_to_segment_ids(words.counts), hashes
    )
    buckets = (unique_hashes % _WORD_HASH_BUCKETS).view(np.int64)
    features = Features(
        np.hstack([*dense, np.log1p(hits), matches]), row_indices, buckets
    )
    return ensemble.vote(hits, words.counts, matches), features


def _featurize_all(
    texts: pa.Array, ensemble: VoterEnsemble
) -> tuple[np.ndarray, Features]:
    vote_chunks, feature_chunks = [], []
    for chunk in [slice(0, 0), *chunk_slices(texts)]:
        votes, features = _featurize(texts[chunk], ensemble)
        vote_chunks.append(votes)
        feature_chunks.append(features._replace(rows=features.rows + chunk.start))
    return np.concatenate(vote_chunks), Features(
        *map(np.concatenate, zip(*feature_chunks))
    )


def _prior_weights(ensemble: VoterEnsemble) -> np.ndarray:
    """Return prior weights: texts default to non-toxic, and every hit raises the score."""
    return np.array(
        [-3.0] + [1.0] * (2 + len(ensemble.lexicons) + len(ensemble.patterns))
    )
