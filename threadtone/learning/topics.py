"""Topic modelling with a mixture of multinomials fitted by expectation-maximisation (EM).

Comments are short, so each is assumed to have one topic (Nigam et al., 2000). Terms are hashed into
a fixed number of buckets, which bounds the model size regardless of vocabulary size. The terms that
describe a topic are then counted exactly from the comments assigned to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, desc_nulls_last

from threadtone.functions.scores import MEAN_SCORE
from threadtone.functions.sql import exprs
from threadtone.operators.analysis import with_content_words
from threadtone.operators.joins import join_lookup
from threadtone.operators.ranking import top_k
from threadtone.operators.totals import with_global_aggregate
from threadtone.operators.vocabulary import Vocabulary
from threadtone.runtime import checkpoint, pickle_module_by_value

NUM_TOPICS = 8
MIN_COMMENTS = 5
TOP_TERMS = 10
# Only non-empty hash buckets use memory: at most 64 MiB for eight topics.
NUM_FEATURES = 1 << 20
# EM stops after MAX_ITERATIONS, or once the relative change in fit is within TOLERANCE for two
# consecutive iterations and the second change is no larger than the first.
TOLERANCE = 5e-3
MAX_ITERATIONS = 100

_SMOOTHING = 0.1

pickle_module_by_value(__name__)


def with_terms(
    scored_df: DataFrame, stop_words: Vocabulary, min_comments: int = MIN_COMMENTS
) -> DataFrame:
    """Extract ``terms``, excluding stop words and rare words, and drop comments that have none."""
    texts_df = scored_df.select("comment_id", "sentiment_score", "text")
    words_df = with_content_words(texts_df, stop_words).drop("text")
    frequent_words_df = (
        words_df.selectExpr("explode(array_distinct(content_words)) AS word")
        .groupBy("word")
        .count()
        .filter(f"count >= {min_comments}")
        .select("word")
    )
    occurrences_df = words_df.selectExpr(
        "comment_id", "sentiment_score", "explode(content_words) AS word"
    )
    return (
        join_lookup(occurrences_df, frequent_words_df, ["word"], "comment_id")
        .groupBy("comment_id", "sentiment_score")
        .agg(*exprs(terms="sort_array(collect_list(word))"))
    )


def assign_topics(
    comments_df: DataFrame,
    num_topics: int = NUM_TOPICS,
    num_features: int = NUM_FEATURES,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit the topic model on ``terms`` and add each comment's most likely ``topic_no``."""
    hashes = f"transform(terms, term -> pmod(hash(term), {num_features}))"
    hashed_df = checkpoint(comments_df).selectExpr("*", f"{hashes} AS slots")
    sc = comments_df.sparkSession.sparkContext

    one_hot = f"array({', '.join(f'double(drawn = {k})' for k in range(num_topics))})"
    initial_df = hashed_df.selectExpr(
        "slots", f"pmod(hash(slots), {num_topics}) AS drawn"
    ).selectExpr("explode(slots) AS slot", f"{one_hot} AS uses")
    params, fit = _maximisation_step(initial_df, num_topics)
    model, delta = sc.broadcast(params), np.inf
    for _ in range(max_iterations):
        prev_fit, prev_delta = fit, delta
        params, fit = _maximisation_step(
            compute_expected_counts(hashed_df, model, num_topics), num_topics
        )
        model.destroy()
        model = sc.broadcast(params)
        delta = round(abs(fit - prev_fit), 12)
        if delta <= prev_delta <= tolerance * fit:
            break

    @arrow_udf("int")
    def predict_topic(buckets: pa.Array) -> pa.Array:
        return pa.array(
            _log_likelihoods(buckets, *model.value).argmax(axis=1), pa.int32()
        )

    return hashed_df.withColumn(
        "topic_no", predict_topic.asNondeterministic()("slots")
    ).drop("slots")


def term_weights(assigned_df: DataFrame, num_topics: int = NUM_TOPICS) -> DataFrame:
    """Compute ``occurrences`` and a distinctiveness ``weight`` for each term and topic.

    The weight is the term's contribution to the KL divergence of the topic from the corpus:
    P(term | topic) * ln(P(term | topic) / P(term)).
    """
    per_topic = (
        f"array({', '.join(f'count_if(topic_no = {k})' for k in range(num_topics))})"
    )
    topic_sizes = (
        f"array({', '.join(f'sum(per_topic[{k}])' for k in range(num_topics))})"
    )
    counts_df = (
        assigned_df.selectExpr("topic_no", "explode(terms) AS term")
        .groupBy("term")
        .agg(*exprs(per_topic=per_topic, overall="count(*)"))
    )
    prob_in_topic = "occurrences / sizes[topic_no]"
    prob_in_corpus = "overall / aggregate(sizes, 0L, (total, size) -> total + size)"
    return (
        with_global_aggregate(counts_df, "sizes", topic_sizes)
        .selectExpr("*", "posexplode(per_topic) AS (topic_no, occurrences)")
        .selectExpr(
            "topic_no",
            "term",
            "occurrences",
            f"IF(occurrences > 0, {prob_in_topic} * ln({prob_in_topic} / ({prob_in_corpus})), NULL) AS weight",
        )
    )


def describe_topics(
    assigned_df: DataFrame, weights_df: DataFrame, k: int = TOP_TERMS
) -> DataFrame:
    """Return each comment's topic with that topic's top ``k`` terms and mean sentiment score."""
    top_terms_df = top_k(
        weights_df, k, ["topic_no"], [desc_nulls_last("weight"), "term"], "place"
    )
    summaries_df = (
        top_terms_df.groupBy("topic_no")
        .agg(*exprs(top_terms="sort_array(collect_list(struct(place, term))).term"))
        .join(
            assigned_df.groupBy("topic_no").agg(*exprs(topic_score=MEAN_SCORE)),
            "topic_no",
        )
    )
    return assigned_df.join(broadcast(summaries_df), "topic_no").select(
        "comment_id", "topic_no", "top_terms", "topic_score"
    )


def compute_expected_counts(
    hashed_df: DataFrame, model: Broadcast, num_topics: int
) -> DataFrame:
    """Run the E-step: compute each partition's expected per-topic counts (``uses``) by ``slot``."""

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        active_buckets, log_probs = model.value
        counts = np.zeros_like(log_probs)
        for batch in batches:
            log_likelihoods = _log_likelihoods(
                batch["slots"], active_buckets, log_probs
            )
            posterior = np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            )
            lengths = batch["slots"].value_lengths().to_numpy()
            posterior /= posterior.sum(axis=1, keepdims=True)
            indices = np.searchsorted(
                active_buckets, batch["slots"].flatten().to_numpy()
            )
            for k in range(num_topics):
                counts[:, k] += np.bincount(
                    indices, posterior[:, k].repeat(lengths), len(active_buckets)
                )
        nonzero = counts.any(axis=1)
        count_lists = pa.FixedSizeListArray.from_arrays(
            counts[nonzero].ravel(), num_topics
        )
        yield pa.record_batch(
            {
                "slot": active_buckets[nonzero],
                "uses": count_lists.cast(pa.list_(pa.float64())),
            }
        )

    return hashed_df.select("slots").mapInArrow(
        accumulate_counts, "slot int, uses array<double>"
    )


def _maximisation_step(
    counts_df: DataFrame, num_topics: int
) -> tuple[tuple[np.ndarray, np.ndarray], float]:
    """Run the M-step and return the model and its fit, measured as term-topic mutual information.

    The model is a tuple of the sorted non-empty buckets and their log probabilities per topic.
    """
    sum_exprs = {f"topic_{k}": f"sum(uses[{k}])" for k in range(num_topics)}
    totals = (
        counts_df.groupBy("slot").agg(*exprs(**sum_exprs)).toArrow().sort_by("slot")
    )
    counts = (
        np.column_stack([totals[name].to_numpy() for name in sum_exprs]) + _SMOOTHING
    )
    log_probs = np.log(counts / counts.sum(axis=0))
    joint_probs = counts / counts.sum()
    mutual_info = np.sum(
        joint_probs * (log_probs - np.log(joint_probs.sum(axis=1, keepdims=True)))
    )
    return (totals["slot"].to_numpy(), log_probs), abs(mutual_info)


def _log_likelihoods(
    buckets: pa.ListArray, active_buckets: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Return a comment-by-topic matrix of log-likelihoods. Topics have a uniform prior."""
    lengths = buckets.value_lengths().to_numpy()
    term_log_probs = log_probs[
        np.searchsorted(active_buckets, buckets.flatten().to_numpy())
    ]
    return np.add.reduceat(term_log_probs, lengths.cumsum() - lengths, axis=0)
