"""Lexicon expansion: propagate valences to out-of-vocabulary words through co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.sql import exprs
from threadtone.functions.text import words
from threadtone.operators.joins import join_lookup
from threadtone.operators.vocabulary import Vocabulary
from threadtone.runtime import checkpoint

MIN_COMMENTS = 5
NUM_ITERATIONS = 5


def expand_lexicon(
    comments: DataFrame,
    lexicon: Vocabulary,
    stop_words: Vocabulary,
    min_comments: int = MIN_COMMENTS,
    passes: int = NUM_ITERATIONS,
) -> DataFrame:
    """Estimate a ``valence`` for each frequent word that is neither in the lexicon nor a stop word.

    These candidate words start at 0, while seed words keep their lexicon valence. Each iteration
    sets a comment's value to the mean valence of its seed and candidate words, then sets each
    candidate's valence to the mean value of the comments containing it.
    """
    # Unlike a checkpoint, caching preserves partitioning and sort order across iterations.
    occurrences_df = _unknown_words(comments, lexicon, stop_words).repartition(
        "comment_id"
    )
    occurrences_df = occurrences_df.sortWithinPartitions("comment_id").persist()
    try:
        valences_df = (
            occurrences_df.groupBy("word")
            .agg(*exprs(comment_count="count(*)", valence="0D"))
            .filter(f"comment_count >= {min_comments}")
        )
        for _ in range(passes):
            valences_df = next_values(occurrences_df, valences_df)
        return checkpoint(valences_df.withColumn("valence", F.round("valence", 9)))
    finally:
        occurrences_df.unpersist()


def next_values(uses: DataFrame, values: DataFrame) -> DataFrame:
    """Run one propagation step. If ``values`` can be broadcast, only per-word sums are shuffled."""
    window = "OVER (PARTITION BY comment_id)"
    mean_valence = (
        f"(seed_sum + sum(valence) {window}) / (seed_count + count(*) {window})"
    )
    return (
        join_lookup(uses, values.select("word", "valence"), ["word"], "comment_id")
        .selectExpr("word", f"{mean_valence} AS comment_value")
        .groupBy("word")
        .agg(*exprs(comment_count="count(*)", valence="avg(comment_value)"))
    )


def _unknown_words(
    comments: DataFrame, lexicon: Vocabulary, stop_words: Vocabulary
) -> DataFrame:
    """Return one row per comment and unknown word, with the fixed seed valences pre-aggregated."""
    bag_of_words_df = lexicon.compute(
        comments,
        "bag",
        words=f"array_distinct({words('text')})",
        result="""struct(array_compact(entries.valence) AS seeds,
                         filter(words, (word, i) -> entries[i] IS NULL) AS others)""",
    )
    unknown_expr = "filter(words, (word, i) -> entries[i] IS NULL)"
    return (
        stop_words.compute(
            bag_of_words_df, "unknown", words="bag.others", result=unknown_expr
        )
        .selectExpr(
            "comment_id",
            "aggregate(bag.seeds, 0D, (total, valence) -> total + valence) AS seed_sum",
            "size(bag.seeds) AS seed_count",
            "unknown",
        )
        .selectExpr("* EXCEPT (unknown)", "explode(unknown) AS word")
    )
