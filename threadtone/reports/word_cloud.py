"""Build word cloud terms by merging plurals and detecting collocations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from threadtone.functions.sql import exprs
from threadtone.operators.joins import join_lookup
from threadtone.reports.phrases import (
    CLOUD_WORDS,
    explode_report_phrases,
    top_weighted_items,
)
from threadtone.runtime import checkpoint

MIN_ASSOCIATION = 30


def terms(
    analysed: DataFrame, k: int = CLOUD_WORDS, min_association: float = MIN_ASSOCIATION
) -> DataFrame:
    """Return the ``k`` most frequent terms in each label's phrases, excluding numbers.

    A plural is merged into its singular if the label has both. A bigram that occurs far more often
    than chance, by the log-likelihood ratio of Dunning (1993), becomes a single term, and its
    occurrences are subtracted from the counts of both words.
    """
    bigrams = checkpoint(_count_bigrams(analysed))
    word_terms = checkpoint(_map_words_to_terms(bigrams))
    unigrams = word_terms.filter("word = term").select(
        "sentiment_label", "term", "occurrences"
    )
    collocations = (
        _count_term_pairs(bigrams, word_terms, unigrams)
        .filter("together / first_count > second_count / all_words")
        .filter(f"{_log_likelihood_ratio_expr()} > {min_association}")
    )
    count_adjustments = collocations.selectExpr(
        "sentiment_label",
        """stack(3, concat(first_term, ' ', second_term), together,
                    first_term, -together, second_term, -together) AS (term, occurrences)""",
    )
    counts = (
        unigrams.unionByName(count_adjustments)
        .groupBy("sentiment_label", "term")
        .agg(*exprs(occurrences="sum(occurrences)"))
    )
    return top_weighted_items(counts.filter("occurrences > 0"), "term", k)


def _count_bigrams(analysed: DataFrame) -> DataFrame:
    """Count bigrams per label; ``second_word`` is null at the end of a phrase."""
    return (
        explode_report_phrases(analysed.select("sentiment_label", "phrases"))
        .selectExpr("sentiment_label", "split(phrase, ' ') AS words")
        .selectExpr(
            "sentiment_label",
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (first_word, second_word)",
        )
        .filter(r"first_word RLIKE r'\P{Nd}'")
        .groupBy("sentiment_label", "first_word", "second_word")
        .agg(*exprs(uses="count(*)"))
    )


def _map_words_to_terms(bigrams: DataFrame) -> DataFrame:
    """Map each ``word`` to its canonical ``term`` and that term's total ``occurrences``."""
    stem = r"regexp_replace(word, r'(?<=[^s])s\z', '')"
    stem_window = "OVER (PARTITION BY sentiment_label, stem)"
    return (
        bigrams.groupBy("sentiment_label", *exprs(word="first_word"))
        .agg(*exprs(uses="sum(uses)"))
        .selectExpr("*", f"{stem} AS stem")
        .select(
            "sentiment_label",
            "word",
            *exprs(
                term=f"min(word) {stem_window}", occurrences=f"sum(uses) {stem_window}"
            ),
        )
    )


def _count_term_pairs(
    bigrams: DataFrame, word_terms: DataFrame, unigrams: DataFrame
) -> DataFrame:
    """Count adjacent term pairs, adding each term's count and the label's total word count."""
    pairs = bigrams
    for side, other_side in (("first", "second"), ("second", "first")):
        lookup = word_terms.toDF(
            "sentiment_label", f"{side}_word", f"{side}_term", f"{side}_count"
        )
        pairs = join_lookup(
            pairs, lookup, ["sentiment_label", f"{side}_word"], f"{other_side}_word"
        )
    label_totals = unigrams.groupBy("sentiment_label").agg(
        *exprs(all_words="double(sum(occurrences))")
    )
    return (
        pairs.groupBy(
            "sentiment_label",
            "first_term",
            "first_count",
            "second_term",
            "second_count",
        )
        .agg(*exprs(together="sum(uses)"))
        .join(broadcast(label_totals), "sentiment_label")
    )


def _log_likelihood_ratio_expr() -> str:
    """Build the SQL expression for the log-likelihood ratio of a pair's 2x2 contingency table."""
    not_first = "(all_words - first_count)"
    not_second = "(all_words - second_count)"
    cells = (
        ("together", "first_count", "second_count"),
        ("(first_count - together)", "first_count", not_second),
        ("(second_count - together)", not_first, "second_count"),
        (f"({not_first} - second_count + together)", not_first, not_second),
    )
    return " + ".join(
        f"coalesce(2 * {count} * ln(try_divide({count} * all_words, double({row_total}) * {col_total})), 0)"
        for count, row_total, col_total in cells
    )
