"""Sentiment analysis and key phrase extraction for any DataFrame with a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadtone.functions import phrases, scores
from threadtone.functions.text import tokens, words, tokenize_with_breaks
from threadtone.operators.vocabulary import Vocabulary

ANALYSIS_COLUMNS = ("sentiment_label", "sentiment_score", "phrases")


def with_sentiment(
    rows: DataFrame, lexicon: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``sentiment_score`` and ``sentiment_label`` using the lexicon and its context rules."""
    valence_expr = scores.contextual_valence("tokens", "words", "entries")
    scored_df = lexicon.compute(
        rows,
        "sentiment_score",
        tokens=tokens(text),
        words="transform(tokens, token -> lower(token))",
        result=scores.normalise_valence(
            scores.apply_punctuation_emphasis(valence_expr, text)
        ),
    )
    return with_label(scored_df)


def with_label(scored_df: DataFrame) -> DataFrame:
    """Add ``sentiment_label``, derived from ``sentiment_score``."""
    return scored_df.selectExpr(
        "*", f"{scores.label('sentiment_score')} AS sentiment_label"
    )


def with_valenced_words(
    rows: DataFrame, lexicon: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``valenced``: a (``word``, ``valence``) struct per word occurrence that has a valence."""
    struct_expr = "struct(words[i] AS word, entries[i].valence AS valence)"
    valenced_expr = (
        f"transform({scores.valence_indices('entries')}, i -> {struct_expr})"
    )
    return lexicon.compute(rows, "valenced", words=words(text), result=valenced_expr)


def with_valence_sum(
    rows: DataFrame, lexicon: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``hits``, ``valence_sum``, and the score and label of that sum without context rules."""
    summed_df = with_valenced_words(rows, lexicon, text).selectExpr(
        "* EXCEPT (valenced)",
        "bigint(size(valenced)) AS hits",
        f"{scores.rounded_sum('valenced', 'use', 'use.valence')} AS valence_sum",
    )
    score_expr = scores.normalise_valence("valence_sum")
    return with_label(summed_df.selectExpr("*", f"{score_expr} AS sentiment_score"))


def with_ranked_phrases(
    rows: DataFrame, stop_words: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``ranked``: the key phrases with their scores, highest score first."""
    ranked_expr = phrases.ranked(phrases.mark_phrase_boundaries("words", "entries"))
    return stop_words.compute(
        rows, "ranked", words=tokenize_with_breaks(text), result=ranked_expr
    )


def with_phrases(
    rows: DataFrame, stop_words: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``phrases``: key phrases by descending score, or an empty array (never null) if none."""
    return with_ranked_phrases(rows, stop_words, text).selectExpr(
        "* EXCEPT (ranked)", "ranked.phrase AS phrases"
    )


def with_content_words(
    rows: DataFrame, stop_words: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``content_words``: the text's words in order, with stop words removed."""
    filter_expr = "filter(words, (word, i) -> entries[i] IS NULL)"
    return stop_words.compute(
        rows, "content_words", words=words(text), result=filter_expr
    )
