"""Counts and rankings of key phrases and their words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import StringType

from threadtone.functions import phrases
from threadtone.functions.scores import LABELS, SCALED_SCORE, SCORE_SCALE, label_counts
from threadtone.functions.sql import exprs, first_matching_condition, let
from threadtone.functions.text import tokenize_with_breaks
from threadtone.functions.times import utc_date, week_start
from threadtone.operators.analysis import with_valenced_words
from threadtone.operators.joins import join_lookup
from threadtone.operators.ranking import top_k
from threadtone.operators.vocabulary import Vocabulary
from threadtone.reports.filters import FILTER_COLUMNS, explode_filter_choices
from threadtone.runtime import checkpoint

TOP_PHRASES = 20
CLOUD_WORDS = 50


def explode_report_phrases(comments: DataFrame) -> DataFrame:
    """Return one row per comment and reportable phrase, with the phrase's original rank.

    ``phrases`` may be an array or its stored JSON string. A string that is not a JSON array
    produces no rows.
    """
    is_string = isinstance(comments.schema["phrases"].dataType, StringType)
    phrase_array = phrases.parse_stored_phrases("phrases") if is_string else "phrases"
    return (
        comments.selectExpr(
            "* EXCEPT (phrases)", f"posexplode({phrase_array}) AS (slot, phrase)"
        )
        .filter(phrases.is_reportable("phrase"))
        .selectExpr("* EXCEPT (slot)", "slot + 1 AS phrase_rank")
    )


def phrase_counts(comments: DataFrame, *by: str) -> DataFrame:
    """Count the comments containing each reportable phrase, overall or per group."""
    exploded = explode_report_phrases(comments.select(*by, "phrases"))
    return exploded.groupBy(*by, "phrase").agg(*exprs(comment_count="count(*)"))


def most_frequent(counts: DataFrame, *by: str, k: int = TOP_PHRASES) -> DataFrame:
    """Return the top ``k`` phrases by ``comment_count``, overall or per group."""
    ranked = top_k(
        counts, k, list(by), [desc("comment_count"), "phrase"], "phrase_rank"
    )
    return ranked.select(
        *by, "phrase_rank", *(name for name in counts.columns if name not in by)
    )


def top_phrases_by_filter(analysed: DataFrame, k: int = TOP_PHRASES) -> DataFrame:
    """Return the top ``k`` phrases for every filter combination in one pass over the comments."""
    exploded = explode_filter_choices(
        phrase_counts(analysed, "category", "sentiment_label")
    )
    counts = exploded.groupBy(*FILTER_COLUMNS, "phrase").agg(
        *exprs(comment_count="sum(comment_count)")
    )
    return most_frequent(counts, *FILTER_COLUMNS, k=k)


def label_word_weights(analysed: DataFrame, k: int = CLOUD_WORDS) -> DataFrame:
    """Return each label's top ``k`` phrase words, weighted relative to its most frequent word."""
    exploded = explode_report_phrases(analysed.select("sentiment_label", "phrases"))
    return word_weights(exploded.withColumn("comment_count", lit(1)), k)


def word_weights(counts: DataFrame, k: int = CLOUD_WORDS, by: tuple = ()) -> DataFrame:
    """Compute ``label_word_weights`` from counts per label and phrase, overall or per group."""
    words = counts.selectExpr("*", "explode(split(phrase, ' ')) AS word")
    word_counts = words.groupBy(*by, "sentiment_label", "word").agg(
        *exprs(occurrences="sum(comment_count)")
    )
    return top_weighted_items(word_counts, "word", k, by)


def top_weighted_items(
    counts: DataFrame, item_column: str, k: int, by: tuple = ()
) -> DataFrame:
    """Return each label's top ``k`` items by ``occurrences``, with a maximum ``weight`` of 1."""
    rank_column = f"{item_column}_rank"
    group_keys = [*by, "sentiment_label"]
    return top_k(
        counts, k, group_keys, [desc("occurrences"), item_column], rank_column
    ).selectExpr(
        *group_keys,
        rank_column,
        item_column,
        "occurrences",
        f"occurrences / max(occurrences) OVER (PARTITION BY {', '.join(group_keys)}) AS weight",
    )


def phrase_sentiment(analysed: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` most frequent phrases with their video counts and comment sentiment."""
    per_video = (
        explode_report_phrases(
            analysed.select("video_id", "sentiment_label", "sentiment_score", "phrases")
        )
        .groupBy("phrase", "video_id")
        .agg(
            *exprs(comments="count(*)", points=f"sum({SCALED_SCORE})", **label_counts())
        )
    )
    per_phrase = per_video.groupBy("phrase").agg(
        *exprs(
            comment_count="sum(comments)",
            video_count="count(*)",
            **{label: f"sum({label})" for label in LABELS},
            avg_score=f"sum(points) / sum(comments) / {SCORE_SCALE}",
        )
    )
    return most_frequent(per_phrase, k=k)


def trending_phrases(comments: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` phrases per calendar week by week-over-week increase in comments."""
    weekly_phrases = comments.filter("published_at IS NOT NULL").select(
        "phrases", *exprs(week_start=week_start(utc_date("published_at")))
    )
    previous_count = """coalesce(sum(comment_count) OVER (
        PARTITION BY phrase ORDER BY week_start RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING), 0)"""
    trending = (
        phrase_counts(weekly_phrases, "week_start")
        .selectExpr("*", f"{previous_count} AS previous_count")
        .selectExpr("*", "comment_count - previous_count AS gain")
        .filter("gain > 0")
    )
    return top_k(
        trending, k, ["week_start"], [desc("gain"), "phrase"], "phrase_rank"
    ).select(
        "week_start", "phrase_rank", "phrase", "comment_count", "previous_count", "gain"
    )


def distinctive_phrases(
    comments: DataFrame, k: int = 5, min_comments: int = 2
) -> DataFrame:
    """Return the top ``k`` phrases per video by TF-IDF, treating each video as a document."""
    counts = checkpoint(phrase_counts(comments, "video_id"))
    doc_freq = (
        counts.groupBy("phrase")
        .agg(*exprs(video_count="count(*)", most_comments="max(comment_count)"))
        .filter(f"most_comments >= {min_comments}")
    )
    tf_idf = (
        join_lookup(
            counts.filter(f"comment_count >= {min_comments}"),
            doc_freq,
            ["phrase"],
            "video_id",
        )
        .withColumn(
            "all_videos", counts.selectExpr("count(DISTINCT video_id)").scalar()
        )
        .selectExpr("*", "comment_count * ln(all_videos / video_count) AS weight")
    )
    order_by = [expr("-round(weight, 6)"), "phrase"]
    return top_k(tf_idf, k, ["video_id"], order_by, "phrase_rank").select(
        "video_id", "phrase_rank", "phrase", "comment_count", "video_count", "weight"
    )


def filter_audit(comments: DataFrame, stop_words: Vocabulary) -> DataFrame:
    """Count the candidate phrases removed by each noise rule, deduplicated within each comment."""
    rules = {
        "single_word": f"{phrases.word_count('one')} < {phrases.MIN_WORDS}",
        "too_long": f"{phrases.word_count('one')} > {phrases.MAX_WORDS}",
        **phrases.noise_rules("one"),
        "beyond_five": "NOT array_contains(chosen, one)",
        "report_filler": f"NOT {phrases.is_reportable('one')}",
        "kept": "true",
    }
    candidates = f"array_distinct({phrases.candidate_phrases('marked')})"
    outcomes = let(
        marked=phrases.mark_phrase_boundaries("words", "entries"),
        chosen=f"{phrases.ranked('marked')}.phrase",
        result=f"transform({candidates}, one -> struct(one, {first_matching_condition(rules)}))",
    )
    return (
        stop_words.compute(
            comments, "fates", words=tokenize_with_breaks("text"), result=outcomes
        )
        .selectExpr("inline(fates) AS (phrase, fate)")
        .groupBy("fate")
        .agg(*exprs(candidates="count(*)", distinct_phrases="count(DISTINCT phrase)"))
    )


def top_sentiment_words(
    comments: DataFrame, lexicon: Vocabulary, k: int = 10
) -> DataFrame:
    """Return each category's top ``k`` positive and top ``k`` negative words by total valence."""
    word_occurrences = let(
        ordered="sort_array(valenced)",
        result="""transform(ordered, (use, i) ->
            struct(use.word, use.valence, i = 0 OR use.word != ordered[i - 1].word))""",
    )
    totals = (
        with_valenced_words(comments.filter("category IS NOT NULL"), lexicon)
        .selectExpr(
            "category", f"inline({word_occurrences}) AS (word, valence, is_first_use)"
        )
        .filter("valence != 0")
        .groupBy("category", "word", "valence")
        .agg(
            *exprs(
                polarity="IF(valence > 0, 'positive', 'negative')",
                occurrences="count(*)",
                comment_count="count_if(is_first_use)",
                total_valence="round(count(*) * valence, 6)",
            )
        )
    )
    order_by = [expr("-abs(total_valence)"), "word"]
    return top_k(totals, k, ["category", "polarity"], order_by, "word_rank").select(
        "category",
        "polarity",
        "word_rank",
        "word",
        "occurrences",
        "comment_count",
        "total_valence",
    )
