"""Evaluate predicted sentiment labels against manual reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, expr, lit, regexp_replace, sha2

from threadtone.functions.scores import LABELS, SCALED_SCORE, SCORE_SCALE, label
from threadtone.functions.sql import exprs, literals, percent
from threadtone.functions.text import normalise_text
from threadtone.operators.analysis import with_content_words
from threadtone.operators.ranking import top_k
from threadtone.operators.totals import with_global_aggregate
from threadtone.operators.vocabulary import Vocabulary
from threadtone.reports.filters import filter_choices_expr

SAMPLE_SIZE = 500
MAX_HUNDREDTHS = 50
CRITICAL_Z = 1.96


def sample(comments: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample comments deterministically by taking the ids with the smallest SHA-256 hashes."""
    return top_k(comments, size, [], [sha2("comment_id", 256)], "sample_no")


def write_sheet(sampled: DataFrame, path: str) -> None:
    """Write a sample as CSV with an empty ``manual_label`` column for reviewers.

    Text that a spreadsheet would evaluate is prefixed with an apostrophe to prevent CSV injection.
    """
    sheet = sampled.withColumns(
        {
            "text": regexp_replace("text", r"\A(?=[-+=@\t\r])", "'"),
            "manual_label": lit(""),
        }
    )
    sheet.write.csv(path, header=True, escape='"')


def get_latest_verdicts(reviews: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest valid ``verdict`` per comment and group, breaking ties alphabetically."""
    key_cols = ["comment_id", *group_cols]
    verdicts = reviews.selectExpr(
        *key_cols, "reviewed_at", f"{normalise_text('manual_label')} AS verdict"
    )
    verdicts = verdicts.dropna(subset=key_cols).filter(
        f"verdict IN ({literals(LABELS)})"
    )
    latest = top_k(
        verdicts, 1, key_cols, [desc_nulls_last("reviewed_at"), "verdict"], "_place"
    )
    return latest.select(*key_cols, "verdict")


def join_verdicts(comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each comment to its latest ``verdict``, dropping comments without one."""
    return comments.join(get_latest_verdicts(reviews), "comment_id")


def label_agreement(reviewed: DataFrame) -> DataFrame:
    """Return the full ``verdict`` by ``sentiment_label`` confusion matrix and overall agreement."""
    zero_rows = ", ".join(
        f"('{verdict}', '{predicted}', 0)" for verdict in LABELS for predicted in LABELS
    )
    match_count = "sum(IF(verdict = sentiment_label, comment_count, 0)) OVER ()"
    return (
        reviewed.selectExpr("verdict", "sentiment_label", "1 AS comments")
        .union(reviewed.sparkSession.sql(f"VALUES {zero_rows}"))
        .groupBy("verdict", "sentiment_label")
        .agg(*exprs(comment_count="sum(comments)"))
        .select(
            "*",
            *exprs(
                verdict_pct=percent(
                    "comment_count", "sum(comment_count) OVER (PARTITION BY verdict)"
                ),
                agreement_pct=percent(match_count, "sum(comment_count) OVER ()"),
            ),
        )
    )


def threshold_sweep(
    reviewed: DataFrame, max_hundredths: int = MAX_HUNDREDTHS
) -> DataFrame:
    """Compute agreement with the verdicts at each threshold from 0.01 up and flag the best."""
    score_hundredths = f"{SCALED_SCORE} DIV {SCORE_SCALE // 100}"
    match_count = f"sum(IF(verdict = {label('reach', 'hundredths')}, comments, 0))"
    return (
        reviewed.groupBy("verdict", *exprs(reach=score_hundredths))
        .agg(*exprs(comments="count(*)"))
        .union(reviewed.sparkSession.sql("VALUES (NULL, 0L, 0L)"))
        .selectExpr("*", f"explode(sequence(1, {max_hundredths})) AS hundredths")
        .groupBy("hundredths")
        .agg(
            *exprs(
                agreeing=match_count,
                agreement_pct=percent(match_count, "sum(comments)"),
            )
        )
        .selectExpr(
            "*", "row_number() OVER (ORDER BY agreeing DESC, hundredths) = 1 AS is_best"
        )
    )


def compare_labellings(labelled: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare ``rules_label`` and ``model_label`` and their accuracy, per category and overall.

    McNemar's test picks the better one, using the reviewed comments where exactly one is correct.
    """

    def count_where(condition: str) -> str:
        return f"sum(IF({condition}, comments, 0))"

    def net_sentiment(column: str) -> str:
        net_count = f"{count_where(f"{column} = 'positive'")} - {count_where(f"{column} = 'negative'")}"
        return percent(net_count, "sum(comments)")

    counts = (
        labelled.join(get_latest_verdicts(reviews), "comment_id", "left")
        .groupBy("category", "rules_label", "model_label", "verdict")
        .agg(
            *exprs(
                comments="count(*)", differ="rules_label IS DISTINCT FROM model_label"
            )
        )
    )
    metrics = exprs(
        comment_count="sum(comments)",
        changed_count=count_where("differ"),
        rules_net=net_sentiment("rules_label"),
        model_net=net_sentiment("model_label"),
        reviewed_count=count_where("verdict IS NOT NULL"),
        both_right=count_where("rules_label = verdict AND NOT differ"),
        only_rules=count_where("rules_label = verdict AND differ"),
        only_model=count_where("model_label = verdict AND differ"),
    )
    z_value = "try_divide(only_model - only_rules, sqrt(only_model + only_rules))"
    better = f"""CASE WHEN z_value > {CRITICAL_Z}D THEN 'model'
                      WHEN z_value < -{CRITICAL_Z}D THEN 'rules' ELSE 'undecided' END"""
    return (
        counts.select("*", *exprs(category_filter=filter_choices_expr("category")))
        .groupBy("category_filter")
        .agg(*metrics)
        .withColumn("z_value", expr(z_value))
        .withColumn("better", expr(better))
    )


def inter_rater_agreement(reviews: DataFrame) -> DataFrame:
    """Compute, per verdict, the pairwise agreement between reviewers of the same comment.

    Pair counts are derived from each comment's votes per label, without materialising the pairs.
    """
    vote_counts = {name: f"count_if(verdict = '{name}')" for name in LABELS}
    total_pairs = "sum(votes * (people - 1))"
    agreeing_pairs = "sum(votes * (votes - 1))"
    return (
        get_latest_verdicts(reviews, "reviewer_id")
        .groupBy("comment_id")
        .agg(*exprs(people="count(*)", **vote_counts))
        .unpivot("people", list(vote_counts), "verdict", "votes")
        .filter("votes > 0")
        .groupBy("verdict")
        .agg(
            *exprs(
                verdict_count="sum(votes)",
                second_opinions=total_pairs,
                agreeing=agreeing_pairs,
                agreement_pct=percent(agreeing_pairs, total_pairs),
            )
        )
    )


def misjudged_words(
    reviewed: DataFrame, stop_words: Vocabulary, k: int = 20, min_comments: int = 5
) -> DataFrame:
    """Return the top ``k`` words whose comments exceed the overall error rate, by z-score."""
    outcomes = reviewed.selectExpr(
        "text", "verdict", "verdict != sentiment_label AS is_wrong"
    )
    tokenised = with_content_words(outcomes, stop_words).drop("text")
    z_value = """round(try_divide(misjudged - comment_count * usual,
                                  sqrt(comment_count * usual * (1 - usual))), 6)"""
    error_counts = {
        f"missed_{name}": f"count_if(is_wrong AND verdict = '{name}')"
        for name in LABELS
    }
    word_stats = (
        with_global_aggregate(tokenised, "usual", "avg(int(is_wrong))")
        .selectExpr("*", "explode(array_distinct(content_words)) AS word")
        .groupBy("word", "usual")
        .agg(
            *exprs(
                comment_count="count(*)", misjudged="count_if(is_wrong)", **error_counts
            )
        )
        .selectExpr("* EXCEPT (usual)", f"{z_value} AS z_value")
        .filter(f"comment_count >= {min_comments} AND z_value > 0")
    )
    ranked = top_k(word_stats, k, [], [desc("z_value"), "word"], "word_rank")
    return ranked.select("word_rank", *word_stats.columns)
