"""Headline metrics for the corpus after applying the spam, language and date range filters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from threadtone.functions.scores import SCALED_SCORE, SCORE_SCALE
from threadtone.functions.sql import exprs, percent
from threadtone.functions.times import utc_date
from threadtone.operators import language
from threadtone.operators.spam import with_spam_flags
from threadtone.operators.totals import aggregate_cube
from threadtone.runtime import checkpoint

FIRST_DAY = date(2025, 7, 1)
LAST_DAY = date(2025, 11, 30)

_INCLUSION_PREDICATE = "in_period AND NOT is_spam AND NOT excluded"


def count_by_exclusion_flags(
    scored: DataFrame,
    headers: DataFrame,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Count comments by video, category, label and the flag for each exclusion rule.

    All rules share a single pass over the text, and videos are joined after aggregation rather
    than to individual comments.
    """
    in_period = (
        f"{utc_date('published_at')} BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    group_keys = ["video_id", "category", "sentiment_label"]
    projected = scored.select(
        *group_keys,
        "comment_id",
        "author",
        "text",
        *exprs(points=SCALED_SCORE, in_period=f"coalesce({in_period}, false)"),
    )
    counts = checkpoint(
        with_spam_flags(language.with_script(projected), keep_text=False)
        .groupBy(*group_keys, "in_period", "is_spam")
        .agg(*exprs(**language.SCRIPT_COUNTS, points="sum(points)"))
    )
    video_flags = language.flag_excluded_videos(counts, headers).select(
        "video_id", "excluded"
    )
    return checkpoint(counts.join(video_flags, "video_id"))


def headline_metrics(counts: DataFrame) -> DataFrame:
    """Compute comment count, video count, share and mean score for comments that pass all rules.

    Results cover four grains: overall, by category, by label and by both.
    """
    included = counts.filter(_INCLUSION_PREDICATE)
    metrics = aggregate_cube(
        included,
        {"category": "category", "sentiment_label": "label"},
        comment_count="coalesce(sum(comment_count), 0)",
        video_count="count(DISTINCT video_id)",
        points="sum(points)",
    )
    total_comments = included.selectExpr("sum(comment_count)").scalar()
    return metrics.withColumn("everything", total_comments).selectExpr(
        "* EXCEPT (points, everything)",
        f"{percent('comment_count', 'everything')} AS share_pct",
        f"try_divide(points, comment_count) / {SCORE_SCALE} AS avg_score",
    )


def removals(counts: DataFrame) -> DataFrame:
    """Count excluded comments per rule and in total. A comment may match several rules."""
    rules_expr = f"""stack(4, 'spam', is_spam, 'language', excluded, 'period', NOT in_period,
                         'any', NOT ({_INCLUSION_PREDICATE})) AS (rule, applies)"""
    removed = "sum(IF(applies, comment_count, 0))"
    return (
        counts.selectExpr("comment_count", rules_expr)
        .groupBy("rule")
        .agg(
            *exprs(
                removed_count=removed,
                removed_pct=percent(removed, "sum(comment_count)"),
            )
        )
    )


def spam_share(flagged: DataFrame, *by: str) -> DataFrame:
    """Return the comment count for each spam rule and the spam percentage, overall or per group."""
    return flagged.groupBy(*by).agg(
        *exprs(
            comment_count="count(*)",
            link_count="count_if(has_link)",
            repeat_count="count_if(is_repeat)",
            spam_count="count_if(is_spam)",
            spam_pct=percent("count_if(is_spam)", "count(*)"),
        )
    )
