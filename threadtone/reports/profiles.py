"""Summary statistics for the corpus and its labels, categories and videos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr, unix_micros

from threadtone.functions.scores import MEAN_SCORE, SCALED_SCORE, SCORE_SCALE
from threadtone.functions.sql import correlation, exprs, literals, percent
from threadtone.functions.text import SPACE, clean_text
from threadtone.functions.times import utc_date
from threadtone.operators import ranking
from threadtone.operators.totals import with_global_aggregate
from threadtone.runtime import checkpoint

EXTREME_SCORE = 0.7
CRITICAL_T = 1.96


def corpus_coverage(comments: DataFrame) -> DataFrame:
    """Return one row summarising the size and time range of the corpus."""
    return comments.agg(
        *exprs(
            comment_count="count(*)",
            video_count="count(DISTINCT video_id)",
            category_count="count(DISTINCT category)",
            author_count="count(DISTINCT author)",
            first_published="min(published_at)",
            last_published="max(published_at)",
            active_days=f"count(DISTINCT {utc_date('published_at')})",
            undated="count_if(published_at IS NULL)",
        )
    )


def label_profile(
    scored: DataFrame, extreme_threshold: float = EXTREME_SCORE
) -> DataFrame:
    """Return each label's comment count, share, mean score and frequency of extreme scores.

    A score is extreme if its absolute value exceeds ``extreme_threshold``.
    """
    total_comments = "sum(comment_count) OVER ()"
    return (
        scored.groupBy("sentiment_label")
        .agg(
            *exprs(
                comment_count="count(*)",
                avg_score=MEAN_SCORE,
                extreme_count=f"count_if(abs(sentiment_score) > {extreme_threshold}D)",
            )
        )
        .selectExpr(
            "sentiment_label",
            "comment_count",
            f"{percent('comment_count', total_comments)} AS share_pct",
            "avg_score",
            "extreme_count",
            f"{percent('extreme_count', total_comments)} AS extreme_pct",
        )
    )


def category_profile(scored: DataFrame) -> DataFrame:
    """Return each category's comment count, share, video count and mean score."""
    categories = (
        scored.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            *exprs(
                comment_count="count(*)",
                video_count="count(DISTINCT video_id)",
                avg_score=MEAN_SCORE,
            )
        )
    )
    return with_global_aggregate(
        categories, "everything", "sum(comment_count)"
    ).selectExpr(
        "category",
        "comment_count",
        f"{percent('comment_count', 'everything')} AS share_pct",
        "video_count",
        "comment_count / video_count AS comments_per_video",
        "avg_score",
    )


def channel_profile(scored: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each channel's video count, comment count, mean score and comments per 1,000 views.

    Only videos with comments are included.
    """
    view_filter = "FILTER (WHERE view_count > 0)"
    return (
        scored.groupBy("video_id")
        .agg(*exprs(comments="count(*)", points=f"sum({SCALED_SCORE})"))
        .join(headers.filter("channel_title IS NOT NULL"), "video_id")
        .groupBy("channel_title")
        .agg(
            *exprs(
                video_count="count(*)",
                comment_count="sum(comments)",
                avg_score=f"sum(points) / sum(comments) / {SCORE_SCALE}",
                per_1000_views=f"1000 * sum(comments) {view_filter} / sum(double(view_count)) {view_filter}",
            )
        )
    )


def category_comparison(scored: DataFrame) -> DataFrame:
    """Compute the volume ratio and Welch's t-test for every pair of categories.

    Comments are first aggregated to a count, mean and variance per category. Each category is then
    equi-joined to later ones by row number, so only the pairs in the result are generated.
    """
    category_stats = (
        scored.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            *exprs(
                n="count(*)",
                mean=f"avg({SCALED_SCORE})",
                variance=f"var_samp({SCALED_SCORE})",
            )
        )
    )
    numbered = checkpoint(
        ranking.with_row_number(category_stats, [], ["category"], "number")
    )
    left = numbered.filter("number < total").selectExpr(
        "struct(*) AS a", "explode(sequence(number + 1, total)) AS partner"
    )
    right = numbered.selectExpr("struct(*) AS b", "number AS partner")
    t_value = "try_divide(a.mean - b.mean, sqrt(a.variance / a.n + b.variance / b.n))"
    return left.join(right, "partner").select(
        *exprs(
            category_a="a.category",
            category_b="b.category",
            volume_ratio="a.n / b.n",
            score_difference=f"(a.mean - b.mean) / {SCORE_SCALE}",
            t_value=t_value,
            differs=f"coalesce(abs({t_value}) > {CRITICAL_T}D, false)",
        )
    )


def category_spread(scored: DataFrame) -> DataFrame:
    """Return each category's highest- and lowest-scoring video, breaking ties by smallest ID."""
    return (
        scored.filter("category IS NOT NULL")
        .groupBy("category", "video_id")
        .agg(*exprs(score=MEAN_SCORE))
        .groupBy("category")
        .agg(
            *exprs(
                video_count="count(*)",
                best="min(struct(0 - round(score, 9), video_id, score))",
                worst="min(struct(round(score, 9), video_id, score))",
            )
        )
        .selectExpr(
            "category",
            "video_count",
            "best.video_id AS best_video",
            "best.score AS best_score",
            "worst.video_id AS worst_video",
            "worst.score AS worst_score",
            "best.score - worst.score AS spread",
        )
    )


def score_distribution(scored: DataFrame) -> DataFrame:
    """Build a score histogram with 20 bins of width 0.1, including empty bins."""
    bin_no = f"least(floor({SCALED_SCORE} / {SCORE_SCALE // 10}), 9)"
    all_bins = scored.sparkSession.sql("SELECT explode(sequence(-10, 9)), 0")
    total = "sum(comment_count) OVER ()"
    count_below = "sum(comment_count) OVER (ORDER BY bin_no) - comment_count"
    return (
        scored.selectExpr(f"int({bin_no}) AS bin_no", "1 AS comments")
        .union(all_bins)
        .groupBy("bin_no")
        .agg(*exprs(comment_count="sum(comments)"))
        .select(
            "*",
            *exprs(
                share_pct=percent("comment_count", total),
                below_pct=percent(count_below, total),
            ),
        )
    )


def _aggregate_by_video(scored: DataFrame) -> DataFrame:
    return scored.groupBy("video_id").agg(
        *exprs(comment_count="count(*)", avg_score=MEAN_SCORE)
    )


def volume_score_correlation(scored: DataFrame) -> DataFrame:
    """Correlate video comment count with mean score and with its absolute value (Pearson)."""
    return _aggregate_by_video(scored).agg(
        *exprs(
            video_count="count(*)",
            corr_score=correlation("comment_count", "avg_score"),
            corr_intensity=correlation("comment_count", "abs(avg_score)"),
        )
    )


def metadata_correlation(scored: DataFrame, headers: DataFrame) -> DataFrame:
    """Correlate views, likes and upload time with comment count and mean score (Spearman)."""
    attributes = ["view_count", "like_count", "uploaded_at"]
    measures = ["comment_count", "avg_score"]
    variables = ["attribute_value", *measures]
    # Only the ordering matters, so convert all variables to integers and rank them in one pass.
    observations = checkpoint(
        _aggregate_by_video(scored)
        .join(headers.filter("status = 'ok'"), "video_id")
        .withColumn("uploaded_at", unix_micros("uploaded_at"))
        .withColumn("avg_score", expr("bigint(rint(round(avg_score, 9) * 1e9))"))
        .unpivot(["video_id", *measures], attributes, "attribute", "attribute_value")
        .filter("attribute_value IS NOT NULL")
        .unpivot(["video_id", "attribute"], variables, "variable", "value")
    )
    ranks = (
        ranking.with_mean_rank(
            observations, ["attribute", "variable"], "value", "video_id"
        )
        .groupBy("attribute", "video_id")
        .agg(
            *exprs(
                **{
                    v: f"max(mean_rank) FILTER (WHERE variable = '{v}')"
                    for v in variables
                }
            )
        )
    )
    all_attributes = scored.sparkSession.sql(
        f"SELECT explode(array({literals(attributes)})) AS attribute"
    )
    correlations = {
        measure: correlation("attribute_value", measure) for measure in measures
    }
    return (
        ranks.unionByName(all_attributes, allowMissingColumns=True)
        .groupBy("attribute")
        .agg(*exprs(video_count="count(video_id)", **correlations))
        .unpivot(["attribute", "video_count"], measures, "measure", "rank_corr")
        .select("attribute", "measure", "video_count", "rank_corr")
    )


def engagement_by_sentiment(scored: DataFrame) -> DataFrame:
    """Aggregate likes and replies per category and label, including the exact p90 of likes."""
    group_keys = ["category", "sentiment_label"]
    like_histogram = (
        scored.filter("category IS NOT NULL")
        .groupBy(*group_keys, "like_count")
        .agg(
            *exprs(
                comments="count(*)",
                frequency="count(like_count)",
                replies="sum(reply_count)",
                replied="count_if(reply_count > 0)",
            )
        )
    )
    return (
        ranking.with_running_sum(
            like_histogram, group_keys, ["like_count"], "frequency"
        )
        .groupBy(*group_keys)
        .agg(
            *exprs(
                comment_count="sum(comments)",
                total_likes="coalesce(sum(like_count * frequency), 0)",
                total_replies="coalesce(sum(replies), 0)",
                avg_likes="try_divide(sum(like_count * frequency), sum(frequency))",
                p90_likes=ranking.value_at_rank("like_count", "ceil(total * 0.9)"),
                replied_pct=percent("sum(replied)", "sum(comments)"),
            )
        )
    )


def evidence_comments(scored: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most liked non-blank comments per category and label."""
    candidates = scored.filter(f"category IS NOT NULL AND text RLIKE r'[^{SPACE}]'")
    order_by = [desc_nulls_last("like_count"), "comment_id"]
    ranked = ranking.top_k(
        candidates, k, ["category", "sentiment_label"], order_by, "quote_rank"
    )
    return ranked.selectExpr(
        "category",
        "sentiment_label",
        "quote_rank",
        "comment_id",
        "video_id",
        f"{clean_text('text')} AS cleaned_text",
        "like_count",
        "sentiment_score",
    )
