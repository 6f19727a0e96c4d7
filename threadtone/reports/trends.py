"""Time-series reports on comment volume and sentiment.

Comments are aggregated by day before any window function runs, so each window partition has at
most one row per day, regardless of the size of its category or video.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from threadtone.functions.scores import MEAN_SCORE, label_counts
from threadtone.functions.sql import exprs, percent
from threadtone.functions.times import MICROS_PER_WEEK, micros_between, utc_date
from threadtone.operators.joins import join_lookup
from threadtone.reports.phrases import phrase_counts

SPIKE_BASELINE_DAYS, SPIKE_DEVIATIONS = 7, 2
PEAK_DAYS, FADE_FACTOR = 10, 10
ANOMALY_BASELINE_DAYS = 28
ANOMALY_MIN_BASELINE = 30
ANOMALY_MIN_COMMENTS, ANOMALY_Z = 5, 3


def _aggregate_daily(comments: DataFrame, group_col: str, **measures: str) -> DataFrame:
    return (
        comments.filter(f"{group_col} IS NOT NULL AND published_at IS NOT NULL")
        .groupBy(group_col, *exprs(comment_date=utc_date("published_at")))
        .agg(*exprs(comment_count="count(*)", **measures))
    )


def volume_spikes(comments: DataFrame) -> DataFrame:
    """Flag daily volume spikes per category against the prior week, zero-filling missing days."""
    window_spec = "PARTITION BY category ORDER BY comment_date"
    baseline_window = f"OVER ({window_spec} ROWS BETWEEN {SPIKE_BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"
    has_baseline = f"count(*) {baseline_window} = {SPIKE_BASELINE_DAYS}"
    excess = f"comment_count - (baseline_mean + {SPIKE_DEVIATIONS} * baseline_sd)"
    return (
        _aggregate_daily(comments, "category")
        .selectExpr(
            "*",
            f"coalesce(lead(comment_date) OVER ({window_spec}) - 1, comment_date) AS gap_end",
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(gap_end, comment_date))) AS days_on"
        )
        .selectExpr(
            "category",
            "comment_date + days_on AS comment_date",
            "IF(days_on = 0, comment_count, 0) AS comment_count",
        )
        .selectExpr(
            "*",
            f"IF({has_baseline}, avg(comment_count) {baseline_window}, NULL) AS baseline_mean",
            f"IF({has_baseline}, stddev_samp(comment_count) {baseline_window}, NULL) AS baseline_sd",
        )
        .selectExpr(
            "*",
            f"coalesce({excess} > 1e-9, false) AS is_spike",
            "comment_count = 0 AS is_quiet",
        )
    )


def spike_causes(
    comments: DataFrame, add_phrases: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the top video and phrase for each volume spike. Only spike days are analysed."""
    day_keys = ["category", "comment_date"]
    spikes = volume_spikes(comments).filter("is_spike").select(*day_keys)
    dated_comments = comments.selectExpr(
        "*", f"{utc_date('published_at')} AS comment_date"
    )
    spike_comments = join_lookup(
        dated_comments, spikes, day_keys, "comment_id", "left_semi"
    )
    top_videos = (
        spike_comments.groupBy(*day_keys, "video_id")
        .agg(*exprs(n="count(*)"))
        .groupBy(*day_keys)
        .agg(*exprs(comment_count="sum(n)", video="min(struct(-n, video_id, n))"))
    )
    top_phrases = (
        phrase_counts(add_phrases(spike_comments), *day_keys)
        .groupBy(*day_keys)
        .agg(*exprs(said="min(struct(-comment_count, phrase, comment_count AS n))"))
    )
    return top_videos.join(top_phrases, day_keys, "left").selectExpr(
        *day_keys,
        "comment_count",
        "video.video_id AS top_video",
        "video.n AS video_comments",
        "said.phrase AS top_phrase",
        "coalesce(said.n, 0) AS phrase_comments",
    )


def hype_cycles(comments: DataFrame) -> DataFrame:
    """Return each video's peak day and the days until daily volume falls below 10% of the peak."""
    window_spec = "PARTITION BY video_id"
    peak = f"min(struct(-comment_count, comment_date AS day, comment_count AS n)) OVER ({window_spec})"
    next_day = f"lead(comment_date) OVER ({window_spec} ORDER BY comment_date)"
    fade_days = f"""CASE
        WHEN comment_count * {FADE_FACTOR} < peak.n THEN since_peak
        WHEN next_day IS DISTINCT FROM comment_date + 1 THEN since_peak + 1 END"""
    peak_period_count = (
        f"sum(comment_count) FILTER (WHERE since_peak BETWEEN 0 AND {PEAK_DAYS - 1})"
    )
    return (
        _aggregate_daily(comments, "video_id")
        .select("*", *exprs(peak=peak, next_day=next_day))
        .selectExpr("*", "datediff(comment_date, peak.day) AS since_peak")
        .groupBy("video_id")
        .agg(
            *exprs(
                comment_count="sum(comment_count)",
                peak_date="min(peak.day)",
                peak_count="min(peak.n)",
                fade_days=f"min({fade_days}) FILTER (WHERE since_peak >= 0)",
                peak_share_pct=percent(peak_period_count, "sum(comment_count)"),
            )
        )
    )


def with_week_since_upload(comments: DataFrame, headers: DataFrame) -> DataFrame:
    """Keep comments posted at or after a known upload time and add ``week_no`` (full weeks since)."""
    uploads = headers.filter("uploaded_at IS NOT NULL").select(
        "video_id", "uploaded_at"
    )
    week_no = (
        f"int({micros_between('uploaded_at', 'published_at')} DIV {MICROS_PER_WEEK})"
    )
    return (
        join_lookup(comments, uploads, ["video_id"], "comment_id")
        .filter("published_at >= uploaded_at")
        .selectExpr("* EXCEPT (uploaded_at)", f"{week_no} AS week_no")
    )


def sentiment_by_week(scored: DataFrame) -> DataFrame:
    """Aggregate volume and sentiment by category and ``week_no``."""
    return (
        scored.filter("category IS NOT NULL")
        .groupBy("category", "week_no")
        .agg(
            *exprs(
                comment_count="count(*)",
                video_count="count(DISTINCT video_id)",
                avg_score=MEAN_SCORE,
                negative_pct=percent(label_counts()["negative"], "count(*)"),
            )
        )
    )


def sentiment_anomalies(scored: DataFrame) -> DataFrame:
    """Flag days when a category's negative share deviates from its trailing four-week baseline."""
    baseline_window = f"""OVER (PARTITION BY category ORDER BY comment_date
                        RANGE BETWEEN {ANOMALY_BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"""
    baseline_share = f"""IF(sum(comment_count) {baseline_window} >= {ANOMALY_MIN_BASELINE},
                   sum(negative_count) {baseline_window} / sum(comment_count) {baseline_window}, NULL)"""
    excess = "negative_count - comment_count * baseline_share"
    stddev = "sqrt(comment_count * baseline_share * (1 - baseline_share))"
    is_alert = f"comment_count >= {ANOMALY_MIN_COMMENTS} AND abs(z_value) > {ANOMALY_Z}"
    return (
        _aggregate_daily(scored, "category", negative_count=label_counts()["negative"])
        .selectExpr("*", f"{baseline_share} AS baseline_share")
        .selectExpr("*", f"round(try_divide({excess}, {stddev}), 9) AS z_value")
        .selectExpr("*", f"coalesce({is_alert}, false) AS is_alert")
    )
