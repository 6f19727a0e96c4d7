"""Incremental streaming aggregations. Each comment is counted once, using its first valid message.

Each micro-batch is pre-aggregated into deltas, and only the affected rows are written. A comment's
contribution is retracted if a message with a lower offset arrives late. A row whose
``comment_count`` drops to 0 is a tombstone and should be treated as deleted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from threadtone.functions.scores import LABELS, SCALED_SCORE, SCORE_SCALE
from threadtone.functions.sql import exprs, percent
from threadtone.functions.times import MICROS_PER_HOUR, micros_between, utc_date
from threadtone.operators.analysis import with_phrases, with_sentiment
from threadtone.operators.joins import semi_join
from threadtone.operators.vocabulary import Vocabulary
from threadtone.reports import dashboard, phrases
from threadtone.reports.filters import filter_choices_expr
from threadtone.runtime import checkpoint
from threadtone.sources import topic
from threadtone.sources.tables import TableLayout, Table
from threadtone.streaming.batches import (
    build_first_message_layout,
    for_each_batch,
    for_each_first_message,
)

ALERT_WINDOW, ALERT_SLIDE = "24 hours", "6 hours"
ALERT_MIN_COMMENTS = 5
BURST_GAP_HOURS = 24

SENTIMENT_DEDUP_LAYOUT = build_first_message_layout(
    "video_id string, published_at timestamp, sentiment_label string"
)
PHRASE_DEDUP_LAYOUT = build_first_message_layout("phrases array<string>")
BURST_DEDUP_LAYOUT = build_first_message_layout(
    "video_id string, published_at timestamp"
)

TIMELINE_LAYOUT = TableLayout(
    "comment_date date, sentiment_label string, comment_count bigint",
    key=("comment_date", "sentiment_label"),
)
ALERTS_LAYOUT = TableLayout(
    """video_id string, window_start timestamp, comment_count bigint, negative_count bigint,
       is_alert boolean""",
    key=("video_id", "window_start"),
)
BURSTS_LAYOUT = TableLayout(
    "video_id string, burst_start timestamp, burst_end timestamp, comment_count bigint",
    key=("video_id",),
)
PHRASE_COUNTS_LAYOUT = TableLayout(
    "phrase string, comment_count bigint", key=("phrase",), bucketed=True
)
PHRASE_RANKING_LAYOUT = TableLayout(
    "phrase_rank int, phrase string, comment_count bigint"
)
CONTRIBUTIONS_LAYOUT = TableLayout(
    """comment_id string,
       earliest struct<msg_offset: bigint, category: string, label: string, points: bigint>,
       latest struct<msg_offset: bigint, likes: bigint>""",
    key=("comment_id",),
    bucketed=True,
)
KPI_LAYOUT = TableLayout(
    """category_filter string, comment_count bigint, total_likes bigint,
       positive_pct double, neutral_pct double, negative_pct double, avg_score double,
       positive bigint, neutral bigint, negative bigint, points bigint"""
)


def timeline(
    messages: DataFrame, lexicon: Vocabulary, dedup_table: Table, counts_table: Table
) -> DataStreamWriter:
    """Maintain comment counts by publication date and sentiment label, including past dates."""

    def apply_changes(changes: DataFrame, tag: str) -> None:
        delta_cols = exprs(
            comment_date=utc_date("published_at"), comment_count="weight"
        )
        counts_table.merge(
            _compute_updated_totals(
                counts_table, dashboard.timeline(changes.select("*", *delta_cols))
            ),
            tag,
        )

    enrich = partial(with_sentiment, lexicon=lexicon)
    return for_each_first_message(messages, dedup_table, apply_changes, enrich)


def monitor_sentiment_alerts(
    messages: DataFrame, lexicon: Vocabulary, dedup_table: Table, alerts_table: Table
) -> DataStreamWriter:
    """Maintain sliding-window comment counts and negative sentiment alerts per video.

    A window is flagged if it has at least ``ALERT_MIN_COMMENTS`` comments, half or more negative.
    """
    is_alert = (
        f"comment_count >= {ALERT_MIN_COMMENTS} AND 2 * negative_count >= comment_count"
    )
    negative_count = "sum(IF(sentiment_label = 'negative', weight, 0))"

    def apply_changes(changes: DataFrame, tag: str) -> None:
        deltas = (
            changes.withColumn("day", window("published_at", ALERT_WINDOW, ALERT_SLIDE))
            .groupBy("video_id", *exprs(window_start="day.start"))
            .agg(*exprs(comment_count="sum(weight)", negative_count=negative_count))
        )
        alerts_table.merge(
            _compute_updated_totals(alerts_table, deltas).select(
                "*", *exprs(is_alert=is_alert)
            ),
            tag,
        )

    enrich = partial(with_sentiment, lexicon=lexicon)
    return for_each_first_message(messages, dedup_table, apply_changes, enrich)


def top_phrases(
    messages: DataFrame,
    stop_words: Vocabulary,
    dedup_table: Table,
    counts_table: Table,
    ranking_table: Table,
) -> DataStreamWriter:
    """Maintain exact phrase counts and republish their ranking.

    Unless a count decreases, only the previous top phrases and those in the batch need ranking.
    """

    def apply_changes(changes: DataFrame, tag: str) -> None:
        exploded_df = phrases.explode_report_phrases(
            changes.select("weight", "phrases")
        )
        deltas = checkpoint(
            exploded_df.groupBy("phrase").agg(*exprs(comment_count="sum(weight)"))
        )
        counts_table.merge(_compute_updated_totals(counts_table, deltas), tag)
        if deltas.filter("comment_count < 0").isEmpty():
            combined_df = counts_table.written(tag).unionByName(
                ranking_table.read().drop("phrase_rank")
            )
            candidates = combined_df.groupBy("phrase").agg(
                *exprs(comment_count="max(comment_count)")
            )
        else:
            candidates = counts_table.read()
        ranking_table.replace(
            phrases.most_frequent(candidates.filter("comment_count > 0")), tag
        )

    enrich = partial(with_phrases, stop_words=stop_words)
    return for_each_first_message(messages, dedup_table, apply_changes, enrich)


def monitor_activity_bursts(
    messages: DataFrame,
    dedup_table: Table,
    bursts_table: Table,
    gap_hours: int = BURST_GAP_HOURS,
) -> DataStreamWriter:
    """Sessionize each video's comments into bursts, splitting on gaps longer than ``gap_hours``.

    Comments in the same time bucket of that length always belong to the same burst. They are
    pre-aggregated into one interval per bucket, so the window that merges intervals scales with the
    time range rather than the comment count. A retraction can split a burst, so the affected
    video's bursts are recomputed from scratch.
    """
    gap_micros = gap_hours * MICROS_PER_HOUR
    window_spec = "PARTITION BY video_id ORDER BY burst_start, burst_end"
    previous_end = f"max(burst_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def merge_intervals(intervals: DataFrame, group_expr: str) -> DataFrame:
        agg_exprs = exprs(
            burst_start="min(burst_start)",
            burst_end="max(burst_end)",
            comment_count="sum(comment_count)",
        )
        numbered_df = intervals.selectExpr("*", f"{group_expr} AS number")
        return numbered_df.groupBy("video_id", "number").agg(*agg_exprs).drop("number")

    def apply_changes(changes: DataFrame, tag: str) -> None:
        event_counts = changes.selectExpr(
            "video_id", "published_at", "bigint(weight) AS comment_count"
        )
        event_counts = checkpoint(
            _sum_by_key(event_counts, ["video_id", "published_at"])
        )
        existing_bursts = bursts_table.lookup(
            event_counts.select("video_id").distinct()
        )
        videos_to_rebuild = checkpoint(
            event_counts.filter("comment_count < 0").select("video_id").distinct()
        )
        if not videos_to_rebuild.isEmpty():
            existing_bursts = existing_bursts.join(
                videos_to_rebuild, "video_id", "left_anti"
            )
            history_df = semi_join(
                dedup_table.read(dedup_table.before(tag)),
                videos_to_rebuild,
                ["video_id"],
            )
            event_counts = event_counts.union(
                history_df.selectExpr("video_id", "published_at", "1L")
            )
            event_counts = _sum_by_key(event_counts, ["video_id", "published_at"])

        interval_cols = exprs(burst_start="published_at", burst_end="published_at")
        event_intervals = event_counts.filter("comment_count > 0").select(
            "video_id", *interval_cols, "comment_count"
        )
        bucket_intervals = merge_intervals(
            event_intervals, f"floor(unix_micros(burst_start) / {gap_micros})"
        )
        flagged_df = bucket_intervals.unionByName(
            existing_bursts.filter("comment_count > 0")
        ).selectExpr(
            "*",
            f"{micros_between(previous_end, 'burst_start')} > {gap_micros} AS after_silence",
        )
        updated_bursts = merge_intervals(
            flagged_df, f"count_if(after_silence) OVER ({window_spec})"
        )
        tombstones = videos_to_rebuild.selectExpr("video_id", "0L AS comment_count")
        bursts_table.merge(
            updated_bursts.unionByName(tombstones, allowMissingColumns=True), tag
        )

    return for_each_first_message(messages, dedup_table, apply_changes)


def key_figures(
    messages: DataFrame,
    lexicon: Vocabulary,
    contributions_table: Table,
    kpi_table: Table,
) -> DataStreamWriter:
    """Republish the dashboard KPIs per category after every micro-batch.

    Later messages can update a comment's like count, so ``contributions_table`` stores each
    comment's contribution to the KPIs. Each batch retracts the previous contributions of its
    comments and adds the new ones.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        incoming_df = checkpoint(
            _merge_contributions(
                _to_contributions(with_sentiment(topic.decode(batch_df), lexicon))
            )
        )
        existing_df = checkpoint(
            contributions_table.lookup(incoming_df, contributions_table.before(tag))
        )
        contributions_table.merge(
            _merge_contributions(existing_df.unionByName(incoming_df)), tag
        )
        deltas = _compute_category_deltas(
            contributions_table.written(tag), 1
        ).unionByName(_compute_category_deltas(existing_df, -1))
        kpi_table.replace(
            _compute_kpis(deltas.unionByName(kpi_table.read().select(deltas.columns))),
            tag,
        )

    return for_each_batch(messages, process_batch)


def _to_contributions(scored_df: DataFrame) -> DataFrame:
    """Map each message to a contribution row, using it as both ``earliest`` and ``latest``."""
    return scored_df.selectExpr(
        "comment_id",
        f"struct(msg_offset, category, sentiment_label AS label, {SCALED_SCORE} AS points) AS earliest",
        "struct(msg_offset, bigint(like_count) AS likes) AS latest",
    )


def _merge_contributions(contributions: DataFrame) -> DataFrame:
    """Aggregate to one contribution per comment, using its lowest and highest offsets."""
    agg_exprs = exprs(earliest="min(earliest)", latest="max(latest)")
    return contributions.groupBy("comment_id").agg(*agg_exprs)


def _compute_category_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    """Return signed metric deltas for each comment's category and for the 'All' rollup."""
    return contributions.selectExpr(
        f"{filter_choices_expr('earliest.category')} AS category_filter",
        f"{sign}L AS comment_count",
        f"{sign} * latest.likes AS total_likes",
        *(
            f"IF(earliest.label = '{label}', {sign}L, 0L) AS {label}"
            for label in LABELS
        ),
        f"{sign} * earliest.points AS points",
    )


def _compute_kpis(partial_sums: DataFrame) -> DataFrame:
    """Compute percentages and averages per category, keeping running totals for the next batch."""
    pct_exprs = {f"{label}_pct": percent(label, "comment_count") for label in LABELS}
    return (
        _sum_by_key(partial_sums, ["category_filter"])
        .filter("comment_count > 0")
        .select(
            "*",
            *exprs(**pct_exprs, avg_score=f"points / comment_count / {SCORE_SCALE}"),
        )
    )


def _union_with_stored(table: Table, df: DataFrame) -> DataFrame:
    """Union ``df`` with the table's existing rows for the same keys."""
    if not table.exists():
        return df
    df = checkpoint(df)
    return table.lookup(df).select(df.columns).unionByName(df)


def _compute_updated_totals(table: Table, deltas: DataFrame) -> DataFrame:
    """Return the stored totals plus ``deltas``, for the affected keys only."""
    return _sum_by_key(_union_with_stored(table, deltas), table.key)


def _sum_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    sum_exprs = {name: f"sum({name})" for name in df.columns if name not in key_cols}
    return df.groupBy(*key_cols).agg(*exprs(**sum_exprs))
