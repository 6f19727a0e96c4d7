"""Tables for the dashboard panels.

Most functions accept either scored comments or their pre-aggregated ``comment_cells``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from threadtone.functions.scores import LABELS, SCALED_SCORE, SCORE_SCALE
from threadtone.functions.sql import exprs, percent
from threadtone.functions.text import short_title
from threadtone.functions.times import utc_date, utc_midnight
from threadtone.operators.joins import join_lookup, semi_join
from threadtone.operators.ranking import top_k
from threadtone.operators.totals import with_global_aggregate
from threadtone.reports import phrases
from threadtone.reports.filters import (
    ALL,
    FILTER_COLUMNS,
    apply_filters,
    filter_choices_expr,
    explode_filter_choices,
)
from threadtone.runtime import checkpoint, run_concurrently
from threadtone.sources import documents

TRACKING_START = date(2025, 7, 1)
TOP_VIDEOS = 12

_COUNT_AGG = {"comment_count": "coalesce(sum(comment_count), 0)"}
_MEAN_AGG = {
    "avg_score": f"try_divide(sum(points), sum(comment_count)) / {SCORE_SCALE}"
}


class DashboardAggregates(NamedTuple):
    """The ``comment_cells`` and ``phrase_cells`` needed to build any panel under any filter."""

    cells: DataFrame
    phrases: DataFrame


def comment_cells(scored: DataFrame) -> DataFrame:
    """Count comments and sum their scaled scores per video, category, label and day."""
    date_columns = exprs(comment_date=utc_date("published_at"))
    return scored.groupBy("video_id", "category", "sentiment_label", *date_columns).agg(
        *exprs(comment_count="count(*)", points=f"sum({SCALED_SCORE})")
    )


def phrase_cells(analysed: DataFrame) -> DataFrame:
    """Count comments per category, label and reportable phrase."""
    return phrases.phrase_counts(analysed, "category", "sentiment_label")


def build_aggregates(scored: DataFrame, analysed: DataFrame) -> DashboardAggregates:
    """Aggregate all ``scored`` comments and the phrases of the ``analysed`` subset."""
    return DashboardAggregates(
        *run_concurrently(
            scored.sparkSession,
            lambda: checkpoint(comment_cells(scored)),
            lambda: checkpoint(phrase_cells(analysed)),
        )
    )


def _ensure_counts(df: DataFrame) -> DataFrame:
    """Add a count of 1 and the scaled score to each row, unless ``df`` is already aggregated."""
    if "comment_count" in df.columns:
        return df
    return df.select("*", *exprs(comment_count="1L", points=SCALED_SCORE))


def kpis(scored: DataFrame) -> DataFrame:
    """Return one row with the comment count, each label's share and the mean score."""
    share_aggs = {
        f"{label}_pct": percent(
            f"sum(IF(sentiment_label = '{label}', comment_count, 0))",
            "sum(comment_count)",
        )
        for label in LABELS
    }
    return _ensure_counts(scored).agg(*exprs(**_COUNT_AGG, **share_aggs, **_MEAN_AGG))


def kpi_by_filter(scored: DataFrame) -> DataFrame:
    """Compute ``kpis`` for every filter combination, including those that match no comments."""
    aggregated = scored.groupBy("category", "sentiment_label").agg(
        *exprs(comments="count(*)", points=f"sum({SCALED_SCORE})")
    )
    # A zero-count row keeps the ('All', 'All') combination in the result when the input is empty.
    aggregated = aggregated.union(
        scored.sparkSession.sql("VALUES (NULL, NULL, 0L, 0L)")
    )

    def sum_matching(column: str, condition: str = "true") -> str:
        predicate = f"label_filter IN ('{ALL}', sentiment_label) AND {condition}"
        return f"sum(IF({predicate}, {column}, 0))"

    count_expr = sum_matching("comments")
    share_aggs = {
        f"{label}_pct": percent(
            sum_matching("comments", f"sentiment_label = '{label}'"), count_expr
        )
        for label in LABELS
    }
    mean_expr = f"try_divide({sum_matching('points')}, {count_expr}) / {SCORE_SCALE}"
    return (
        with_global_aggregate(aggregated, "labels", "collect_set(sentiment_label)")
        .selectExpr("*", f"{filter_choices_expr('category')} AS category_filter")
        .selectExpr("*", f"explode(array_append(labels, '{ALL}')) AS label_filter")
        .groupBy("category_filter", "label_filter")
        .agg(*exprs(comment_count=count_expr, **share_aggs, avg_score=mean_expr))
    )


def sentiment_by_category(scored: DataFrame) -> DataFrame:
    """Count comments per category and label, excluding those with a null category."""
    categorised = _ensure_counts(scored).filter("category IS NOT NULL")
    return categorised.groupBy("category", "sentiment_label").agg(*exprs(**_COUNT_AGG))


def label_distribution(scored: DataFrame) -> DataFrame:
    """Count comments per label."""
    return _ensure_counts(scored).groupBy("sentiment_label").agg(*exprs(**_COUNT_AGG))


def category_distribution(by_category: DataFrame) -> DataFrame:
    """Roll up the result of ``sentiment_by_category`` to comment counts per category."""
    return by_category.groupBy("category").agg(
        *exprs(comment_count="sum(comment_count)")
    )


def timeline(
    scored: DataFrame, start_date: date = TRACKING_START, by: tuple = ()
) -> DataFrame:
    """Count comments per UTC day and label from ``start_date`` onwards, overall or per group."""
    if "comment_date" in scored.columns:
        counts = scored.filter(col("comment_date") >= start_date)
    else:
        in_range = scored.filter(f"published_at >= {utc_midnight(start_date)}")
        counts = _ensure_counts(in_range).select(
            "*", *exprs(comment_date=utc_date("published_at"))
        )
    return counts.groupBy(*by, "comment_date", "sentiment_label").agg(
        *exprs(**_COUNT_AGG)
    )


def video_metrics(scored: DataFrame, by: tuple = ()) -> DataFrame:
    """Return each video's category, comment count and mean score, overall or per group."""
    grouped = _ensure_counts(scored).groupBy(*by, "video_id")
    return grouped.agg(*exprs(category="min(category)", **_COUNT_AGG, **_MEAN_AGG))


def video_volume(scored: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``video_metrics`` with the title from each video's saved file."""
    return _with_titles(video_metrics(scored), files).select(
        "video_id", "title", "category", "comment_count", "avg_score"
    )


def top_videos(
    scored: DataFrame, files: DataFrame, k: int = TOP_VIDEOS, by: tuple = ()
) -> DataFrame:
    """Return the ``k`` most commented videos with the total video count.

    Only the top videos' files are parsed.
    """
    if by:
        videos = checkpoint(video_metrics(scored, by))
        totals = videos.groupBy(*by).agg(*exprs(total_videos="count(*)"))
        videos = join_lookup(videos, totals, list(by), "video_id")
    else:
        videos = with_global_aggregate(
            video_metrics(scored), "total_videos", "count(*)"
        )
    order_by = [desc("comment_count"), "video_id"]
    top_ranked = checkpoint(top_k(videos, k, list(by), order_by, "video_rank"))
    file_names = top_ranked.select(*exprs(file_name=documents.FILE_NAME_EXPR))
    return _with_titles(
        top_ranked, semi_join(files, file_names, ["file_name"])
    ).selectExpr(
        *by,
        "video_rank",
        "video_id",
        "title",
        f"{short_title('title')} AS short_title",
        "category",
        "comment_count",
        "avg_score",
        "total_videos",
        f"total_videos > {k} AS has_more",
    )


def _with_titles(videos: DataFrame, files: DataFrame) -> DataFrame:
    titles = documents.extract_titles(files).select("video_id", "title")
    return videos.join(titles, "video_id", "left").withColumn(
        "title", expr("coalesce(title, video_id)")
    )


def panels(
    aggregates: DashboardAggregates,
    files: DataFrame,
    category: str = ALL,
    label: str = ALL,
) -> dict[str, DataFrame]:
    """Build all panel tables for the given filters. The two category panels are unfiltered."""
    comment_counts, phrase_counts = (
        apply_filters(df, category, label) for df in aggregates
    )
    by_category = sentiment_by_category(aggregates.cells)
    return {
        "kpi": kpis(comment_counts),
        "by_category": by_category,
        "words": phrases.word_weights(phrase_counts),
        "timeline": timeline(comment_counts),
        "phrases": phrases.most_frequent(
            phrase_counts.groupBy("phrase").agg(*exprs(**_COUNT_AGG))
        ),
        "videos": top_videos(comment_counts, files),
        "labels": label_distribution(comment_counts),
        "categories": category_distribution(by_category),
    }


def charts_by_filter(
    aggregates: DashboardAggregates, files: DataFrame
) -> dict[str, DataFrame]:
    """Build the timeline, word and video panels for every filter combination."""
    comment_counts = explode_filter_choices(aggregates.cells)
    return {
        "timeline": timeline(comment_counts, by=FILTER_COLUMNS),
        "words": phrases.word_weights(
            explode_filter_choices(aggregates.phrases), by=FILTER_COLUMNS
        ),
        "videos": top_videos(comment_counts, files, by=FILTER_COLUMNS),
    }


# Source expressions for each panel's item, series and amount columns in long format.
_PANEL_COLUMNS = {
    "kpi": ("figure", "''", "value"),
    "by_category": ("category", "sentiment_label", "comment_count"),
    "words": ("word", "sentiment_label", "weight"),
    "timeline": ("string(comment_date)", "sentiment_label", "comment_count"),
    "phrases": ("phrase", "''", "comment_count"),
    "videos": ("video_id", "''", "comment_count"),
    "labels": ("sentiment_label", "''", "comment_count"),
    "categories": ("category", "''", "comment_count"),
}


def panels_to_long_format(tables: dict[str, DataFrame]) -> DataFrame:
    """Union all ``panels`` into one long-format table of panel, item, series and amount."""
    metrics = [*_COUNT_AGG, *(f"{label}_pct" for label in LABELS), *_MEAN_AGG]
    tables = tables | {"kpi": tables["kpi"].unpivot([], metrics, "figure", "value")}
    return reduce(
        DataFrame.union, [_entries(tables, panel) for panel in _PANEL_COLUMNS]
    )


def charts_to_long_format(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the ``charts_by_filter`` tables in long format, filling missing columns with null."""
    video_columns = ["title", "short_title", "category", "avg_score", "total_videos"]
    extra_columns = {
        "timeline": [],
        "words": ["word_rank AS item_rank"],
        "videos": ["video_rank AS item_rank", *video_columns],
    }
    panel_dfs = [
        _entries(tables, panel, FILTER_COLUMNS, columns)
        for panel, columns in extra_columns.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panel_dfs
    )


def _entries(
    tables: dict,
    panel: str,
    leading_columns: Sequence = (),
    trailing_columns: Sequence = (),
) -> DataFrame:
    item, series, amount = _PANEL_COLUMNS[panel]
    return tables[panel].selectExpr(
        *leading_columns,
        f"'{panel}' AS panel",
        f"{item} AS item",
        f"{series} AS series",
        f"double({amount}) AS amount",
        *trailing_columns,
    )
