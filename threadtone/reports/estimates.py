"""Approximate metrics with known error bounds, for corpora where exact ones are too expensive."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from threadtone.functions.scores import key_figures
from threadtone.functions.sql import exprs
from threadtone.functions.times import utc_date
from threadtone.operators.joins import join_lookup
from threadtone.operators.totals import aggregate_cube
from threadtone.reports.phrases import explode_report_phrases
from threadtone.runtime import checkpoint

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Merge per-task sketches into this many groups first, so that no single task merges them all.
_SKETCH_GROUPS = 256


def approx_distinct_authors(comments: DataFrame) -> DataFrame:
    """Estimate distinct authors by category and month, merging HyperLogLog sketches for rollups."""
    author_hash = "IF(author IS NULL, NULL, xxhash64(author))"
    sketches = checkpoint(
        comments.filter("category IS NOT NULL AND published_at IS NOT NULL")
        .groupBy(
            "category",
            *exprs(month_start=f"trunc({utc_date('published_at')}, 'month')"),
        )
        .agg(
            *exprs(
                comments="count(*)",
                authors=f"hll_sketch_agg({author_hash}, {_HLL_PRECISION})",
            )
        )
    )
    return aggregate_cube(
        sketches,
        {"category": "category", "month_start": "month"},
        comment_count="coalesce(sum(comments), 0)",
        author_count="hll_sketch_estimate(hll_union_agg(authors))",
    )


def score_quantiles(
    scored: DataFrame, percentiles: tuple[int, ...] = PERCENTS
) -> DataFrame:
    """Estimate score quantiles per category, with a rank error of at most 0.1 percentage points."""
    levels = f"array({', '.join(map(str, percentiles))})"
    fractions = f"array({', '.join(f'{level / 100}D' for level in percentiles)})"
    quantiles = f"percentile_approx(sentiment_score, {fractions}, {_QUANTILE_ACCURACY})"
    return (
        scored.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(*exprs(comment_count="count(*)", quantiles=quantiles))
        .selectExpr(
            "*", f"inline(arrays_zip({levels}, quantiles)) AS (percent, score_quantile)"
        )
        .select("category", "percent", "comment_count", "score_quantile")
    )


def frequent_phrases(comments: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all phrases with at least ``min_share`` of occurrences, and none with under half that.

    Only fixed-size frequent-items sketches are shuffled. A sketch tracking m items overcounts by
    at most 3.5/m of the total, and m is chosen to keep this below a quarter of ``min_share``.
    """
    sketch_size = math.ceil(4 * 3.5 / min_share)
    max_results = math.ceil(2 / min_share)
    return (
        explode_report_phrases(comments.select("phrases"))
        .selectExpr(
            "phrase", f"spark_partition_id() % {_SKETCH_GROUPS} AS sketch_group"
        )
        .groupBy("sketch_group")
        .agg(
            *exprs(
                seen="count(*)",
                sketch=f"approx_top_k_accumulate(phrase, {sketch_size})",
            )
        )
        .groupBy(*exprs(corpus="'all'"))
        .agg(
            *exprs(
                total_phrases="sum(seen)",
                sketch=f"approx_top_k_combine(sketch, {sketch_size})",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results})) AS (phrase, estimated_count)",
            "total_phrases",
        )
        .filter(f"estimated_count >= {0.75 * min_share}D * total_phrases")
    )


def sample_size(tolerance: float, failure_probability: float) -> int:
    """Return the sample size needed to estimate the mean score to within ``tolerance``.

    Uses Hoeffding's inequality for scores in [-1, 1].
    """
    return math.ceil(2 * math.log(2 / failure_probability) / tolerance**2)


def preview_kpis(
    comments: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    tolerance: float = 0.02,
    failure_probability: float = 1e-4,
) -> DataFrame:
    """Estimate KPIs per category from a deterministic sample. Small categories are scored in full.

    The error in the mean score and each label's fraction exceeds ``tolerance`` with probability at
    most ``failure_probability``. These two parameters fix the sample size, so the scoring cost
    does not grow with the backlog.
    """
    categorised = comments.filter("category IS NOT NULL").select(
        "comment_id", "category", "text"
    )
    category_counts = categorised.groupBy("category").agg(
        *exprs(comment_count="count(*)")
    )
    hash_fraction = "shiftrightunsigned(xxhash64(comment_id), 11) / pow(2, 53)"
    sampled = join_lookup(
        categorised, category_counts, ["category"], "comment_id"
    ).filter(
        f"{hash_fraction} * comment_count <= {sample_size(tolerance, failure_probability)}"
    )
    return (
        score_fn(sampled)
        .groupBy("category", "comment_count")
        .agg(*exprs(scored_count="count(*)", **key_figures()))
    )
