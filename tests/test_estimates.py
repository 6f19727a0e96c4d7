"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import collect_by_key, rows
from threadtone.functions.scores import LABELS, key_figures
from threadtone.functions.sql import exprs
from threadtone.operators.analysis import with_label
from threadtone.plans import estimates, phrases
from threadtone.project import Project
from threadtone.reports.estimates import frequent_phrases, preview_kpis


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir):
    return str(samples / "sf0.1") if request.param == "sample" else awkward_dir


def test_approx_audience_within_error_bounds(spark, data_dir):
    authors_by_group = defaultdict(list)
    comments = rows(
        Project(spark, data_dir).comments(), "category", "published_at", "author"
    )
    for category, published_at, author in comments:
        if category is not None and published_at is not None:
            month = published_at.date().replace(day=1)
            authors_by_group["category_month", category, month].append(author)
            authors_by_group["category", category, None].append(author)
            authors_by_group["month", None, month].append(author)
            authors_by_group["total", None, None].append(author)

    actual = {
        row[:3]: row[3:] for row in rows(estimates.approx_audience(spark, data_dir))
    }
    assert actual == {
        group: (
            len(authors),
            pytest.approx(len(set(authors) - {None}), rel=0.05, abs=2),
        )
        for group, authors in authors_by_group.items()
    }


def test_approx_score_quantiles_within_error_bounds(spark, data_dir):
    scores = defaultdict(list)
    for category, score in rows(
        Project(spark, data_dir).scored(), "category", "sentiment_score"
    ):
        scores[category].append(score)
    actual = rows(estimates.approx_score_quantiles(spark, data_dir))
    assert len(actual) == 7 * len(scores.keys() - {None})
    for category, percent, count, quantile in actual:
        exact = sorted(scores[category])
        assert count == len(exact) and quantile in exact
        assert 100 * bisect_right(exact, quantile) >= (percent - 1) * count
        assert 100 * bisect_left(exact, quantile) <= (percent + 1) * count


def assert_frequency_estimates(actual: list[tuple], exact: Counter) -> None:
    total = exact.total()
    frequent = {phrase for phrase, n in exact.items() if n >= 0.002 * total}
    assert actual and frequent <= {row[0] for row in actual}
    for phrase, estimate, reported_total in actual:
        assert reported_total == total
        assert exact[phrase] >= 0.001 * total
        assert abs(estimate - exact[phrase]) <= 0.001 * total


def test_approx_frequent_phrases_within_error_bounds(spark, data_dir):
    exact = Counter(
        phrase for (phrase,) in rows(phrases.report_phrases(spark, data_dir), "phrase")
    )
    assert_frequency_estimates(
        rows(estimates.approx_frequent_phrases(spark, data_dir)), exact
    )


def test_frequent_phrases_within_error_bounds_when_sketches_overflow(spark):
    phrase_id_expr = (
        "IF(id % 3 = 0, id % 480, IF(id % 3 = 1 AND id < 150000, id % 600, id))"
    )
    phrases_df = spark.range(0, 300_000, 1, 4).selectExpr(
        f"array('phrase ' || {phrase_id_expr}) AS phrases"
    )
    exact = Counter(phrase_list[0] for (phrase_list,) in rows(phrases_df))
    assert_frequency_estimates(rows(frequent_phrases(phrases_df)), exact)


def assert_preview_close_to_exact(preview, scored) -> None:
    by_category = scored.filter("category IS NOT NULL").groupBy("category")
    exact = collect_by_key(
        by_category.agg(*exprs(comment_count="count(*)", **key_figures())), "category"
    )
    actual = collect_by_key(preview, "category")
    assert actual.keys() == exact.keys()
    for category, row in actual.items():
        assert (
            1
            <= row["scored_count"]
            <= row["comment_count"]
            == exact[category]["comment_count"]
        )
        assert row["avg_score"] == pytest.approx(exact[category]["avg_score"], abs=0.02)
        for pct_column in (f"{label}_pct" for label in LABELS):
            assert row[pct_column] == pytest.approx(exact[category][pct_column], abs=2)


def test_kpi_preview_within_error_bounds(spark, data_dir):
    assert_preview_close_to_exact(
        estimates.approx_kpis(spark, data_dir), Project(spark, data_dir).scored()
    )


def test_kpi_preview_samples_large_categories_deterministically(spark):
    comments = spark.range(500_000).selectExpr(
        "string(id) AS comment_id",
        "IF(id < 3, 'tiny', 'huge') AS category",
        "IF(id < 260000, '1', '-1') AS text",
    )

    def score(df):
        return with_label(df.selectExpr("*", "double(text) AS sentiment_score"))

    preview = preview_kpis(comments, score)
    assert_preview_close_to_exact(preview, score(comments))
    assert rows(preview, "scored_count") == [(3,), (pytest.approx(49_500, rel=0.05),)]
    assert rows(preview) == rows(preview_kpis(comments.repartition(5), score))
