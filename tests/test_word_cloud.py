import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.support import assert_same_rows, rows
from threadtone.plans.dashboard import word_cloud_terms
from threadtone.project import Project
from threadtone.reports import word_cloud
from threadtone.reports.phrases import explode_report_phrases


def log_likelihood_ratio(
    count_ab: int, count_a: int, count_b: int, total: int
) -> float:
    cells = [
        (count_ab, count_a, count_b),
        (count_a - count_ab, count_a, total - count_b),
        (count_b - count_ab, total - count_a, count_b),
        (total - count_a - count_b + count_ab, total - count_a, total - count_b),
    ]
    return 2 * sum(
        n * math.log(n * total / (row * column)) for n, row, column in cells if n > 0
    )


def terms_by_brute_force(phrases: list[list[str]]) -> list[tuple[str, int]]:
    words = {word for phrase in phrases for word in phrase if not word.isdecimal()}

    def singularise(word: str) -> str:
        is_plural = (
            word.endswith("s") and not word.endswith("ss") and word[:-1] in words
        )
        return word[:-1] if is_plural else word

    unigrams = Counter(
        singularise(word) for phrase in phrases for word in phrase if word in words
    )
    bigrams = Counter(
        (singularise(a), singularise(b))
        for phrase in phrases
        for a, b in pairwise(phrase)
        if {a, b} <= words
    )
    counts, total = unigrams.copy(), unigrams.total()
    for (a, b), n in bigrams.items():
        above_chance = n * total > unigrams[a] * unigrams[b]
        if (
            above_chance
            and log_likelihood_ratio(n, unigrams[a], unigrams[b], total) > 30
        ):
            counts[f"{a} {b}"] = n
            counts.subtract([a, b] * n)
    return sorted((+counts).items(), key=lambda item: (-item[1], item[0]))[:50]


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_terms_match_brute_force(spark, samples, awkward_dir, source):
    data_dir = samples / "sf0.01" if source == "sample" else awkward_dir
    phrases_by_label = defaultdict(list)
    phrases_df = explode_report_phrases(Project(spark, data_dir).analysed())
    for label, phrase in rows(phrases_df, "sentiment_label", "phrase"):
        phrases_by_label[label].append(phrase.split())
    expected = []
    for label, phrases in phrases_by_label.items():
        terms = terms_by_brute_force(phrases)
        expected += [
            (label, k, t, n, n / terms[0][1]) for k, (t, n) in enumerate(terms, start=1)
        ]
    assert_same_rows(rows(word_cloud_terms(spark, data_dir)), expected)


def test_merges_plurals_keeps_collocations_and_drops_numbers(spark):
    phrase_lists = [["servo motor"]] * 20 + [["servo motors"]] * 10
    phrase_lists += [["old motor", "glass 10 legs"], None] + [
        [f"one{n} two{n}"] for n in range(50)
    ]
    analysed_df = spark.createDataFrame(
        [("neutral", phrases) for phrases in phrase_lists],
        "sentiment_label string, phrases array<string>",
    )
    assert rows(
        word_cloud.terms(analysed_df, k=5), "term_rank", "term", "occurrences"
    ) == [
        (1, "servo motor", 30),
        (2, "glass", 1),
        (3, "legs", 1),
        (4, "motor", 1),
        (5, "old", 1),
    ]
