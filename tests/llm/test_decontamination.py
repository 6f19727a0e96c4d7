import math
import random
import re
from fractions import Fraction
from operator import itemgetter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    assert_clashing_columns_preserved,
    create_corpus_df,
    frame,
    collect_records,
    with_clashing_columns,
)
from threadtone.llm.decontamination import OverlapConfig, with_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def runs(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def brute_force_contamination(text, items, overlap):
    """Compare every window of the text with every window of each benchmark item.

    Return the word count, matched word count, matched item ids and contamination flag.
    """
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        for item_window in runs(item, min(overlap.window, len(item))) if item else []:
            shingle_size = min(overlap.shingle_words, len(item_window))
            window_size = min(len(item_window), len(words))
            item_shingles = set(runs(item_window, shingle_size))
            min_matches = math.ceil(
                len(item_shingles) * Fraction(str(overlap.containment))
            )
            for start, window in enumerate(runs(words, window_size)):
                if window == item_window or (
                    not overlap.verbatim
                    and len(item_shingles & set(runs(window, shingle_size)))
                    >= min_matches
                ):
                    matched_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


def assert_matches_brute_force(spark, texts, items, overlap=OverlapConfig()):
    actual = collect_records(
        with_contamination(
            create_corpus_df(spark, texts),
            frame(spark, items, BENCHMARK_SCHEMA),
            overlap,
        )
    )
    summary = [*map(itemgetter("n_words", "n_hit", "item_ids", "contaminated"), actual)]
    assert summary == [
        brute_force_contamination(text, items, overlap) for text in texts
    ]
    assert {row["contaminated"] for row in actual} == {True, False}


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(window=6), OverlapConfig(window=9, containment=0.7, verbatim=False)],
)
def test_small_vocabulary_texts_match_brute_force(spark, overlap):
    rng = random.Random(3)

    def random_text(n_words):
        return " ".join(rng.choices("abcD", k=n_words))

    items = [(item_id, random_text(rng.randrange(4, 16))) for item_id in range(5, 17)]
    texts = [random_text(rng.randrange(60)) for _ in range(60)]
    assert_matches_brute_force(
        spark, [*texts, items[0][1][:-2], *EDGE_CASE_TEXTS], items, overlap
    )


def test_edge_case_items_with_skew_and_long_texts_match_brute_force(spark, as_if_large):
    generator = RandomTextGenerator(4)
    question = generator.text(25)
    null_id_text = generator.text(12)
    items = [(2, question), (10, f"{question} more"), (2, question), (3, "Zebra")]
    items += [(4, "ÉTÉ chaud"), (5, None), (6, "?!"), (None, null_id_text)]
    nine_words = " ".join(question.split()[3:12])
    texts = [
        f"{generator.text(n % 9)} {question.upper().replace(' ', ', ')}"
        for n in range(30)
    ]
    texts += [
        f"x {nine_words} x",
        "a ZEBRA_b",
        "été chaud",
        "ÉtÉ\nchaud",
        null_id_text,
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{generator.text(20_000)} {question}"]
    assert_matches_brute_force(spark, texts, items)


def test_handles_duplicates_null_ids_and_clashing_columns(spark):
    input_rows = [
        (1, "x one two"),
        (1, "x one two"),
        (2, "one two"),
        (2, "two one"),
        (None, "one two"),
    ]
    docs = with_clashing_columns(frame(spark, input_rows), "n_hit", "item_id")
    benchmark = with_clashing_columns(
        frame(spark, [(7, "one two")], BENCHMARK_SCHEMA), "doc_id"
    )
    actual = collect_records(with_contamination(docs, benchmark))
    assert {(row["doc_id"], row["text"], row["n_hit"]) for row in actual} == {
        (1, "x one two", 2),
        (2, "one two", 2),
        (2, "two one", 0),
        (None, "one two", 2),
    }
    assert len(actual) == len(input_rows)
    assert actual[0]["hit_windows"] == [{"start": 1, "end": 3}]
    assert_clashing_columns_preserved(actual)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result_df = with_contamination(
        create_corpus_df(spark, ["a b"]), frame(spark, [], BENCHMARK_SCHEMA)
    )
    assert [
        (row["n_words"], row["contaminated"]) for row in collect_records(result_df)
    ] == [(2, False)]
    assert (
        with_contamination(
            create_corpus_df(spark, []), frame(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_verbatim_mode_rejects_partial_containment():
    with pytest.raises(ValueError, match="verbatim"):
        OverlapConfig(containment=0.5)
