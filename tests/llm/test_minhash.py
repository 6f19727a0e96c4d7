from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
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
from tests.support import rows
from threadtone.llm.linking import link_within_groups
from threadtone.llm.minhash import (
    MinHashConfig,
    WeightedShingles,
    drop_near_duplicates,
    prob_min_hash,
    probability_jaccard,
    with_duplicate_classes,
)


def bag(text, width=5):
    words = (text or "").lower().encode().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return Counter(tuple(words[i : i + width]) for i in starts)


def reference_similarity(left, right):
    """Compute probability Jaccard similarity from its definition, grouping equal weight pairs."""
    if left.keys().isdisjoint(right.keys()):
        return 0
    pair_counts = Counter((left[key], right[key]) for key in left | right)
    return sum(
        Fraction(
            count * x * y,
            sum(n * max(u * y, v * x) for (u, v), n in pair_counts.items()),
        )
        for (x, y), count in pair_counts.items()
        if x and y
    )


def brute_force_classes(texts):
    classes, bags = list(range(len(texts))), [bag(text) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        if (texts[a] or "") == (texts[b] or "") or reference_similarity(
            bags[a], bags[b]
        ) >= Fraction(4, 5):
            low, high = sorted((classes[a], classes[b]))
            classes = [low if label == high else label for label in classes]
    return classes


def test_probability_jaccard_matches_definition():
    left = Counter(a=5, b=1, c=2, d=1)
    right = Counter(a=1, b=4, c=2, e=3)
    weights = [
        np.array([counts[key] / counts.total() for key in "abc"])
        for counts in (left, right)
    ]
    assert probability_jaccard(*weights) == pytest.approx(
        float(reference_similarity(left, right))
    )


def test_sketches_estimate_weighted_similarity():
    generator = RandomTextGenerator(5)
    base = generator.text(300)
    texts = [
        base,
        generator.edited(base, 60),
        base + " ka" * 300,
        "ka " * 9 + "lo",
        "ka lo",
        "ka",
    ]
    sketches = prob_min_hash(WeightedShingles(pa.array(texts), width=1), slots=8192)
    for a, b in combinations(range(len(texts)), 2):
        expected = float(reference_similarity(bag(texts[a], 1), bag(texts[b], 1)))
        assert np.mean(sketches[a] == sketches[b]) == pytest.approx(expected, abs=0.025)


def test_sketch_is_independent_of_other_rows_in_batch():
    texts = pa.array([RandomTextGenerator(6).text(count) for count in (3, 2000, 40)])
    batch_sketches = prob_min_hash(WeightedShingles(texts, 5), 160)
    for row in range(3):
        single_sketch = prob_min_hash(WeightedShingles(texts[row : row + 1], 5), 160)
        assert (single_sketch == batch_sketches[row]).all()


def test_finds_all_links_when_group_spans_many_blocks(spark):
    values = [*range(60), *range(100, 400, 10), 391, 101]
    nodes = [(node, 0, 1, str(value)) for node, value in enumerate(values)]
    nodes = frame(spark, nodes, "node bigint, group bigint, bytes int, payload string")

    def build_consecutive_matcher(payloads):
        numbers = np.array(payloads.to_pylist(), dtype=int)
        return lambda row, candidates: abs(numbers[candidates] - numbers[row]) == 1

    members_df = nodes.drop("payload")
    payloads_df = nodes.select("node", "payload")
    roots_df = link_within_groups(
        members_df, payloads_df, build_consecutive_matcher, block_bytes=2000
    )
    assert rows(roots_df) == [*((node, 0) for node in range(1, 60)), (90, 89), (91, 60)]


@pytest.fixture(scope="module")
def copies():
    generator = RandomTextGenerator(7)
    base = generator.text(150)
    passage = generator.text(60)
    long_text = generator.text(5000)
    edit_chain = [generator.text(120)]
    for _ in range(8):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    # The first pair (40 and 50 shingles) is exactly at the threshold; the second is just below it.
    at_threshold = generator.words(54)
    below_threshold = generator.words(55)
    texts = [
        " ".join(words[:end])
        for words in (at_threshold, below_threshold)
        for end in (44, None)
    ]
    texts += [generator.edited(base, edits % 6) for edits in range(40)] + edit_chain
    texts += [f"{passage} {generator.text(3 + count)}" for count in range(30)]
    texts += [
        long_text,
        generator.edited(long_text, 20),
        "Two words",
        " two\nWORDS",
        "two other words",
    ]
    texts += [
        f"{'ha ' * 200} {generator.text(10)}" for _ in range(2)
    ] + EDGE_CASE_TEXTS * 2
    generator.random.shuffle(texts)
    return texts, brute_force_classes(texts)


def assert_matches_brute_force(records, expected):
    assert [row["class_id"] for row in records] == expected
    assert [row["class_size"] for row in records] == [
        expected.count(label) for label in expected
    ]
    assert [row["doc_id"] for row in records if row["kept"]] == sorted(set(expected))


def test_classes_match_brute_force(spark, copies):
    texts, expected = copies
    assert_matches_brute_force(
        collect_records(with_duplicate_classes(create_corpus_df(spark, texts))),
        expected,
    )


def test_classes_match_brute_force_when_groups_exceed_block_size(
    spark, copies, as_if_large
):
    texts, expected = copies
    result_df = with_duplicate_classes(
        create_corpus_df(spark, texts), MinHashConfig(block_bytes=4000)
    )
    assert_matches_brute_force(collect_records(result_df), expected)


def test_handles_nulls_duplicate_ids_and_clashing_columns(spark):
    data = [
        (2, "a b"),
        (2, "a b"),
        (3, "A  b"),
        (None, "a b"),
        (3, "c"),
        (None, "d"),
        (4, None),
    ]
    docs_df = with_clashing_columns(frame(spark, data), "kept")
    records = collect_records(with_duplicate_classes(docs_df))
    assert Counter(
        (row["doc_id"], row["text"], row["class_id"], row["kept"]) for row in records
    ) == {
        (2, "a b", 2, True): 2,
        (3, "A  b", 2, False): 1,
        (None, "a b", 2, False): 1,
        (3, "c", 3, True): 1,
        (None, "d", None, True): 1,
        (4, None, 4, True): 1,
    }
    assert_clashing_columns_preserved(records)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "d"),
        (2, "a b"),
        (3, "c"),
        (4, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_duplicate_classes(create_corpus_df(spark, [])).collect() == []
