import random
from collections import Counter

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
from threadtone.llm.substrings import ReferenceBlock, remove_repeated_spans
from threadtone.llm.words import WHITESPACE_TABLE, TokenizedTexts


def split_words(text):
    return (text or "").encode().split()


def brute_force_deduplicate(texts, window):
    """Yield the word count, removed word count and remaining words for each text."""
    tokenized = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(tokenized, ngrams_by_doc):
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        yield len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, texts, window, **options):
    records = collect_records(
        remove_repeated_spans(create_corpus_df(spark, texts), window, **options)
    )
    actual = [
        (row["n_words"], row["n_removed"], split_words(row["text"])) for row in records
    ]
    assert actual == list(brute_force_deduplicate(texts, window))


@pytest.mark.parametrize(
    ("window", "letters", "block_bytes"),
    [(1, 400, 64), (2, 25, 1 << 20), (7, 3, 40), (13, 2, 300), (13, 2, 1 << 20)],
)
def test_small_vocabulary_texts_match_brute_force(spark, window, letters, block_bytes):
    rng = random.Random(window)
    texts = [
        " ".join(str(rng.randrange(letters)) for _ in range(rng.randrange(12 * window)))
        for _ in range(40)
    ]
    assert_matches_brute_force(
        spark, [*texts, *EDGE_CASE_TEXTS], window, block_bytes=block_bytes
    )


def test_skewed_periodic_and_very_long_texts_match_brute_force(spark, as_if_large):
    generator = RandomTextGenerator(2)
    passage = generator.text(60)
    line = generator.text(30)
    suffix = generator.text(5)
    repeated_span = generator.text(35)
    texts = [
        f"{generator.text(n % 40)} {passage} {generator.text(n % 7)}"
        for n in range(150)
    ]
    texts += [f"{generator.text(20)} {line} {generator.text(20)}" for _ in range(150)]
    # Of the many texts with the common line, only these two share a whole window.
    texts += [
        f"{generator.text(9)} {line} {suffix} {generator.text(9)}" for _ in range(2)
    ]
    texts += ["la " * 35, "lo " * 36, "tic tac " * 18 + "tic", "one two three " * 2000]
    texts += [
        f"{repeated_span} {generator.text(200_000)} {repeated_span}",
        "y" * 2_000_000,
    ]
    assert_matches_brute_force(spark, texts, 35, block_bytes=2000)


def test_factors_overlap_when_match_crosses_boundary():
    segments = ["a b c d e f", "a b c d x", "y c d e f", "b c z"]
    block = ReferenceBlock(TokenizedTexts(pa.array(segments), WHITESPACE_TABLE))
    factors = sorted(map(tuple, block.long_factors(3).T.tolist()))
    assert factors == [(0, 0, 4), (0, 2, 4), (1, 0, 4), (2, 1, 4)]


def test_span_removal_handles_whitespace_nulls_and_duplicate_ids(spark):
    data = [
        (1, " keep\n a b\tc  too\n"),
        (2, "a  b c"),
        (3, "u v w"),
        (3, "u v w"),
        (4, "x a b c"),
        (4, "A b c"),
        (5, None),
        (None, "a b c é"),
    ]
    docs_df = with_clashing_columns(frame(spark, data), "n_words", "removed_spans")
    records = collect_records(remove_repeated_spans(docs_df, window=3))
    assert Counter(
        (row["doc_id"], row["text"], row["n_removed"]) for row in records
    ) == {
        (1, " keep\n too\n", 3): 1,
        (2, "", 3): 1,
        (3, "", 3): 2,
        (4, "x ", 3): 1,
        (4, "A b c", 0): 1,
        (5, None, 0): 1,
        (None, "é", 3): 1,
    }
    assert records[0]["removed_spans"] == [{"start": 1, "end": 4}]
    assert_clashing_columns_preserved(records)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_corpus_df(spark, [])).collect() == []
