import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import RandomTextGenerator, create_corpus_df, frame
from tests.support import rows
from threadtone.llm.arrays import batches_by_size, count_by_segment, rolling_reduce
from threadtone.llm.corpus import binary_labels, sample_texts
from threadtone.llm.words import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_TABLE,
    TokenizedTexts,
    to_lowercase,
)

TEXTS = st.lists(st.none() | st.text("aB \n.\0é🙂", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_reference_regex(texts):
    for lookup_table, pattern, normalise in [
        (WHITESPACE_TABLE, r"[^\x20\x09-\x0D]+", str),
        (ALPHANUMERIC_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", str.lower),
    ]:
        tokenized = TokenizedTexts(pa.array(texts, pa.string()), lookup_table)
        expected = [re.findall(pattern, normalise(text or "")) for text in texts]
        assert tokenized.counts.tolist() == [len(words) for words in expected]
        assert tokenized.spelled().to_pylist() == [
            word.encode() for words in expected for word in words
        ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    doc_indices, hashes = TokenizedTexts(
        pa.array(texts, pa.string()), WHITESPACE_TABLE
    ).shingles(width)
    shingle_hashes = set()
    for doc_index, text in enumerate(texts):
        words = (text or "").encode().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles = [tuple(words[i : i + width]) for i in starts]
        shingle_hashes.update(
            zip(shingles, hashes[doc_indices == doc_index].tolist(), strict=True)
        )
    assert (
        len(shingle_hashes)
        == len(dict(shingle_hashes))
        == len(set(dict(shingle_hashes).values()))
    )


def test_long_word_hashes_depend_on_every_byte():
    words = [
        "a" * 40,
        *("a" * i + "b" + "a" * (39 - i) for i in range(40)),
        "a" * 41,
        "a\0",
        "a",
    ]
    hashes = TokenizedTexts(pa.array([" ".join(words)]), WHITESPACE_TABLE).hashes()
    assert len(set(hashes.tolist())) == len(words)


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert rolling_reduce(np.array(values), width, np.minimum).tolist() == expected


def test_to_lowercase_replaces_invalid_utf8():
    # The first value is deliberately invalid UTF-8.
    texts = pa.array([b"A\xff\xc3", "É".encode()]).view(pa.string())
    assert to_lowercase(texts).to_pylist() == [
        "a" + "\N{REPLACEMENT CHARACTER}" * 2,
        "é",
    ]


def test_count_by_segment():
    pairs = [(2, 5), (0, 7), (2, 5), (0, 5)]
    segment_ids, values = np.array(pairs).T
    *keys, counts = count_by_segment(segment_ids, values.astype(np.uint64) << 16)
    assert dict(zip(zip(*keys), counts)) == Counter(pairs)


def test_batches_respect_size_limit_without_splitting_elements():
    sizes = np.array([4, 4, 30, 1, 9, 1])
    assert list(batches_by_size(sizes, 10)) == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_binary_labels_drops_conflicting_and_invalid_labels(spark):
    label_rows = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, 7), (None, 1)]
    labels_df = frame(spark, label_rows, "doc_id int, label int")
    assert rows(binary_labels(labels_df)) == [(1, 1), (2, 0)]


def test_sample_is_bounded_and_ignores_duplicates_and_row_order(spark):
    generator = RandomTextGenerator(1)
    texts = [generator.text(20) for _ in range(100)]
    sample = rows(
        sample_texts(create_corpus_df(spark, texts), rows=50, total_bytes=2000)
    )
    assert 1800 < sum(len(text) for (text,) in sample) <= 2000
    noisy = [*reversed(texts), *texts[:1] * 50, None, "", generator.text(5000)]
    assert (
        rows(sample_texts(create_corpus_df(spark, noisy), rows=50, total_bytes=2000))
        == sample
    )
    assert (
        sample_texts(create_corpus_df(spark, texts), rows=3, total_bytes=2000).count()
        == 3
    )
