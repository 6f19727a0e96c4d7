import json
import os
import sys
from functools import cache
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    assert_clashing_columns_preserved,
    create_corpus_df,
    frame,
    collect_records,
    with_clashing_columns,
)
from tests.support import physical_plan
from threadtone.llm import bpe

VOCABULARIES = [bpe.DEFAULT_VOCABULARY, "byte_bpe_50k.json"]
# Synthetic fragments covering pre-tokenization and normalisation edge cases.
FRAGMENTS = [
    *"a A İ ß Σ é ' 's 'LL 7 ² . < | > 한 東 か 🙂".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
    *" \t\n\r\x1c\x85\xa0\0",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{EN QUAD}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{MONGOLIAN VOWEL SEPARATOR}",
    "  ",
]


def config(name):
    return json.loads(Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))


@cache
def both(name):
    return bpe.Codec(config(name)), Tokenizer.from_str(json.dumps(config(name)))


def expected(name, texts):
    reference = both(name)[1]
    encoded = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [(ids, reference.decode(ids, skip_special_tokens=False)) for ids in encoded]


def assert_matches_reference_tokenizer(name, texts):
    codec = both(name)[0]
    ids = pa.concat_arrays(list(codec.encode(pa.array(texts, pa.string()))))
    results = zip(ids.to_pylist(), codec.decode(ids).to_pylist())
    for text, actual, reference in zip(
        texts, results, expected(name, texts), strict=True
    ):
        assert actual == reference, text


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_arbitrary_text_matches_reference(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_bmp_and_sampled_supplementary_code_points_match_reference(name):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x10000, sys.maxunicode, 199),
    ]
    words = (f"a{chr(code_point)}b" for code_point in code_points)
    assert_matches_reference_tokenizer(
        name, [" ".join(batch) for batch in batched(words, 16)]
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_long_words_and_repeated_characters_match_reference(name):
    long_word = "".join(RandomTextGenerator(8).words(5000))
    repeated_chars = [
        char * count for char in "a!é" for count in (2, 3, 5, 255, 256, 257, 1001)
    ]
    assert_matches_reference_tokenizer(
        name, [long_word, long_word[:256], long_word[:257], *repeated_chars]
    )


def test_handles_edge_cases_long_texts_and_clashing_columns(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, RandomTextGenerator(9).text(200_000)]
    docs = with_clashing_columns(create_corpus_df(spark, texts), "token_ids", "decoded")
    actual = collect_records(bpe.round_trip(docs))
    assert [(row["token_ids"], row["decoded"]) for row in actual] == expected(
        VOCABULARIES[0], texts
    )
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in actual)
    assert_clashing_columns_preserved(actual)
    assert collect_records(bpe.decode(bpe.encode(docs))) == actual


def test_decode_skips_null_and_invalid_token_ids(spark):
    input_rows = [(1, [320, None, -4, 10**6, 49407]), (2, None), (3, [])]
    actual = collect_records(
        bpe.decode(frame(spark, input_rows, "doc_id int, token_ids array<int>"))
    )
    assert [row["decoded"] for row in actual] == ["a</w> <|endoftext|>", "", ""]


def test_empty_input_returns_no_rows(spark):
    assert bpe.round_trip(create_corpus_df(spark, [])).collect() == []


def test_downstream_filter_does_not_evaluate_udf_twice(spark, samples):
    docs = spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    plan = physical_plan(bpe.round_trip(docs).filter("n_tokens > 5"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_unsupported_normaliser():
    with pytest.raises(ValueError, match="normalisers"):
        bpe.Codec(config(VOCABULARIES[0]) | {"normalizer": {"type": "StripAccents"}})
