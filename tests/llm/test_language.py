import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    RandomTextGenerator,
    assert_clashing_columns_preserved,
    create_corpus_df,
    frame,
    collect_records,
    with_clashing_columns,
)
from threadtone.llm.language import (
    MAX_LANGUAGES,
    SuffixAutomaton,
    fit_languages,
    with_language,
)

LABELLED_SCHEMA = "lang string, text string"
# Synthetic languages, two of which share half their syllables.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo mi ost urn ish",
    "cc": "да не ло ми ша ю",
}


def count_greedy_phrases(text, reference):
    phrase_count = start = 0
    while start < len(text):
        length = 1
        while (
            start + length < len(text) and text[start : start + length + 1] in reference
        ):
            length += 1
        phrase_count = phrase_count + 1
        start = start + length
    return phrase_count


def reference_length(automaton):
    return round(2 ** (automaton.phrase_bits - 8))


@settings(deadline=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_automaton_splits_text_into_longest_matches(reference, text):
    encoded = np.frombuffer(text.encode() + b"\xff\xff", np.uint8)[:, None]
    phrase_counts = SuffixAutomaton(reference.encode()).count_phrases(encoded)
    assert phrase_counts.tolist() == [count_greedy_phrases(text, reference)]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on highly imbalanced data that includes duplicates and unusable rows."""
    labelled = [(None, "ka lo"), ("dd", None), ("dd", "12 ?!")]
    for (lang, syllables), count in zip(SYLLABLES.items(), [400, 12, 1]):
        generator = RandomTextGenerator(16, syllables)
        labelled += [(lang, generator.text(60)) for _ in range(count)]
    return fit_languages(frame(spark, labelled + labelled[3:4] * 300, LABELLED_SCHEMA))


def test_predicts_language_of_unseen_texts(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(40)]
    texts = [
        RandomTextGenerator(100 + n, SYLLABLES[lang]).text(15).upper()
        for n, lang in enumerate(expected)
    ]
    records = collect_records(with_language(create_corpus_df(spark, texts), model))
    assert [row["lang_pred"] for row in records] == expected
    assert all(1 / 3 < row["score"] <= 1 for row in records)
    assert list(model.automata) == list(SYLLABLES)


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_text = f"{RandomTextGenerator(1, SYLLABLES['aa']).text(40_000)} {RandomTextGenerator(1, SYLLABLES['cc']).text(160_000)}"
    texts = [None, "", " 12 ?! ", "🙂 — ²", "東", long_text, "ost urn", "ost urn"]
    records = collect_records(
        with_language(
            with_clashing_columns(create_corpus_df(spark, texts), "score"), model
        )
    )
    assert [(row["lang_pred"], row["score"]) for row in records[:4]] == [("und", 0)] * 4
    assert records[4]["lang_pred"] in SYLLABLES
    assert [row["lang_pred"] for row in records[5:]] == ["cc", "bb", "bb"]
    assert_clashing_columns_preserved(records)


def test_learns_language_from_single_long_text(spark):
    labelled = [
        (lang, RandomTextGenerator(2, SYLLABLES[lang]).text(60_000))
        for lang in ("aa", "bb")
    ]
    model = fit_languages(frame(spark, labelled, LABELLED_SCHEMA), reference_bytes=2000)
    assert (
        with_language(create_corpus_df(spark, ["urnish ostka"]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_rare_labels_do_not_shrink_language_reference(spark):
    generator = RandomTextGenerator(3)
    labelled = [("aa", generator.text(200)) for _ in range(60)]
    rare_rows = [(f"stray{i}", generator.text(5)) for i in range(99)]
    automaton = fit_languages(
        frame(spark, labelled + rare_rows, LABELLED_SCHEMA)
    ).automata["aa"]
    assert reference_length(automaton) == 32 << 10


def test_short_texts_fill_reference(spark):
    generator = RandomTextGenerator(4)
    model = fit_languages(
        frame(spark, [("aa", generator.text(3)) for _ in range(5000)], LABELLED_SCHEMA)
    )
    assert reference_length(model.automata["aa"]) == 32 << 10


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_languages(
        frame(spark, [("y", "ka lo"), ("x", "ka lo")], LABELLED_SCHEMA)
    )
    (row,) = collect_records(
        with_language(create_corpus_df(spark, ["lo ka"]), tied_model)
    )
    assert (row["lang_pred"], row["score"]) == ("x", 0.5)


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert with_language(create_corpus_df(spark, []), model).collect() == []
    result_df = with_language(
        create_corpus_df(spark, ["ka"]),
        fit_languages(frame(spark, [], LABELLED_SCHEMA)),
    )
    assert result_df.first().lang_pred == "und"


def test_rejects_too_many_distinct_languages(spark):
    with pytest.raises(ValueError, match="too many"):
        fit_languages(
            frame(
                spark,
                [(str(n), "ka") for n in range(MAX_LANGUAGES + 1)],
                LABELLED_SCHEMA,
            )
        )
