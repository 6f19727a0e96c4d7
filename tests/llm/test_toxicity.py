"""Tests for toxicity classification. All abusive texts in this module are synthetic."""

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
from threadtone.llm.label_model import LabelModel
from threadtone.llm.linear import Features, LinearClassifier
from threadtone.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from threadtone.llm.voters import (
    PATTERNS,
    Lexicon,
    VoterEnsemble,
    mine_lexicons,
    tokenize_words,
)

LABEL_SCHEMA = "doc_id bigint, label int"
LISTED_TOXIC_WORDS = ["idiot", "Moron,", "VERMIN", "bullshit"]
UNLISTED_TOXIC_WORDS = [f"grozzu{suffix}" for suffix in "abcdefgh"] + ["Ürk"]


def examples(seed, count, toxic_words):
    generator, texts = RandomTextGenerator(seed), []
    for i in range(count):
        words = generator.words(20 + i % 150)
        words += generator.random.choices(
            toxic_words, k=0 if i % 6 else 2 + len(words) // 50
        )
        generator.random.shuffle(words)
        texts.append(" ".join(words))
    return texts, [int(i % 6 == 0) for i in range(count)]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(21)
    y_true = rng.random(40_000) < 0.3
    vote_rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.75, 0.6, 0.6], [0.05, 0.1, 0.05, 0.1, 0.35]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    correlated_votes = votes[:, [4, 4, 4]] ^ (rng.random((len(votes), 3)) < 0.02)
    votes = np.hstack([votes, correlated_votes]).astype(int)

    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1)
    )
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.accuracies == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.03
    )
    assert (
        model.correlations[4, 5:].min() > 0.9
        and abs(model.correlations[0, 1:]).max() < 0.05
    )
    majority_vote_accuracy = np.mean((votes.mean(axis=1) > 0.5) == y_true)
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true) > majority_vote_accuracy + 0.1
    )


def test_classifier_learns_soft_labels_from_dense_and_sparse_features():
    groups = np.arange(3000) % 3
    dense = np.column_stack([np.ones(len(groups)), groups == 1])
    features = Features(dense, np.arange(len(groups)), (groups == 2).astype(int))
    targets = np.array([0.1, 0.6, 0.9])[groups]
    classifier = LinearClassifier.fit(features, targets, np.zeros(2), slots=4)
    assert classifier.probabilities(features) == pytest.approx(targets, abs=0.03)


def test_voters_use_whole_words_hit_counts_and_patterns():
    ensemble = VoterEnsemble({"rude": Lexicon.of_words("oaf lout")}, PATTERNS)
    texts = pa.array(
        ["OAF!", "oaf lout" + " ka" * 300, "loaf oafs", "Oh, go to hell, id10t", None]
    )
    words = tokenize_words(texts)
    hits = ensemble.count_hits(words, words.hashes())
    votes = ensemble.vote(hits, words.counts, ensemble.match_patterns(texts))
    assert [
        [name for name, vote in zip(ensemble.voters, row) if vote] for row in votes
    ] == [
        ["rude_any", "rude_dense"],
        ["rude_any", "rude_several"],
        [],
        ["threat", "masked_word"],
        [],
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit on half the labels, plus many duplicates of a toxic text containing a benign word."""
    texts, labels = examples(22, 1200, LISTED_TOXIC_WORDS + UNLISTED_TOXIC_WORDS)
    texts += [f"grozzua grozzub quince {texts[1]}"] * 200
    texts += [f"quince {text}" for text in texts[1:5]]
    label_rows = [*enumerate(labels + [1] * 200 + [0] * 4)][600:]
    label_rows += [(1, 0), (1, 1), (2, None), (None, 1), (9999, 1)]
    docs_df = with_clashing_columns(create_corpus_df(spark, texts + EDGE_CASE_TEXTS))
    return fit_toxicity(docs_df, frame(spark, label_rows, LABEL_SCHEMA))


def test_learns_unlisted_words_and_stems_from_labels(spark, model):
    texts, labels = examples(23, 300, [*UNLISTED_TOXIC_WORDS, "grozzuzz"])
    records = collect_records(
        with_toxicity(create_corpus_df(spark, [*texts, f"{texts[1]} quince"]), model)
    )
    assert [row["predicted"] for row in records] == [*labels, 0]


def test_benign_words_in_long_duplicated_text_do_not_displace_toxic_terms(spark):
    # Synthetic toxic terms: "grozzu" is in the duplicated text, "ürk" and "ölg" in a few others.
    duplicated_text = "grozzu " * 3 + " ".join(f"{i:04d}quince" for i in range(6000))
    toxic_texts = [duplicated_text] * 40 + [f"ürk ürk ölg n{i}" for i in range(8)]
    generator = RandomTextGenerator(26)
    labelled = [(text, 1) for text in toxic_texts] + [
        (generator.text(10), 0) for _ in range(400)
    ]
    lexicons = mine_lexicons(frame(spark, labelled, "text string, label int"), 20_000)

    words = tokenize_words(pa.array(["grozzu", "ürk", "ölg"]))
    leading_hits, supporting_hits = (
        VoterEnsemble(lexicons, {}).count_hits(words, words.hashes()).T
    )
    assert leading_hits.tolist() == [1, 1, 0] and supporting_hits[2] == 1
    assert sum(len(lexicon.terms) for lexicon in lexicons.values()) <= 20_000


def test_weak_supervision_is_accurate_without_labels(spark):
    texts, labels = examples(24, 600, LISTED_TOXIC_WORDS)
    docs_df = create_corpus_df(spark, texts)
    records = collect_records(
        with_toxicity(docs_df, fit_toxicity(docs_df, frame(spark, [], LABEL_SCHEMA)))
    )
    assert (
        np.mean([row["predicted"] == label for row, label in zip(records, labels)])
        > 0.98
    )


def test_handles_edge_cases_long_texts_and_clashing_columns(spark, model):
    benign_text = RandomTextGenerator(25).text(200_000)
    texts = [*EDGE_CASE_TEXTS, benign_text, benign_text + " idiot grozzua" * 2000]
    docs_df = with_clashing_columns(
        frame(spark, [*enumerate(texts), (None, ""), (1, "")]), "score"
    )
    records = collect_records(with_toxicity(docs_df, model))
    assert [row["doc_id"] for row in records if row["predicted"]] == [len(texts) - 1]
    assert len({row["score"] for row in records if not row["text"]}) == 1
    assert_clashing_columns_preserved(records)

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and rows(filtered_df, "score") == [
        ("mine",)
    ] * (len(records) - 1)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_corpus_df(spark, [])
    assert (
        with_toxicity(
            docs_df, fit_toxicity(docs_df, frame(spark, [], LABEL_SCHEMA))
        ).collect()
        == []
    )
