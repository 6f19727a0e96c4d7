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
from threadtone.llm.quality import fit_quality, with_quality

LABEL_SCHEMA = "doc_id bigint, label int"


def examples(seed, count):
    """Generate synthetic texts and labels, corrupting every other text in one of three ways."""
    generator, texts = RandomTextGenerator(seed), []
    for i in range(count):
        words = generator.words(30 + i % 90)
        corrupted = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:4] * 20),
        ]
        texts.append(" ".join(words) if i % 2 else corrupted[i % 3])
    return texts, [i % 2 for i in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = examples(17, 300)
    edge_case_labels = [(0, 1), (1, None), (None, 1), (5000, 0), (3, 1)]
    labels = frame(
        spark, [*enumerate(labels), *edge_case_labels], LABEL_SCHEMA
    ).selectExpr("*", "0 AS text")
    return fit_quality(
        with_clashing_columns(create_corpus_df(spark, texts)), labels, examples=200
    )


def test_classifies_unseen_texts_by_nearest_neighbours(spark, model):
    texts, labels = examples(18, 600)
    records = collect_records(with_quality(create_corpus_df(spark, texts), model))
    assert [row["predicted"] for row in records] == labels
    assert len(model.examples) == 200


def test_blockwise_knn_scores_match_brute_force(model):
    generator = RandomTextGenerator(19)
    texts = pa.array(
        [
            f"{generator.text(n % 80)} {' | '.join(generator.words(12))}"
            for n in range(300)
        ]
    )
    expected = []
    for vector in model.embed(texts):
        cosines, labels = np.array(
            sorted(zip(model.examples @ vector, model.labels))[-15:]
        ).T
        expected.append(np.average(labels, weights=(1.001 - cosines) ** -2))
    assert model.score(texts) == pytest.approx(expected)
    assert any(0 < score < 1 for score in expected)


def test_handles_edge_cases_long_texts_and_clashing_columns(spark, model):
    generator = RandomTextGenerator(20)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{generator.text(5000)} {' | '.join(generator.words(200_000))}",
    ]
    records = collect_records(
        with_quality(
            with_clashing_columns(create_corpus_df(spark, texts), "score"), model
        )
    )
    scores = [row["score"] for row in records]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[1]
    )
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) : -1]
    )
    assert records[-1]["predicted"] == 0
    assert_clashing_columns_preserved(records)


def test_tied_neighbours_all_vote(spark):
    docs_df = create_corpus_df(spark, ["ka lo", "ka lo"])
    model = fit_quality(
        docs_df, frame(spark, [(0, 0), (1, 1)], LABEL_SCHEMA), neighbours=1
    )
    assert with_quality(docs_df, model).first().score == pytest.approx(0.5)


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert with_quality(create_corpus_df(spark, []), model).collect() == []
    docs_df = create_corpus_df(spark, ["ka"])
    assert (
        with_quality(docs_df, fit_quality(docs_df, frame(spark, [], LABEL_SCHEMA)))
        .first()
        .score
        == 0.5
    )
