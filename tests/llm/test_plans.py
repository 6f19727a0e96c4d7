"""Test plans on the sample tables against SQL, reference implementations or held-out labels."""

import hashlib
import re
import zlib

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_records
from tests.llm.test_bpe import expected as library_tokens
from tests.llm.test_minhash import brute_force_classes
from tests.support import (
    LARGE_DATA_CONF,
    run_duckdb_query,
    physical_plan,
    rows,
    settings,
)
from threadtone.llm import bpe, plans, statements


def table(data_dir, name):
    return pq.read_table(data_dir / f"{name}.parquet").sort_by("doc_id").to_pandas()


@pytest.fixture(scope="module")
def with_odd_texts(samples, tmp_path_factory):
    """Copy the sample tables, replacing the text in their first rows with edge cases."""
    data_dir = tmp_path_factory.mktemp("odd_texts")
    for name, column in {
        "documents": "text",
        "pages": "html",
        "benchmark": "text",
    }.items():
        pdf = pq.read_table(samples / "sf0.01" / f"{name}.parquet").to_pandas()
        pdf[column] = [*EDGE_CASE_TEXTS, *pdf[column][len(EDGE_CASE_TEXTS) :]]
        pdf.to_parquet(data_dir / f"{name}.parquet")
    return data_dir


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.benchmark_overlap, statements.BENCHMARK_OVERLAP),
        (plans.archived_pages, statements.ARCHIVED_PAGES),
        (plans.repeated_passages, statements.REPEATED_PASSAGES),
    ],
    ids=["benchmark_overlap", "archived_pages", "repeated_passages"],
)
def test_plans_match_reference_sql(spark, with_odd_texts, plan, statement):
    result_df = plan(spark, str(with_odd_texts))
    assert (result_df.columns, rows(result_df)) == run_duckdb_query(
        statement, with_odd_texts
    )


def test_repeated_passages_shuffles_texts_once(spark, samples):
    with settings(spark, LARGE_DATA_CONF):
        result_df = plans.repeated_passages(spark, str(samples / "sf0.001"))
        result_df.collect()
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", physical_plan(result_df))


def test_token_digests_match_reference_tokenizer(spark, samples):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs_pdf = table(samples / "sf0.001", "documents")
    tokenized = library_tokens(bpe.DEFAULT_VOCABULARY, docs_pdf.text)
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(decoded),
        )
        for doc_id, (token_ids, decoded) in zip(docs_pdf.doc_id, tokenized)
    ]
    assert rows(plans.token_digests(spark, str(samples / "sf0.001"))) == expected


def test_duplicate_classes_match_brute_force(spark, samples):
    docs_pdf = table(samples / "sf0.001", "documents")
    records = collect_records(
        plans.near_duplicate_classes(spark, str(samples / "sf0.001"))
    )
    expected = docs_pdf.doc_id[brute_force_classes(docs_pdf.text)]
    assert [row["class_id"] for row in records] == expected.tolist()


def test_embedding_duplicates_returns_one_row_per_embedding(spark, samples):
    result_df = plans.embedding_duplicates(spark, str(samples / "sf0.001"))
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert (
        result_df.count()
        == pq.read_metadata(samples / "sf0.001" / "embeddings.parquet").num_rows
    )


@pytest.mark.parametrize(
    ("plan", "answer", "source", "truth", "fold", "accuracy"),
    [
        (plans.toxicity_scores, "predicted", "labels", "toxic", (3, 1), 0.96),
        (plans.quality_scores, "predicted", "labels", "quality", (5, 0), 0.96),
        (plans.language_predictions, "lang_pred", "documents", "lang", (5, 0), 0.98),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, samples, tmp_path, plan, answer, source, truth, fold, accuracy
):
    def is_held_out(doc_ids):
        return doc_ids.map(
            lambda doc_id: zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]
        )

    tables = {name: table(samples / "sf0.01", name) for name in ("documents", "labels")}
    scored_df = plan(spark, str(samples / "sf0.01"))
    assert "Exchange" not in physical_plan(scored_df)
    scored_pdf = scored_df.toPandas().sort_values("doc_id")
    assert scored_pdf.doc_id.tolist() == tables["documents"].doc_id.tolist()
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.held_out == is_held_out(scored_pdf.doc_id)).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(tables[source], on="doc_id")
    assert (held_out_pdf[answer] == held_out_pdf[truth]).mean() >= accuracy

    tables[source].loc[is_held_out(tables[source].doc_id), truth] = tables[source][
        truth
    ].max()
    for name, pdf in tables.items():
        pdf.to_parquet(tmp_path / f"{name}.parquet")
    rescored_pdf = plan(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    assert rescored_pdf.score.tolist() == pytest.approx(scored_pdf.score.tolist())
