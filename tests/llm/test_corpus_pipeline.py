"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import corpus_pipeline
from tests.llm.corpora import RandomTextGenerator, frame, collect_records
from tests.llm.test_bpe import expected as library_tokens
from tests.llm.test_toxicity import LISTED_TOXIC_WORDS, examples
from threadtone.llm import bpe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, n_words string, kept string"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def run(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        frame(spark, tables.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return corpus_pipeline.run(spark, str(folder), f"{folder}/out")


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    generator = RandomTextGenerator(26)
    labelled_texts, toxic_labels = examples(27, 240, LISTED_TOXIC_WORDS)
    original, passage, benchmark_text, prefix, suffix = map(
        generator.text, [200, 50, 20, 40, 40]
    )
    texts = dict(enumerate(labelled_texts)) | {
        300: original,
        301: original,
        302: generator.edited(original, 1),
        310: f"{prefix} {passage}",
        311: f"{passage} {suffix}",
        312: passage,
        320: f"{generator.text(60)} {benchmark_text}",
        330: None,
        None: generator.text(30),
    }
    documents = [
        (doc_id, text, None, text and len(text), "mine", "mine")
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, label) for doc_id, label in enumerate(toxic_labels)]
    tokens_df = run(
        spark,
        tmp_path,
        documents=documents + documents[1:2],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    removed_by_stage = [
        {doc_id for doc_id, label in enumerate(toxic_labels) if label},
        {301, 302},
        {312},
        {320},
    ]
    remaining_ids = set(texts)
    for (name, _), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        remaining_ids -= removed_ids
        assert stage_df.schema == frame(spark, [], DOCUMENTS_SCHEMA).schema
        assert {row["doc_id"] for row in collect_records(stage_df)} == remaining_ids

    cleaned_rows, texts = collect_records(stage_df), texts | {
        310: f"{prefix} ",
        311: suffix,
    }
    assert len(cleaned_rows) == len(remaining_ids)
    for row in cleaned_rows:
        text = texts[row["doc_id"]]
        assert tuple(row.values())[1:] == (
            text,
            None,
            text and len(text),
            "mine",
            "mine",
        )
    expected = library_tokens(
        bpe.DEFAULT_VOCABULARY, [row["text"] for row in cleaned_rows]
    )
    assert [row["token_ids"] for row in collect_records(tokens_df)] == [
        ids for ids, _ in expected
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert run(spark, tmp_path).collect() == []
