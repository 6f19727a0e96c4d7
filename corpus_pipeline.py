"""Preprocessing pipeline that turns raw documents into tokens for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents``, ``labels`` and ``benchmark``, and processes the full output of the previous stage.
Every stage except the last preserves its input columns, regardless of their names. Only
``doc_id`` and the full ``text`` are read, so nulls in other columns have no effect. Every stage
accepts an empty table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2, struct, when

from threadtone.llm import bpe
from threadtone.llm.decontamination import with_contamination
from threadtone.llm.minhash import drop_near_duplicates
from threadtone.llm.plans import read_table, toxicity_model
from threadtone.llm.substrings import remove_repeated_spans
from threadtone.llm.toxicity import drop_toxic
from threadtone.runtime import shared_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on this corpus.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir, docs))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Duplicate rows collapse to one. Null and empty texts form one group, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars`` and drop documents with all words removed.

    Null and empty texts are kept. Passages shared by duplicate rows count as repeated.
    """
    deduped_df = remove_repeated_spans(_nest_other_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    overrides = {}
    if "n_chars" in docs.columns:
        new_length = when(
            col("n_removed") > 0, length("text").cast(dict(docs.dtypes)["n_chars"])
        )
        overrides["n_chars"] = coalesce(new_length, "others.n_chars")
    return _restore_columns(deduped_df, docs, **overrides)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word n-gram from a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    flagged_df = with_contamination(
        _nest_other_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.filter("NOT contaminated"), docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``n_tokens``, ``token_ids`` and the SHA-256 of the decoded text.

    Produces one output row per input row. A null or empty text has no tokens.
    """
    return bpe.round_trip(docs.select("doc_id", "text")).select(
        "doc_id", "n_tokens", "token_ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back.

    Results are written to ``output_dir/<stage>``. ``output_dir`` defaults to a new directory
    under ``spark.checkpoint.dir``. Existing output is never overwritten.
    """
    output_dir = output_dir or f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Nest the passthrough columns in a struct so that operator output cannot overwrite them."""
    passthrough = struct("*").dropFields("text")
    return docs.select("doc_id", "text", passthrough.alias("others"))


def _restore_columns(
    rows: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    overrides["text"] = col("text")
    return rows.select(
        [overrides.get(name, col("others")[name]).alias(name) for name in docs.columns]
    )
