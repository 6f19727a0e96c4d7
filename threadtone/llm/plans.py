"""Query plans that run each operator on a data directory and return a compact, comparable result.

The directory holds ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` and
``embeddings`` as Parquet. Classifiers exclude a fixed fold of the ids from training and flag it as
``held_out``, so that their accuracy can be computed from the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from threadtone.functions.sql import exprs
from threadtone.llm import bpe, chat, warc
from threadtone.llm.decontamination import with_contamination
from threadtone.llm.embeddings import with_similar_vectors
from threadtone.llm.language import fit_languages, with_language
from threadtone.llm.minhash import with_duplicate_classes
from threadtone.llm.quality import fit_quality, with_quality
from threadtone.llm.substrings import remove_repeated_spans
from threadtone.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from threadtone.runtime import shared_dir

# Holdout folds as (modulus, remainder): a row is held out if crc32(doc_id) % modulus == remainder.
_TOXICITY_FOLD = (3, 1)
_ONE_IN_FIVE_FOLD = (5, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and the items matched."""
    flagged = with_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_cols = exprs(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return flagged.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC (default: the shared directory) and summarise the records read back."""
    folder = folder or f"{shared_dir(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_archive(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_records(warc.read_index(spark, folder), folder)
    with_sizes = records.withColumn(
        "payload_bytes", length("payload").cast("bigint")
    ).drop("payload")
    resolved = warc.resolve_revisits(
        with_sizes.drop("url"), "payload_bytes", "payload_digest"
    )
    return resolved.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format transcripts, parse them back, and hash the recovered turns and loss text."""
    turn_lines_sql = "transform(turns, t -> concat(t.role, '\\n', t.text, '\\n'))"
    return chat.parse_conversations(chat.format_transcripts(turns)).select(
        "conv_id",
        *exprs(
            n_turns="bigint(size(turns))",
            turns_sha256=f"sha2(array_join({turn_lines_sql}, ''), 256)",
            loss_chars="bigint(length(loss_text))",
            loss_sha256="sha2(loss_text, 256)",
            formatted_chars="bigint(length(formatted))",
        ),
    )


def toxicity_model(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> ToxicityModel:
    """Fit the toxicity model on ``docs``, excluding the held-out labels."""
    return fit_toxicity(
        docs, _training_labels(spark, data_dir, "toxic", _TOXICITY_FOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_toxicity(docs, toxicity_model(spark, data_dir, docs))
    return scored.select("doc_id", _is_held_out(_TOXICITY_FOLD), "score", "predicted")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag one per cluster as ``kept``."""
    clustered = with_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "class_id", "kept")


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash its token ids and decoded text."""
    tokenized = bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary)
    digest_cols = exprs(
        ids_sha256="sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return tokenized.select("doc_id", "n_tokens", *digest_cols)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is held out."""
    docs = read_table(spark, data_dir, "documents")
    predictions = with_language(
        docs, fit_languages(docs.filter(~_is_held_out(_ONE_IN_FIVE_FOLD)))
    )
    return predictions.select(
        "doc_id", _is_held_out(_ONE_IN_FIVE_FOLD), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a fifth of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(
        docs, _training_labels(spark, data_dir, "quality", _ONE_IN_FIVE_FOLD)
    )
    return with_quality(docs, model).select(
        "doc_id", _is_held_out(_ONE_IN_FIVE_FOLD), "score", "predicted"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with cosine similarity >= 0.9; flag one per connected component as ``kept``."""
    linked = with_similar_vectors(read_table(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 35-word spans that occur more than once, and hash the remaining words."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    words_sql = r"array_remove(split(regexp_replace(coalesce(text, ''), r'[\x09-\x0D]', ' '), ' '), '')"
    digest_cols = exprs(kept_sha256=f"sha2(array_join({words_sql}, ' '), 256)")
    return deduplicated.select("doc_id", "n_words", "n_removed", *digest_cols)


def _is_held_out(fold: tuple[int, int]) -> Column:
    modulus, remainder = fold
    checksum = crc32(col("doc_id").cast("string"))
    return (checksum % modulus).eqNullSafe(remainder).alias("held_out")


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(fold))
    return labels.select("doc_id", col(label_col).alias("label"))
