"""Readers for the input datasets in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from threadtone.sources import api, catalog, document_folder, documents, lexicon, topic
from threadtone.sources.files import HadoopFileSystem

SCHEMAS = {
    "stored_comments": """
        comment_id string, video_id string, category string, author string, text string,
        like_count int, reply_count int, published_at timestamp, updated_at timestamp,
        processed_at timestamp, ingested_at timestamp""",
    "video_documents": documents.LANDED_SCHEMA,
    "comment_messages": topic.SCHEMA,
    "comment_pages": api.PAGES_SCHEMA,
    "video_responses": api.RESPONSES_SCHEMA,
    "video_catalog": catalog.SCHEMA,
    "manual_reviews": """
        comment_id string, reviewer_id bigint, manual_label string, reviewed_at timestamp""",
    "sentiment_lexicon": lexicon.SCHEMA,
    "stop_words": "word string",
    "sentiment_model": "file_name string, content binary",
}

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 128 << 10


def _read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read a review CSV, matching columns by name so a completed review sheet loads as is."""
    raw_reviews = spark.read.csv(path, header=True, multiLine=True, escape='"')
    columns = []
    for field in StructType.fromDDL(SCHEMAS["manual_reviews"]):
        column = (
            raw_reviews[field.name] if field.name in raw_reviews.columns else lit(None)
        )
        columns.append(column.try_cast(field.dataType).alias(field.name))
    return raw_reviews.select(columns)


def _read_words(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).selectExpr("lower(trim(value)) AS word")


def read_model_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a model's files as rows of ``file_name`` and ``content``."""
    return spark.read.load(path, "binaryFile").selectExpr(
        "_metadata.file_name", "content"
    )


# Formats accepted instead of ``<name>.parquet``, as (file extension, reader) per input.
_ALTERNATE_FORMATS = {
    "video_catalog": (".yaml", catalog.read_yaml),
    "video_documents": ("", document_folder.read),
    "comment_pages": (".jsonl", api.read_page_log),
    "video_responses": (".jsonl", api.read_video_log),
    "manual_reviews": (".csv", _read_reviews),
    "sentiment_lexicon": (".txt", lexicon.read_word_list),
    "stop_words": (".txt", _read_words),
    "sentiment_model": ("", read_model_folder),
}


class LandingZone:
    """Reads inputs in ``data_dir`` by name, with fixed schemas. Each is a file or a directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._dir = str(data_dir).rstrip("/")
        self._files = HadoopFileSystem(spark, self._dir)

    def has(self, name: str) -> bool:
        return self._locate(name) is not None

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read a batch input. Set ``spread`` to use all cores when per-row work is expensive."""
        path = self._require(name)
        if path.endswith(".parquet"):
            df = self._spark.read.schema(SCHEMAS[name]).parquet(path)
        else:
            df = _ALTERNATE_FORMATS[name][1](self._spark, path)
        return self._spread(df, path) if spread else df

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read messages or documents as a stream that processes each new file once."""
        path = self._require(name)
        if not path.endswith(".parquet"):
            return document_folder.stream(self._spark, path, **options)
        # A streaming source needs a glob pattern to accept a single file as well as a directory.
        reader = self._spark.readStream.schema(SCHEMAS[name]).options(**options)
        return self._spread(reader.parquet(f"{self._dir}/{{{name}.parquet}}"), path)

    def other_form(self, name: str) -> str | None:
        """Return the input's path if it landed in its non-Parquet format, otherwise None."""
        path = self._locate(name)
        return None if path is None or path.endswith(".parquet") else path

    def _spread(self, df: DataFrame, path: str) -> DataFrame:
        """Repartition an input only if it has so few row groups that most cores would be idle."""
        usage = self._files.usage(path)
        num_splits = max(usage.files, usage.bytes // _ROW_GROUP_BYTES, 1)
        num_tasks = min(
            self._spark.sparkContext.defaultParallelism, usage.bytes // _MIN_TASK_BYTES
        )
        return (
            df.repartition(num_tasks, df.columns[0])
            if num_tasks >= 2 * num_splits
            else df
        )

    def _locate(self, name: str) -> str | None:
        extensions = (
            [".parquet", _ALTERNATE_FORMATS[name][0]]
            if name in _ALTERNATE_FORMATS
            else [".parquet"]
        )
        paths = (f"{self._dir}/{name}{extension}" for extension in extensions)
        return next(filter(self._files.exists, paths), None)

    def _require(self, name: str) -> str:
        path = self._locate(name)
        if path is None:
            raise FileNotFoundError(f"{self._dir} holds no {name}")
        return path
