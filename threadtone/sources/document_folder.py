"""Read and write a directory of per-video JSON files, read as ``file_name`` and ``body`` rows.

Spark's file sources skip empty files and names that start with an underscore or a dot. Video ids
can start with an underscore, so a plain read would silently drop whole videos. Tasks read those
files directly. They also write files directly, since Spark's writers cannot set file names.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, substring_index

from threadtone.sources.documents import FILE_EXTENSION
from threadtone.sources.files import HadoopFileSystem, task_file_system

_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
_BUFFER_BYTES = 1 << 20


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents in the directory, including hidden and empty ones."""
    visible_files = spark.read.text(path, wholetext=True).selectExpr(
        _FILE_NAME_EXPR, "value AS body"
    )
    return visible_files.union(read_paths(list_hidden_documents(spark, path)))


def stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream files as they arrive, except those returned by ``list_hidden_documents``."""
    files = spark.readStream.options(**options).text(path, wholetext=True)
    return files.selectExpr(_FILE_NAME_EXPR, "value AS body")


def list_hidden_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` of each hidden or empty document that Spark's file sources skip."""
    is_hidden = "left(substring_index(path, '/', -1), 1) IN ('_', '.')"
    is_skipped = f"IF({is_hidden}, endswith(path, '{FILE_EXTENSION}'), bytes = 0)"
    return HadoopFileSystem(spark, path).listing(path, is_skipped).select("path")


def read_paths(paths: DataFrame) -> DataFrame:
    """Read the file at each ``path`` directly on the executors."""

    @pandas_udf("string")
    def read_file_udf(uris: pd.Series) -> pd.Series:
        def read_file(uri: str) -> str:
            fs, path = task_file_system(uri)
            with fs.open_input_stream(path, compression=None) as input_stream:
                return input_stream.read().decode(errors="replace")

        return uris.map(read_file)

    repartitioned = paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return repartitioned.select(
        substring_index("path", "/", -1).alias("file_name"),
        read_file_udf("path").alias("body"),
    )


def write(chunks: DataFrame, path: str) -> None:
    """Write one file per ``file_name`` by concatenating its ``text`` chunks in ``place`` order.

    Each file is streamed, so it need not fit in memory. It atomically replaces any existing
    version through a rename, and other files are left untouched.
    """
    hadoop_fs = HadoopFileSystem(chunks.sparkSession, path)
    hadoop_fs.mark(path)
    uri = hadoop_fs.address(path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, output_dir = task_file_system(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_name, file_rows in groupby(rows, itemgetter(0)):
            temp_path = f"{output_dir}/.{uuid.uuid4().hex}.open"
            with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as output_stream:
                for _, text in file_rows:
                    output_stream.write(text.encode())
            fs.move(temp_path, f"{output_dir}/{file_name}")
            yield pa.record_batch({"file_name": [file_name]})

    sorted_chunks = chunks.repartition("file_name").sortWithinPartitions(
        "file_name", "place"
    )
    written = sorted_chunks.select("file_name", "text").mapInArrow(
        write_files, "file_name string"
    )
    written.write.format("noop").mode("append").save()
