"""Helpers for running vectorised code on size-bounded chunks inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from threadtone.llm.arrays import batches_by_size, run_offsets
from threadtone.llm.words import byte_lengths

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that chunks of short texts are bounded too.
ROW_BYTES = 256


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts up to ``limit`` bytes; an oversized text gets its own slice."""
    for start, stop in batches_by_size(byte_lengths(texts) + ROW_BYTES, limit):
        yield slice(start, stop)


def make_batch_udf(
    func: Callable[..., Iterator[pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that yields each batch's results in chunks."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(*batch) if isinstance(batch, tuple) else func(batch)

    # Mark as nondeterministic, or Catalyst copies the costly call into every filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each chunk of texts and any other columns."""

    def process_chunks(*columns: pa.Array) -> Iterator[pa.Array]:
        for chunk in chunk_slices(columns[0]):
            yield func(*(column[chunk] for column in columns))

    return make_batch_udf(process_chunks, return_type)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Flat-map ``func`` over chunks of rows sized by ``text``; ``func`` returns a dict of columns."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield pa.record_batch(func(batch[chunk]))

    return df.mapInArrow(process_chunks, schema)


def map_groups(
    df: DataFrame,
    key_col: str,
    content_col: str,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Like ``map_texts``, but each chunk holds complete groups, keyed by the integer ``key_col``.

    Unlike ``applyInArrow``, this batches small groups into one call. The caller must bound each
    group's total bytes in ``content_col``.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            group_starts = run_offsets(batch[key_col].to_numpy())[:-1]
            group_sizes = np.add.reduceat(
                byte_lengths(batch[content_col]) + ROW_BYTES, group_starts
            )
            for start, stop in batches_by_size(group_sizes[:-1], CHUNK_BYTES):
                yield pa.record_batch(
                    func(batch[group_starts[start] : group_starts[stop]])
                )
            carryover = [batch[group_starts[-1] :]]
        for batch in carryover:
            yield pa.record_batch(func(batch))

    return (
        df.repartition(key_col)
        .sortWithinPartitions(key_col)
        .mapInArrow(process_groups, schema)
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model with its class definition. The model's parameters bound its size."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)
