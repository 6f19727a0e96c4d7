"""Helpers for running streaming queries and writing micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from threadtone.functions.sql import exprs
from threadtone.runtime import checkpoint, empty_frame
from threadtone.sources import topic
from threadtone.sources.tables import TableLayout, Table

REFRESH_SECONDS = 30

# Takes a micro-batch and an idempotency tag that stays the same when the batch is replayed.
BatchHandler = Callable[[DataFrame, str], None]


def run(
    writer: DataStreamWriter,
    checkpoint_dir: str,
    live: bool = False,
    on_poll: Callable[[], None] = lambda: None,
) -> None:
    """Process all data available since the last run. If ``live``, keep running until stopped.

    ``on_poll`` is called before the query starts and every ``REFRESH_SECONDS`` while it runs.
    """
    on_poll()
    trigger = (
        {"processingTime": f"{REFRESH_SECONDS} seconds"}
        if live
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        while not query.awaitTermination(REFRESH_SECONDS):
            on_poll()
    finally:
        query.stop()


def for_each_batch(stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its idempotency tag."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also assigns a new query ID, so tags stay unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # The union rebinds the batch from the streaming query's SparkSession to the caller's.
        rebound_df = empty_frame(spark, batch_df.schema.toDDL()).union(batch_df)
        handler(rebound_df, f"{query_id}-{batch_id}")

    return stream.writeStream.foreachBatch(process_batch)


def build_first_message_layout(extra_columns_ddl: str = "") -> TableLayout:
    """Build the deduplication state layout: each comment's lowest offset, plus any extra columns."""
    columns = filter(
        None, ["comment_id string", "msg_offset bigint", extra_columns_ddl]
    )
    return TableLayout(", ".join(columns), key=("comment_id",), bucketed=True)


def for_each_first_message(
    messages: DataFrame,
    dedup_table: Table,
    handler: BatchHandler,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Deduplicate to each comment's first valid message and pass the changes to ``handler``.

    A new first message is emitted with ``weight`` 1 and the columns added by ``enrich``. If it
    supersedes a previously seen message with a higher offset, that message is retracted with
    weight -1 and the columns of ``dedup_table``. The net result is therefore independent of batch
    boundaries and arrival order.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        by_comment = topic.decode(batch_df).groupBy("comment_id")
        incoming_df = by_comment.agg(
            *exprs(first="min_by(struct(*), msg_offset)")
        ).select("first.*")
        existing_df = dedup_table.read(at=0)
        if previous_version := dedup_table.before(tag):
            incoming_df = checkpoint(incoming_df)
            existing_df = checkpoint(dedup_table.lookup(incoming_df, previous_version))
        earliest_df = incoming_df.join(
            existing_df.selectExpr("comment_id", "msg_offset AS known_offset"),
            "comment_id",
            "left",
        ).filter("known_offset IS NULL OR msg_offset < known_offset")
        earliest_df = checkpoint(enrich(earliest_df.drop("known_offset")))
        retractions = existing_df.join(
            earliest_df, "comment_id", "left_semi"
        ).withColumn("weight", lit(-1))
        additions = earliest_df.withColumn("weight", lit(1))
        handler(additions.unionByName(retractions, allowMissingColumns=True), tag)
        dedup_table.merge(earliest_df.select(existing_df.columns), tag)

    return for_each_batch(messages, process_batch)
