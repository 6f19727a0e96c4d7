"""Encode, decode, read and write comment messages on a Kafka or file-based topic."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from threadtone.functions import records
from threadtone.functions.sql import exprs, evaluate_once
from threadtone.operators.ranking import with_row_number
from threadtone.sources.files import HadoopFileSystem

logger = logging.getLogger(__name__)

SCHEMA = "msg_offset bigint, msg_key string, msg_value string, sent_at timestamp"
REJECTED_SCHEMA = "msg_offset bigint, msg_key string, msg_value string, reason string"
DECODED_SCHEMA = """
    msg_offset bigint, sent_at timestamp, comment_id string, video_id string, category string,
    author string, text string, like_count int, reply_count int, published_at timestamp,
    updated_at timestamp
"""

# Default micro-batch size limits for processing a backlog. The topic URI can override them.
FILE_SOURCE_OPTIONS = {"maxFilesPerTrigger": "1000"}
KAFKA_SOURCE_OPTIONS = {"maxOffsetsPerTrigger": "50000000"}


def encode(comments: DataFrame) -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` to fetched comments."""
    return comments.select(
        "*", *exprs(msg_key="comment_id", msg_value=records.comment_json())
    )


def check(messages: DataFrame) -> DataFrame:
    """Validate messages, adding typed comment fields and a rejection ``reason`` (null if valid)."""
    record = records.parse_json_object("msg_value", records.RECORD_FIELDS)
    reason = records.rejection_reason("record", "record.video_id")
    return messages.selectExpr("*", f"{evaluate_once(record)} AS record").select(
        *messages.columns,
        *exprs(**records.typed_fields("record", "record.video_id", "record.category")),
        *exprs(reason=f"IF(record IS NULL, '{records.UNREADABLE}', {reason})"),
    )


def get_valid_comments(checked_df: DataFrame) -> DataFrame:
    """Return the valid comments from ``check`` output, with ``msg_offset`` and ``sent_at``."""
    return checked_df.filter("reason IS NULL").drop("msg_key", "msg_value", "reason")


def get_rejected_messages(checked_df: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, with their rejection reason."""
    return checked_df.filter("reason IS NOT NULL").select(
        "msg_offset", "msg_key", "msg_value", "reason"
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages into comments, dropping invalid messages."""
    return get_valid_comments(check(messages))


class Topic(Protocol):
    """An append-only message log that supports batch and streaming reads."""

    def append(self, messages: DataFrame, order: Sequence[str]) -> None:
        """Write ``msg_key`` and ``msg_value`` as UTF-8, sorted by ``order`` within each key."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch, with the columns of ``SCHEMA``."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the beginning of the topic."""


@dataclass(frozen=True)
class FolderTopic:
    """A single-producer topic backed by a directory of Parquet files."""

    path: str
    options: dict[str, str] = field(default_factory=dict)

    def append(self, messages: DataFrame, order: Sequence[str]) -> None:
        spark, max_offset = messages.sparkSession, 0
        if HadoopFileSystem(spark, self.path).exists(self.path):
            max_offset = (
                self.read(spark).selectExpr("coalesce(max(msg_offset), 0)").first()[0]
            )
        projected_df = messages.select(*{"msg_key", "msg_value", *order})
        output_df = with_row_number(projected_df, [], list(order), "number").selectExpr(
            f"{max_offset} + number AS msg_offset",
            "msg_key",
            "msg_value",
            "now() AS sent_at",
        )
        # The file source may read files in any order, so write each key's messages to one file.
        _repartition_by_key(output_df, ["msg_offset"]).write.mode("append").parquet(
            self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        defaults = {} if "maxBytesPerTrigger" in self.options else FILE_SOURCE_OPTIONS
        return (
            spark.readStream.schema(SCHEMA)
            .options(**defaults | self.options)
            .parquet(self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath.

    Kafka offsets are per partition. Messages are keyed by comment ID, so all versions of a comment
    go to the same partition and are ordered by offset.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def append(self, messages: DataFrame, order: Sequence[str]) -> None:
        sink_options = {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
            "kafka.enable.idempotence": "true",
        }
        to_kafka(_repartition_by_key(messages, order)).write.save(
            format="kafka", **self._with(sink_options)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.load(format="kafka", **self._with({"subscribe": self.name}))
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        source_options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **KAFKA_SOURCE_OPTIONS,
        }
        return from_kafka(
            spark.readStream.load(format="kafka", **self._with(source_options))
        )

    def _with(self, options: dict[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | options | self.options


def _repartition_by_key(messages: DataFrame, order: Sequence[str]) -> DataFrame:
    return messages.repartition("msg_key").sortWithinPartitions(*order)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    return messages.select(*exprs(key="binary(msg_key)", value="binary(msg_value)"))


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema."""
    return kafka_df.selectExpr(
        "offset AS msg_offset",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        "timestamp AS sent_at",
    )


def open_topic(uri: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port/name``, otherwise a ``FolderTopic``.

    Spark source options can be passed as a query string, such as ``?maxFilesPerTrigger=100``.
    """
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    if location.startswith("kafka://"):
        servers, name = location.removeprefix("kafka://").rsplit("/", 1)
        return KafkaTopic(servers, name, options)
    return FolderTopic(location, options)


def publish(
    messages: DataFrame, topic: Topic, order: Sequence[str] = ("msg_key",)
) -> bool:
    """Publish messages and return True on success. Log delivery errors without failing the job."""
    try:
        topic.append(messages, order)
    except (PySparkException, Py4JJavaError, OSError) as error:
        logger.error("Messages were not delivered to %s: %s", topic, error)
        return False
    return True
