"""Message decoding and encoding. The malformed messages are synthetic test data."""

import json

from tests.builders import frame, make_message, record
from tests.support import collect_by_key, rows
from threadtone.sources import topic


def validate_messages(spark, payloads: list) -> list[dict]:
    messages_df = frame(
        spark, "comment_messages", [make_message(*pair) for pair in enumerate(payloads)]
    )
    return list(collect_by_key(topic.check(messages_df), "msg_offset").values())


def test_payload_must_be_single_well_formed_json_object(spark):
    valid_json = json.dumps(record("c"))
    malformed = [
        None,
        "",
        valid_json[:-1],
        valid_json + " x",
        valid_json + "}",
        valid_json + "]",
        valid_json + '],"x":[1',
        valid_json + '],"closed":true} junk',
        valid_json + ',{"_seal":"guess"}]} junk',
        valid_json + '],"content":[{},' + valid_json,
        valid_json[:-1] + ', "extra": 01.5}',
        valid_json[:-1] + ', "extra": 1.}',
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        valid_json[:-1] + ",}",
        valid_json[:-1] + ', "extra": NaN}',
        valid_json[:-1] + ', "extra": "raw\nbreak"}',
    ]
    reasons = [
        row["reason"]
        for row in validate_messages(spark, [f" \n{valid_json}\n", *malformed])
    ]
    assert reasons == [None] + ["unreadable"] * len(malformed)


def test_rejection_reason_is_first_invalid_field(spark):
    cases = [
        ({"video_id": None, "author": None}, "video_id"),
        ({"comment_id": None, "like_count": "x"}, "comment_id"),
        ({"author": None}, "author"),
        ({"author": "", "like_count": str(2**31 - 1)}, None),
        ({"like_count": 2**31}, "like_count"),
        ({"like_count": 5.0}, "like_count"),
        ({"like_count": "5\n"}, "like_count"),
        ({"reply_count": "1.2K", "published_at": None}, "reply_count"),
        ({"published_at": "2025-02-29T00:00:00Z"}, "published_at"),
        ({"published_at": "2025-08-01T24:00:00Z"}, "published_at"),
        ({"published_at": "2025-08-01T23:59:60Z"}, "published_at"),
        ({"published_at": "0000-01-01T00:00:00Z"}, "published_at"),
        ({"published_at": "2024-02-29T00:00:00Z", "updated_at": None}, None),
        ({"updated_at": "2025-08-01T00:00:00.5Z"}, "updated_at"),
    ]
    validated = validate_messages(spark, [record("c") | fields for fields, _ in cases])
    assert [row["reason"] for row in validated] == [reason for _, reason in cases]


def test_applies_defaults_and_coerces_numbers_to_strings(spark):
    (row,) = validate_messages(
        spark, [record(17, None, reply_count=None, like_count="-3", Author="other")]
    )
    fields = ("comment_id", "text", "reply_count", "like_count", "author")
    assert [row[name] for name in fields] == ["17", "", 0, -3, "ann"]


def test_numeric_literal_in_text_field_is_preserved_verbatim(spark):
    numbers = ["12345678.50", "1e3", "-0", "-0.0E-07"]
    json_like_text = 'says "a": 1.50, twice'
    payloads = [
        json.dumps(record("c", "?")).replace('"?"', number) for number in numbers
    ]
    validated = validate_messages(spark, [*payloads, record("c", json_like_text)])
    assert [row["text"] for row in validated] == [*numbers, json_like_text]


def encode_records(spark, *records: dict):
    schema = """comment_id string, video_id string, category string, author string, text string,
                like_count bigint, reply_count bigint, published_at string"""
    return topic.encode(spark.createDataFrame(list(records), schema))


def test_encoding_preserves_values_and_writes_explicit_nulls(spark):
    original = record("é", 'quote " and \x1f 😀\n', category=None, like_count=2**40)
    ((key, value),) = rows(topic.to_kafka(encode_records(spark, original)))
    assert (key.decode(), json.loads(value.decode())) == ("é", original)


def test_kafka_rows_decode_like_landing_table_messages(spark):
    sent_df = topic.to_kafka(encode_records(spark, record("c", "😀")))
    received_df = sent_df.selectExpr(
        "*", "7L AS offset", "current_timestamp() AS timestamp"
    )
    assert rows(topic.decode(topic.from_kafka(received_df)), "msg_offset", "text") == [
        (7, "😀")
    ]


def test_folder_topic_assigns_increasing_offsets(spark, tmp_path):
    folder_topic = topic.open_topic(str(tmp_path / "topic"))
    for comment_id in "zya":
        assert topic.publish(encode_records(spark, record(comment_id)), folder_topic)
    received = rows(
        topic.decode(spark.read.parquet(folder_topic.path)), "msg_offset", "comment_id"
    )
    assert [comment_id for _, comment_id in received] == list("zya")


def test_publish_assigns_ordered_offsets_and_partitions_by_key(
    spark, tmp_path, as_if_large
):
    folder_topic = topic.open_topic(str(tmp_path))
    versions = [record(f"c{n % 5}", like_count=n) for n in reversed(range(40))]
    topic.publish(encode_records(spark, *versions), folder_topic, order=["like_count"])
    received_df = topic.decode(
        folder_topic.read(spark).select("*", "_metadata.file_name")
    )
    assert rows(received_df, "msg_offset", "like_count") == [
        (n + 1, n) for n in range(40)
    ]
    assert len(set(rows(received_df, "comment_id", "file_name"))) == 5


def test_open_topic_parses_kafka_and_folder_uris():
    kafka = topic.open_topic(
        "kafka://one.test:9092,two.test:9092/comments?maxOffsetsPerTrigger=9"
    )
    assert (kafka.servers, kafka.name) == ("one.test:9092,two.test:9092", "comments")
    assert kafka.options == {"maxOffsetsPerTrigger": "9"}
    assert topic.open_topic("hdfs:///topic") == topic.FolderTopic("hdfs:///topic")
