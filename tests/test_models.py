"""Tests for scoring with user-supplied models, using the sample classifier and synthetic models."""

import math
import struct
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from tests.builders import write_landing_tables, stored
from tests.support import assert_same_rows, collect_by_key, run_duckdb_query, rows
from threadtone.learning.models import CLASSES
from threadtone.plans.analysis import analyse_comments
from threadtone.plans.learning import model_comparison, model_scoring
from threadtone.plans.statements import statement

onnxruntime = pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")


def make_stub_model() -> SimpleNamespace:
    """Return a stub model that parses the three class probabilities from the end of each text."""

    def predict(texts):
        return [[float(word) for word in text.split()[-3:]] for text in texts]

    return SimpleNamespace(batch_size=8, load=lambda: predict)


@pytest.fixture(scope="module")
def scored(spark, samples) -> dict:
    return collect_by_key(model_scoring(spark, samples / "sf0.01"), "comment_id")


def test_sample_model_beats_majority_baseline(samples, scored):
    query = f"SELECT comment_id, verdict FROM ({statement('judged_comments')})"
    labels = dict(run_duckdb_query(query, samples / "sf0.01")[1])
    num_correct = sum(
        scored[key]["sentiment_label"] == label for key, label in labels.items()
    )
    assert (num_correct - max(Counter(labels.values()).values())) / len(labels) >= 0.25


def test_batched_scores_match_per_window_inference(samples, scored):
    files = dict(run_duckdb_query("FROM sentiment_model", samples / "sf0.01")[1])
    session = onnxruntime.InferenceSession(files["model.onnx"])
    tokenizer = tokenizers.Tokenizer.from_str(files["tokenizer.json"].decode())

    def predict_proba(window: list[int]) -> np.ndarray:
        ids = np.array([[2, *window, 3]])
        exp_logits = np.exp(
            session.run(None, {"input_ids": ids, "attention_mask": ids * 0 + 1})[0][0]
        )
        return exp_logits / exp_logits.sum()

    clean_text_sql = statement("clean_text")
    query = (
        f"SELECT length(cleaned_text), comment_id, cleaned_text FROM ({clean_text_sql})"
    )
    by_length = run_duckdb_query(query, samples / "sf0.01")[1]
    for _, key, text in by_length[500::50] + by_length[-5:]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        windows = [ids[start : start + 126] for start in range(0, len(ids), 126)]
        mean_probs = np.average(
            [*map(predict_proba, windows)], axis=0, weights=[*map(len, windows)]
        )
        assert scored[key]["sentiment_score"] == pytest.approx(
            mean_probs[2] - mean_probs[0], abs=2e-4
        )
        assert scored[key]["sentiment_label"] == CLASSES[mean_probs.argmax()]
    assert len(windows) > 2


def test_scoring_raises_when_model_is_missing(spark, awkward_dir):
    with pytest.raises(FileNotFoundError, match="sentiment_model"):
        model_scoring(spark, awkward_dir)


def test_scores_only_pending_comments_and_leaves_failures_pending(spark, tmp_path):
    texts = {"a": "0.1 0.3 0.6", "b": "0.4 0.6 0", "c": None, "d": "great"}
    comments = [
        *(stored(*pair) for pair in texts.items()),
        stored("e", "bad 0 0 1", video_id="w"),
    ]
    data_dir = write_landing_tables(tmp_path / "landed", stored_comments=comments)
    state_dir = tmp_path / "state"
    columns = ("comment_id", "sentiment_label", "sentiment_score")
    model_rows = [("a", "positive", 0.5), ("b", "neutral", -0.4), ("c", "neutral", 0.0)]
    rule_rows = [("d", "positive", 0.6249), ("e", "negative", -0.5423)]

    analyse_comments(spark, data_dir, state_dir, video_id="w")
    scored_df = model_scoring(spark, data_dir, state_dir, make_stub_model())
    assert rows(scored_df, *columns) == [*model_rows, ("d", None, None), rule_rows[1]]
    assert (
        rows(analyse_comments(spark, data_dir, state_dir), *columns)
        == model_rows + rule_rows
    )


def test_model_comparison_matches_hand_computed_metrics(spark, tmp_path):
    cases = [("a", "good 0 0 1", "positive"), ("a", "good 1 0 0", "positive")]
    cases += [("b", "meh 1 0 0", "negative")] * 4
    cases += [
        (None, "bad 1 0 0", None),
        ("All", "bad 0 1 0", "positive"),
        ("c", None, None),
    ]
    comments = [
        stored(f"c{n}", text, category=category)
        for n, (category, text, _) in enumerate(cases)
    ]
    reviews = [
        {"comment_id": f"c{n}", "manual_label": case[2]} for n, case in enumerate(cases)
    ]
    data_dir = write_landing_tables(
        tmp_path / "landed", stored_comments=comments, manual_reviews=reviews
    )
    assert_same_rows(
        rows(model_comparison(spark, data_dir, tmp_path / "state", make_stub_model())),
        [
            ("All", 9, 6, 0.0, -500 / 9, 7, 1, 1, 4, 3 / math.sqrt(5), "undecided"),
            ("a", 2, 1, 100.0, 0.0, 2, 1, 1, 0, -1.0, "undecided"),
            ("b", 4, 4, 0.0, -100.0, 4, 0, 0, 4, 2.0, "model"),
            ("c", 1, 0, 0.0, 0.0, 0, 0, 0, 0, None, "undecided"),
        ],
    )
    assert not (tmp_path / "state").exists()


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    def encode_varint(number: int) -> bytes:
        high_bits, low_bits = divmod(number, 128)
        return (
            bytes([low_bits | 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            value = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
    return encoded


def build_onnx_classifier(logits_by_token: list[tuple[float, float]]) -> bytes:
    """Build a two-class ONNX model that sums the per-token logits of each text."""
    float32, int64, attr_int, attr_ints = 1, 7, 2, 7
    flat_logits = [logit for pair in logits_by_token for logit in pair]
    packed = struct.pack(f"<{len(flat_logits)}f", *flat_logits)
    table = encode_protobuf(
        (1, len(logits_by_token)), (1, 2), (2, float32), (8, "table"), (9, packed)
    )
    gather = encode_protobuf((1, "table"), (1, "input_ids"), (2, "each"), (4, "Gather"))
    axes = encode_protobuf((1, "axes"), (8, 1), (20, attr_ints))
    keepdims = encode_protobuf((1, "keepdims"), (3, 0), (20, attr_int))
    reduce_sum = encode_protobuf(
        (1, "each"), (2, "logits"), (4, "ReduceSum"), (5, axes), (5, keepdims)
    )

    def encode_value_info(name: str, element_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    io_fields = (11, encode_value_info("input_ids", int64)), (
        12,
        encode_value_info("logits", float32),
    )
    graph = encode_protobuf(
        (1, gather), (1, reduce_sum), (2, "toy"), (5, table), *io_fields
    )
    return encode_protobuf((1, 7), (7, graph), (8, encode_protobuf((2, 11))))


def test_onnx_classifier_does_not_truncate_long_texts(spark, tmp_path):
    model_dir = tmp_path / "toy_classifier"
    model_dir.mkdir()
    (model_dir / "model.onnx").write_bytes(
        build_onnx_classifier([(0, 0), (0, 2), (2, 0)])
    )
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "gut": 1, "mal": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    texts = {"a": "gut", "b": "muy mal mal", "c": "so " * 1023 + "gut", "d": ""}
    data_dir = write_landing_tables(
        tmp_path / "landed", stored_comments=[stored(*pair) for pair in texts.items()]
    )
    expected = {"a": math.tanh(1), "b": -math.tanh(2), "c": math.tanh(1) / 2, "d": 0}
    actual = rows(
        model_scoring(spark, data_dir, model=str(model_dir)),
        "comment_id",
        "sentiment_score",
    )
    assert dict(actual) == pytest.approx(expected, abs=1e-4)
