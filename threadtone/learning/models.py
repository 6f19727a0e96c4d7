"""Sentiment scoring with a pretrained model instead of the lexicon rules."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pandas_udf

from threadtone.runtime import pickle_module_by_value

CLASSES = ("negative", "neutral", "positive")
MAX_MODEL_BYTES = 1 << 30

# Takes a batch of texts and returns the probabilities of the three ``CLASSES`` for each.
PredictFn = Callable[[list[str]], Sequence[Sequence[float]]]

_NETWORK = "model.onnx"
_TOKENIZER = "tokenizer.json"
_CONFIG = "config.json"
_DEFAULT_MAX_TOKENS = 512
# Maps each supported model input to the corresponding field of the tokenizer's encoding.
_ENCODING_FIELDS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}

pickle_module_by_value(__name__)


class Model(Protocol):
    """A picklable model loader. Each task loads the model once."""

    batch_size: int

    def load(self) -> PredictFn:
        """Load the model and return its batch prediction function."""


@dataclass(frozen=True)
class OnnxModel:
    """A text classifier: ``model.onnx``, ``tokenizer.json`` and, optionally, ``config.json``.

    The configuration names each logit's class (``id2label``) and the longest input. Without it,
    two logits are negative and positive, three have neutral between them, and inputs have up to
    512 tokens. A longer text is scored whole, in windows that count by their number of tokens.
    """

    files: Broadcast
    batch_size: int = 64

    @classmethod
    def of(cls, files_df: DataFrame) -> OnnxModel:
        """Check the size of the model files (``file_name``, ``content``) and broadcast them."""
        files_df = files_df.where(col("file_name").isin(_NETWORK, _TOKENIZER, _CONFIG))
        if (files_df.agg(F.sum(length("content"))).first()[0] or 0) > MAX_MODEL_BYTES:
            raise ValueError("The model is too large to be sent to every executor.")
        contents = {row.file_name: bytes(row.content) for row in files_df.collect()}
        if missing := {_NETWORK, _TOKENIZER} - contents.keys():
            raise FileNotFoundError(f"The model lacks {' and '.join(sorted(missing))}.")
        return cls(files_df.sparkSession.sparkContext.broadcast(contents))

    def load(self) -> PredictFn:
        import onnxruntime
        from tokenizers import Tokenizer

        files = self.files.value
        config = json.loads(files.get(_CONFIG, "{}"))
        id_label_pairs = sorted(
            config.get("id2label", {}).items(), key=lambda pair: int(pair[0])
        )
        class_indices = [CLASSES.index(name.lower()) for _, name in id_label_pairs]
        tokenizer = Tokenizer.from_str(files[_TOKENIZER].decode())
        max_tokens = config.get("max_position_embeddings", _DEFAULT_MAX_TOKENS)
        tokenizer.enable_truncation(min(max_tokens, _DEFAULT_MAX_TOKENS))
        tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(files[_NETWORK], options)
        input_fields = {
            node.name: _ENCODING_FIELDS[node.name] for node in session.get_inputs()
        }

        def predict_windows(windows: tuple) -> np.ndarray:
            max_length = max(map(len, windows))
            for window in windows:
                window.pad(max_length, pad_id=config.get("pad_token_id") or 0)
            inputs = {
                name: np.array([getattr(window, field) for window in windows], np.int64)
                for name, field in input_fields.items()
            }
            logits = session.run(None, inputs)[0].astype(float)
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            columns = class_indices or np.linspace(
                0, 2, exp_logits.shape[1]
            ).round().astype(int)
            return (
                exp_logits
                @ np.eye(len(CLASSES))[columns]
                / exp_logits.sum(axis=1, keepdims=True)
            )

        def predict(texts: list[str]) -> np.ndarray:
            windows_per_text = [
                [first, *first.overflowing] for first in map(tokenizer.encode, texts)
            ]
            windows = [window for group in windows_per_text for window in group]
            weights = [
                [max(window.special_tokens_mask.count(0), 1)] for window in windows
            ]
            probs = np.concatenate(
                [predict_windows(batch) for batch in batched(windows, self.batch_size)]
            )
            sums = np.add.reduceat(
                probs * weights, np.cumsum([0, *map(len, windows_per_text)])[:-1]
            )
            return sums / sums.sum(axis=1, keepdims=True)

        return predict


def with_model_sentiment(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``sentiment_label`` (the most probable class) and ``sentiment_score``.

    The score is P(positive) - P(negative). Empty text is neutral with a score of 0.
    Both columns are null if inference fails for a text, so the comment remains pending.
    """

    @pandas_udf("sentiment_score double, sentiment_label string")
    def predict_sentiment(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = model.load()
        for texts in batches:
            # Deduplicate so each text is scored once, and sort by length to minimise padding.
            unique_texts = sorted(set(texts.dropna()) - {""}, key=lambda t: (len(t), t))
            predictions = {"": (0.0, "neutral")}
            for batch in batched(unique_texts, model.batch_size):
                predictions.update(
                    zip(
                        batch,
                        _predict_with_failure_isolation(predict, list(batch)),
                        strict=True,
                    )
                )
            results = [predictions[t] for t in texts.fillna("")]
            yield pd.DataFrame(results, columns=["sentiment_score", "sentiment_label"])

    scored_df = df.withColumn("_verdict", predict_sentiment.asNondeterministic()(text))
    return scored_df.selectExpr("* EXCEPT (_verdict)", "_verdict.*")


def _predict_with_failure_isolation(
    predict: PredictFn, texts: list[str]
) -> list[tuple]:
    try:
        probs = np.asarray(predict(texts), float)
        return [(round(row[2] - row[0], 4), CLASSES[row.argmax()]) for row in probs]
    except Exception:
        if len(texts) == 1:
            logging.getLogger(__name__).exception(
                "The model failed on a text; it stays pending."
            )
            return [(np.nan, None)]
    mid = len(texts) // 2
    return _predict_with_failure_isolation(
        predict, texts[:mid]
    ) + _predict_with_failure_isolation(predict, texts[mid:])
