"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases found in a language's reference text. The phrase
count times the cost per phrase in bits estimates the cross entropy, and the language with the
lowest estimate is predicted. Each reference is stored as a suffix automaton that parses many texts
in one vectorised pass.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from threadtone.functions.sql import exprs
from threadtone.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    struct_array,
)
from threadtone.llm.corpus import sample_texts, with_struct_fields
from threadtone.llm.tasks import broadcast_model, make_text_udf
from threadtone.llm.words import ALPHABETIC_TABLE, SPACE_BYTE, as_bytes, to_lowercase

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_SAMPLE_PER_REFERENCE = 8
_SAMPLE_GROWTH = 8
_PASSAGE_WORDS = 6
# Texts are parsed in parallel lanes of this size; each lane starts a new phrase in every language.
_LANE_BYTES = 256
# Pads the end of a lane; this byte never occurs in valid UTF-8.
_PADDING = 0xFF
_LETTER_PATTERN = regex.compile(r"\p{L}")


class SuffixAutomaton:
    """A transition table that matches a reference's substrings and marks greedy phrase boundaries.

    Each entry is twice the next state's row offset, plus one if the symbol starts a new phrase.
    """

    def __init__(self, reference: bytes):
        alphabet = sorted(set(reference) - {_PADDING})
        self.columns = np.zeros(256, dtype=np.uint8)
        self.columns[[*alphabet, _PADDING]] = np.arange(1, len(alphabet) + 2)
        self.phrase_bits = math.log2(len(reference)) + 8

        # An unknown symbol counts as its own phrase and leads to an extra state with no edges.
        edges = [*_suffix_edges(self.columns[list(reference)].tolist()), {}]
        width = len(alphabet) + 2
        unknown_state = len(edges) - 1
        restart = [
            edges[0].get(symbol, unknown_state) * width * 2 + 1
            for symbol in range(width)
        ]
        table = np.tile(np.array(restart, dtype=np.int32), (len(edges), 1))
        table[:, -1] = np.arange(len(edges)) * width * 2
        for state, targets in enumerate(edges):
            for symbol, target in targets.items():
                table[state, symbol] = target * width * 2
        self.table = table.ravel()
        self.start = unknown_state * width

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each lane (a column of bytes)."""
        states = np.full(lanes.shape[1], self.start)
        phrase_counts = np.zeros(lanes.shape[1], dtype=np.int32)
        for symbols in lanes:
            entries = self.table.take(states + self.columns.take(symbols))
            phrase_counts += entries & 1
            states = entries >> 1
        return phrase_counts


def _suffix_edges(symbols: list[int]) -> list[dict[int, int]]:
    """Build each state's transitions using the online algorithm of Blumer et al. (1985)."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and edges[state].setdefault(symbol, last) == last:
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol], state = clone, suffix_links[state]
    return edges


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with one suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.array([*self.automata, UNDETERMINED], dtype=object)
        label_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        has_letters = [
            bool(_LETTER_PATTERN.search(text.decode(errors="ignore")))
            for text in as_bytes(texts)
        ]
        if self.automata and any(has_letters):
            bits = self.code_lengths(texts.filter(has_letters))
            label_ids[has_letters] = bits.argmin(axis=0)
            # Scale the softmax so that a difference of one phrase doubles or halves the odds.
            temperature = np.mean(
                [automaton.phrase_bits for automaton in self.automata.values()]
            )
            scores[has_letters] = 1 / np.exp2(
                (bits.min(axis=0) - bits) / temperature
            ).sum(axis=0)
        return struct_array(
            lang_pred=pa.array(labels[label_ids], pa.string()), score=scores
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits, with one row per language."""
        normalised = _normalise_texts(texts)
        lane_counts = np.array([-(-len(text) // _LANE_BYTES) for text in normalised])
        padded = b"".join(
            text + bytes([_PADDING]) * (-len(text) % _LANE_BYTES) for text in normalised
        )
        lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        text_ids = lengths_to_segment_ids(lane_counts)
        return np.array(
            [
                automaton.phrase_bits
                * np.bincount(text_ids, automaton.count_phrases(lanes))
                for automaton in self.automata.values()
            ]
        )


def fit_languages(
    train_df: DataFrame, reference_bytes: int = 32 << 10, sample_rows: int = 500
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null value or no letters.

    Each language gets a reference of up to ``reference_bytes``, regardless of the other labels.
    It is built from a sample of that language's distinct texts, capped at eight times that size.
    The sample starts at ``sample_rows`` texts and grows while it is too small to fill the
    reference. The model uses eight bytes per reference byte per distinct byte value. Raises
    ``ValueError`` if there are more than 512 languages.
    """
    if sample_rows < 1:
        raise ValueError("The sample must start with at least one text.")
    train_df = train_df.selectExpr("string(lang) AS lang", "text").filter(
        "lang IS NOT NULL"
    )
    num_langs = train_df.select("lang").distinct().count()
    if num_langs > MAX_LANGUAGES:
        raise ValueError(f"{num_langs} different labels are too many to be languages.")
    references = _sample_references(train_df, reference_bytes, sample_rows)
    return LanguageModel(
        {
            lang: SuffixAutomaton(text)
            for lang, text in sorted(references.items())
            if text.strip()
        }
    )


def _sample_references(
    train_df: DataFrame, max_bytes: int, max_rows: int
) -> dict[str, bytes]:
    """Sample up to ``max_bytes`` of distinct passages per language, raising ``max_rows`` as needed."""
    # Split texts longer than a reference into chunks that are sampled independently.
    chunks_sql = f"regexp_extract_all(text, '(?s).{{1,{max_bytes // 4 + 1}}}', 0)"
    chunk_cols = exprs(
        text=f"explode(IF(octet_length(text) > {max_bytes}, {chunks_sql}, array(text)))"
    )
    sample = sample_texts(
        train_df.select("lang", *chunk_cols),
        max_rows,
        max_bytes * _SAMPLE_PER_REFERENCE,
        by=("lang",),
    ).toArrow()

    langs = sample["lang"].to_pylist()
    passages = defaultdict(set)
    for lang, text in zip(langs, _normalise_texts(sample["text"].combine_chunks())):
        passages[lang].update(map(b" ".join, batched(text.split(), _PASSAGE_WORDS)))
    references = {
        lang: b" ".join([b"", *sorted(sorted(lang_passages), key=zlib.crc32), b""])[
            :max_bytes
        ]
        for lang, lang_passages in passages.items()
    }
    counts = Counter(langs)
    if underfilled := [
        lang
        for lang in counts
        if counts[lang] >= max_rows and len(references[lang]) < max_bytes
    ]:
        underfilled_df = train_df.filter(train_df["lang"].isin(underfilled))
        references |= _sample_references(
            underfilled_df, max_bytes, max_rows * _SAMPLE_GROWTH
        )
    return references


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on each row's ``text``.

    Ties are broken by language name. Null texts, texts without letters, and all texts under an
    empty model get ``und`` with score 0. Long texts are not truncated, duplicate rows get identical
    results, empty input gives empty output, and existing columns with the same names are
    overwritten. No shuffle is required.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    predict_udf = make_text_udf(
        lambda texts: model_bc.value.predict(texts), "lang_pred string, score double"
    )
    return with_struct_fields(docs, predict_udf("text"))


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts, remove digits and punctuation, and leave one space around each word."""
    encoded = as_bytes(to_lowercase(texts))
    offsets = lengths_to_offsets([len(text) + 2 for text in encoded])
    joined = b"".join(b" %b " % text for text in encoded)
    data = np.frombuffer(joined.translate(ALPHABETIC_TABLE), np.uint8)
    keep_mask = data != SPACE_BYTE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    return [
        data[a:b].compress(keep_mask[a:b]).tobytes()
        for a, b in zip(offsets, offsets[1:])
    ]
