"""From texts to the words that byte-pair encoding merges, as a ``tokenizer.json`` prescribes."""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from threadtone.llm.arrays import lengths_to_offsets, list_array
from threadtone.llm.words import as_bytes

# The built-in split pattern of the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
# Latin, basic Cyrillic, common punctuation, kana, and the oldest Han and Hangul blocks. Case,
# category and composition of other characters may depend on the Unicode version or their context.
_STABLE_UNICODE_RANGES = [
    (0x0000, 0x024F),
    (0x0400, 0x045F),
    (0x2010, 0x2027),
    (0x3001, 0x3002),
    (0x3041, 0x3094),
    (0x30A1, 0x30FE),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
]
_UNSTABLE_CHAR_PATTERN = re.compile(
    f"[^{''.join(f'{chr(a)}-{chr(b)}' for a, b in _STABLE_UNICODE_RANGES)}]"
)


def byte_alphabet() -> list[str]:
    """Return the character for each byte: itself if visible, otherwise one from U+0100 upwards."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


class Pretokenizer:
    """Splits texts into independently tokenizable *pieces*, and pieces into normalised words."""

    def __init__(self, config: dict):
        added_tokens = config.get("added_tokens") or []
        self.normalisers = _component_steps(config.get("normalizer"), "normalizers")
        unsupported_flags = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
            self.normalisers
        )
        if any(token.get(flag) for token in added_tokens for flag in unsupported_flags):
            raise ValueError(
                "Added tokens must be matched exactly as they are written."
            )
        if not all(map(_is_supported, self.normalisers)):
            raise ValueError(
                f"Not all of these normalisers are supported: {self.normalisers}"
            )

        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(map(str.encode, self.special_ids), key=len, reverse=True)
        self._specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._word = regex.compile(
            _word_pattern(_component_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        self._spaces = regex.compile(r"\s+")
        self._as_bytes = {ord(char): byte for byte, char in enumerate(byte_alphabet())}

        fallback_config = {
            name: config.get(name) for name in ("normalizer", "pre_tokenizer")
        }
        fallback_config["model"] = {"type": "BPE", "vocab": {}, "merges": []}
        self._unicode_tables = Tokenizer.from_str(json.dumps(fallback_config))

    def pieces(self, texts: pa.Array) -> pa.Array:
        """Split each text's bytes around special tokens and before spaces ending a whitespace run."""
        encoded = as_bytes(texts)
        text_offsets = lengths_to_offsets([len(text) for text in encoded])
        data = np.frombuffer(b"".join([*encoded, b" "]), np.uint8)
        is_boundary = np.append(
            (data[:-1] == ord(" ")) & ~_MAY_BEGIN_SPACE.take(data[1:]), True
        )
        is_boundary[text_offsets] = True
        for text, offset in zip(encoded, text_offsets):
            for token_match in self._specials.finditer(text):
                start, end = offset + token_match.span()
                is_boundary[start:end] = False
                is_boundary[[start, end]] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(piece_offsets.astype(np.int32)),
            pa.py_buffer(data),
        ]
        pieces = pa.Array.from_buffers(pa.binary(), len(piece_offsets) - 1, buffers)
        return list_array(np.searchsorted(piece_offsets, text_offsets), pieces)

    def words(self, piece: str) -> list[bytes]:
        """Normalise a piece and split it into UTF-8 encoded words.

        A vocabulary depends on the Unicode tables of the library that built it, so this falls back
        to ``tokenizers`` for pieces with characters on which Python's tables might differ.
        """
        if _UNSTABLE_CHAR_PATTERN.search(piece):
            tokenizer = self._unicode_tables
            piece = (
                tokenizer.normalizer.normalize_str(piece) if self.normalisers else piece
            )
            pretokens = tokenizer.pre_tokenizer.pre_tokenize_str(piece)
            return [
                word.translate(self._as_bytes).encode("latin-1")
                for word, _ in pretokens
            ]
        for step in self.normalisers:
            if step["type"] == "Lowercase":
                piece = piece.lower()
            elif step["type"] == "NFC":
                piece = unicodedata.normalize("NFC", piece)
            elif "  " in piece or not piece.isprintable():
                piece = self._spaces.sub(" ", piece)
        return [word.encode() for word in self._word.findall(piece)]


def _component_steps(component: dict | None, steps_key: str) -> list[dict]:
    if component is None:
        return []
    return component[steps_key] if component["type"] == "Sequence" else [component]


def _is_supported(normaliser: dict) -> bool:
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    return normaliser == collapse_whitespace or normaliser["type"] in (
        "NFC",
        "Lowercase",
    )


def _word_pattern(steps: list[dict]) -> str:
    """Return the word regex. A match may include a leading space, but must not span across one."""
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"These pre-tokenizers are not supported: {steps}")
