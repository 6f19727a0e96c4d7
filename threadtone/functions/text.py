"""Text cleaning, tokenization and character statistics."""

from __future__ import annotations

# Contents of regex character classes. SPACE covers Unicode whitespace plus the four
# ASCII information separators.
SPACE = r"\p{IsWhite_Space}\x1C-\x1F"
WORD = r"\p{L}\p{N}_"
ASCII_PUNCTUATION = r"\p{Punct}"

TITLE_LENGTH = 60


def clean_text(text: str) -> str:
    """Trim the text and collapse whitespace to single spaces; null becomes ''."""
    return f"coalesce(trim(regexp_replace({text}, r'[{SPACE}]+', ' ')), '')"


def normalise_text(text: str) -> str:
    """Lowercase the text and normalise its whitespace."""
    return f"lower({clean_text(text)})"


def words(text: str) -> str:
    """Extract lowercase words, defined as sequences of letters, numbers and underscores."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), r'[{WORD}]+', 0)"


def tokenize_with_breaks(text: str) -> str:
    """Tokenize like ``words``, but emit an empty string for each non-whitespace separator."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), r'([{WORD}]+)|[^{WORD}{SPACE}]+', 1)"


def tokens(text: str) -> str:
    """Split on whitespace and strip ASCII punctuation from token ends, preserving case."""
    edge_char = f"[^{SPACE}{ASCII_PUNCTUATION}]"
    return f"regexp_extract_all(coalesce({text}, ''), r'{edge_char}(?:[^{SPACE}]*{edge_char})?', 0)"


def count_char(char: str, text: str) -> str:
    """Count occurrences of the ASCII character ``char`` in the text."""
    return f"(octet_length({text}) - octet_length(replace({text}, '{char}')))"


def is_all_capitals(token: str) -> str:
    """Check whether the token has uppercase letters and no lowercase ones."""
    return rf"({token} NOT RLIKE r'\p{{Ll}}' AND {token} RLIKE r'\p{{Lu}}')"


def has_letters(text: str) -> str:
    """Check whether the text contains any Unicode letter."""
    return rf"coalesce({text} RLIKE r'\p{{L}}', false)"


def is_mostly_non_ascii(text: str) -> str:
    """Check whether more than half of the text's letters are non-ASCII."""
    letter_count = rf"length(regexp_replace({text}, r'\P{{L}}+', ''))"
    ascii_count = f"length(regexp_replace({text}, '[^A-Za-z]+', ''))"
    return f"IF(octet_length({text}) > length({text}), {letter_count} > 2 * {ascii_count}, false)"


def short_title(title: str, max_length: int = TITLE_LENGTH) -> str:
    """Truncate a title over ``max_length`` at the last space within the limit and append '...'."""
    truncated = rf"regexp_replace(left({title}, {max_length}), r' [^ ]*\z', '')"
    return f"IF(length({title}) <= {max_length}, {title}, concat({truncated}, '...'))"
