"""Strict parsing, validation and serialisation of comment records.

A *record* is a struct that holds a comment's fields as raw strings. Documents, messages and API
pages are all converted to typed rows using the same rules.
"""

from __future__ import annotations

from collections.abc import Callable

from threadtone.functions.sql import first_matching_condition, let

RECORD_FIELDS = (
    "comment_id string, video_id string, category string, author string, text string, "
    "like_count string, reply_count string, published_at string, updated_at string"
)

UNREADABLE = "unreadable"

_STRICT_JSON_OPTIONS = (
    "map('columnNameOfCorruptRecord', 'corrupt', "
    "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Matches the end of a field name followed by a numeric value that is not a plain integer.
_NON_CANONICAL_NUMBER_PATTERN = (
    r'("(?<=\w")\s*+:\s*+)'
    r"((?=-0|-?\d++[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=[\s,}])"
)


def parse_json_object(text: str, fields: str) -> str:
    """Parse the DDL ``fields`` from ``text``; null unless it is exactly one valid JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the text
    is parsed in an array between two sentinels, which must both stay in position. Each sentinel is
    the text's own hash, which the text cannot contain and therefore cannot forge.

    Spark reformats numbers with a fraction or exponent when reading them as strings, so they are
    quoted first to preserve their original form.
    """
    sentinel = """'{"_seal":"', seal, '"}'"""
    quoted = f"""regexp_replace({text}, r'{_NON_CANONICAL_NUMBER_PATTERN}', '$1"$2"')"""
    envelope = f"""concat('{{"content":[', {sentinel}, ',', {quoted}, ',', {sentinel}, ']}}')"""
    schema = f"content array<struct<{fields}, _seal string>>, corrupt string"
    is_valid = """parsed.corrupt IS NULL AND size(parsed.content) = 3
        AND get(parsed.content, 0)._seal = seal AND get(parsed.content, 2)._seal = seal"""
    return let(
        seal=f"md5({text})",
        parsed=f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})",
        result=f"IF({is_valid}, parsed.content[1], NULL)",
    )


def to_json_object(fields: str) -> str:
    """Serialise comma-separated columns to a JSON object, including null fields."""
    return f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"


def comment_json() -> str:
    """Serialise a fetched comment to the JSON format used in messages and documents."""
    return to_json_object(
        "comment_id, video_id, category, author, text, like_count, published_at, reply_count"
    )


def integer(text: str, sql_type: str = "int") -> str:
    """Parse an integer string; null if it is malformed or overflows ``sql_type``."""
    return rf"IF({text} RLIKE r'\A-?\d+\z', try_cast({text} AS {sql_type}), NULL)"


def utc_time(text: str) -> str:
    """Parse a ``YYYY-MM-DDThh:mm:ssZ`` string as a timestamp; null if it is invalid."""
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
    return f"IF({text} RLIKE r'{pattern}', try_cast({text} AS timestamp), NULL)"


def rejection_reason(record: str, video_id: str) -> str:
    """Return the name of the first invalid field, or null if the record is valid."""

    def is_malformed(value: str, parse: Callable[[str], str]) -> str:
        return f"{value} IS NOT NULL AND {parse(value)} IS NULL"

    return first_matching_condition(
        {
            "video_id": f"{video_id} IS NULL",
            "comment_id": f"{record}.comment_id IS NULL",
            "author": f"{record}.author IS NULL",
            "like_count": f"{integer(f'{record}.like_count')} IS NULL",
            "reply_count": is_malformed(f"{record}.reply_count", integer),
            "published_at": f"{utc_time(f'{record}.published_at')} IS NULL",
            "updated_at": is_malformed(f"{record}.updated_at", utc_time),
        }
    )


def typed_fields(record: str, video_id: str, category: str) -> dict[str, str]:
    """Map each field name to its expression, with casts and defaults applied."""
    return {
        "comment_id": f"{record}.comment_id",
        "video_id": video_id,
        "category": category,
        "author": f"{record}.author",
        "text": f"coalesce({record}.text, '')",
        "like_count": integer(f"{record}.like_count"),
        "reply_count": f"coalesce({integer(f'{record}.reply_count')}, 0)",
        "published_at": utc_time(f"{record}.published_at"),
        "updated_at": utc_time(f"{record}.updated_at"),
    }
