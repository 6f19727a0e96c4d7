import sys

from tests.support import evaluate, rows
from threadtone.functions.text import (
    clean_text,
    is_mostly_non_ascii,
    short_title,
    tokens,
)


def test_whitespace_definition_matches_python_isspace(spark):
    char_expr = "decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32')"
    cleaned_expr = clean_text(f"concat('a', {char_expr}, {char_expr}, 'b')")
    code_points_df = spark.range(sys.maxunicode + 1).filter(
        "id NOT BETWEEN 55296 AND 57343"
    )
    actual = rows(code_points_df.filter(f"{cleaned_expr} = 'a b'"))
    assert actual == [
        (code,) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    ]


def test_clean_text_changes_only_whitespace(spark):
    zero_width_chars = "\N{ZERO WIDTH SPACE}\N{BYTE ORDER MARK}"
    cases = {
        None: "",
        " \t\xa0\n": "",
        "\x85A  <b>😀</b>\r\nb\x1f": "A <b>😀</b> b",
        f" {zero_width_chars} ": zero_width_chars,
    }
    assert evaluate(spark, clean_text("text"), cases) == cases
    assert evaluate(spark, clean_text(clean_text("text")), cases) == cases


def test_tokens_strips_only_leading_and_trailing_ascii_punctuation(spark):
    cases = {"(isn't) ... «so» a-b! x": ["isn't", "«so»", "a-b", "x"], None: []}
    assert evaluate(spark, tokens("text"), cases) == cases


def test_short_title_truncates_long_titles(spark):
    cases = {
        "x" * 60: "x" * 60,
        "😀" * 61: "😀" * 60 + "...",
        "a" * 55 + " cut inside": "a" * 55 + " cut...",
        "a" * 56 + " end more": "a" * 56 + "...",
        " " + "a" * 70: "...",
    }
    assert evaluate(spark, short_title("text"), cases) == cases


def test_is_mostly_non_ascii_counts_only_letters(spark):
    cases = {
        "мир ab": True,
        "мир abc": False,
        "😀😀😀 a": False,
        "123": False,
        None: False,
    }
    assert evaluate(spark, is_mostly_non_ascii("text"), cases) == cases
