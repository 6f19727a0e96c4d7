"""Detect non-English videos."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadtone.functions.sql import exprs
from threadtone.functions.text import has_letters, is_mostly_non_ascii

LANGUAGE = "en"

# Additive aggregates over ``with_script``, so any finer grain can be rolled up to the video level.
SCRIPT_COUNTS = {
    "comment_count": "count(*)",
    "worded_count": "count_if(is_worded)",
    "foreign_count": "count_if(is_foreign)",
}


def with_script(comments: DataFrame) -> DataFrame:
    """Add ``is_worded`` (the text has letters) and ``is_foreign`` (most letters are non-ASCII)."""
    return comments.select(
        "*",
        *exprs(is_worded=has_letters("text"), is_foreign=is_mostly_non_ascii("text")),
    )


def script_counts(comments: DataFrame) -> DataFrame:
    """Compute the ``SCRIPT_COUNTS`` aggregates for each video."""
    return with_script(comments).groupBy("video_id").agg(*exprs(**SCRIPT_COUNTS))


def flag_excluded_videos(counts_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Flag non-English videos as ``excluded`` by declared language, falling back to comments."""
    language_expr = "nullif(lower(trim(substring_index(audio_language, '-', 1))), '')"
    languages_df = headers_df.select(
        "video_id", *exprs(declared_language=language_expr)
    )
    excluded_expr = (
        f"coalesce(declared_language != '{LANGUAGE}', 2 * foreign_count > worded_count)"
    )
    return (
        counts_df.groupBy("video_id")
        .agg(*exprs(**{name: f"sum({name})" for name in SCRIPT_COUNTS}))
        .join(languages_df, "video_id", "left")
        .selectExpr(
            "video_id",
            "declared_language",
            *SCRIPT_COUNTS,
            f"{excluded_expr} AS excluded",
        )
    )
