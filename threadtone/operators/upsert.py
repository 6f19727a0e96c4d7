"""Upsert comment versions into the comment table.

A comment takes its original attributes from its first version, and its counts and cleaned text
from its latest version. An edit therefore updates ``cleaned_text`` but leaves ``text`` and any
existing analysis unchanged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from threadtone.functions.sql import exprs
from threadtone.functions.text import clean_text
from threadtone.operators.analysis import ANALYSIS_COLUMNS

FIRST_VERSION_COLUMNS = ("video_id", "category", "author", "text", "published_at")
LAST_VERSION_COLUMNS = ("like_count", "reply_count", "updated_at")

POSITION_TYPE = "struct<feed: string, file_name: string, places: array<bigint>>"


def with_position(
    versions: DataFrame, feed: str, sequence_sql: str, file_name_expr: str = "''"
) -> DataFrame:
    """Add ``position``, which orders a feed's versions by file name, then by ``sequence_sql``.

    A feed is one batch load or one stream. Rows store their source positions, so upserts within a
    feed are idempotent and tolerate out-of-order delivery.
    """
    position = struct(lit(feed), expr(file_name_expr), expr(f"array({sequence_sql})"))
    return versions.withColumn("position", position.cast(POSITION_TYPE))


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merge each comment's first and last version by ``position`` into one row, as in an initial load."""
    earliest_expr = f"min_by(struct({', '.join(FIRST_VERSION_COLUMNS)}, position AS first_position), position)"
    latest_expr = (
        f"max_by(struct({', '.join(LAST_VERSION_COLUMNS)}, text, position), position)"
    )
    return (
        versions.groupBy("comment_id")
        .agg(*exprs(earliest=earliest_expr, latest=latest_expr))
        .selectExpr(
            "comment_id",
            "earliest.*",
            *(f"latest.{name}" for name in LAST_VERSION_COLUMNS),
            f"{clean_text('latest.text')} AS cleaned_text",
            "latest.position AS last_position",
        )
    )


def compute_upserts(
    target_df: DataFrame,
    source_df: DataFrame,
    loaded_at: datetime,
    only_differences: bool = False,
) -> DataFrame:
    """Return the rows to insert or update, given ``source_df`` from ``merge_versions``.

    ``only_differences`` skips rows where only the ingestion timestamp and position would change,
    which suits a feed that arrives in a single batch.
    """
    existing_df = target_df.selectExpr("comment_id", "struct(*) AS old")
    joined_df = source_df.join(existing_df, "comment_id", "left").withColumns(
        {
            "loaded_at": lit(loaded_at),
            "is_first": expr(
                """old IS NULL OR (first_position.feed <=> old.first_position.feed
                                   AND first_position < old.first_position)"""
            ),
            "is_last": expr(
                """last_position.feed IS DISTINCT FROM old.last_position.feed
                   OR last_position > old.last_position"""
            ),
        }
    )
    earliest_cols = (*FIRST_VERSION_COLUMNS, "first_position")
    latest_cols = (*LAST_VERSION_COLUMNS, "cleaned_text", "last_position")
    unchanged_condition = " AND ".join(
        f"{name} <=> old.{name}" for name in (*LAST_VERSION_COLUMNS, "cleaned_text")
    )
    update_condition = (
        f"is_last AND NOT ({unchanged_condition})" if only_differences else "is_last"
    )
    return joined_df.filter(f"is_first OR {update_condition}").selectExpr(
        "comment_id",
        *(f"IF(is_first, {name}, old.{name}) AS {name}" for name in earliest_cols),
        *(f"IF(is_last, {name}, old.{name}) AS {name}" for name in latest_cols),
        *(f"IF(is_first, NULL, old.{name}) AS {name}" for name in ANALYSIS_COLUMNS),
        "IF(old IS NULL, loaded_at, old.processed_at) AS processed_at",
        "loaded_at AS ingested_at",
    )
