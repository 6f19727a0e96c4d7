"""Detect promotional and bot comments, and the bot rings that post them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadtone.functions.sql import exprs, evaluate_once
from threadtone.functions.text import normalise_text
from threadtone.operators.components import connected_components
from threadtone.operators.joins import join_lookup
from threadtone.runtime import checkpoint

LINK_MARKERS = ("http://", "https://", "www.")
MIN_REPEAT_LENGTH = 20
MIN_REPEATS = 3


def _with_fingerprint(comments: DataFrame) -> DataFrame:
    """Add the text digest and flags used by the spam rules, to avoid shuffling the full text."""
    has_link_expr = " OR ".join(
        f"contains(_form, '{marker}')" for marker in LINK_MARKERS
    )
    return comments.selectExpr(
        "*", f"{evaluate_once(normalise_text('text'))} AS _form"
    ).selectExpr(
        "* EXCEPT (_form)",
        "unhex(sha2(_form, 256)) AS digest",
        f"length(_form) >= {MIN_REPEAT_LENGTH} AS is_long",
        f"{has_link_expr} AS has_link",
    )


def _aggregate_spam_posts(fingerprinted_df: DataFrame) -> DataFrame:
    """Return one row per author and spam text, with its ``copies`` count and ``is_repeat`` flag."""
    return (
        fingerprinted_df.filter("author IS NOT NULL AND (is_long OR has_link)")
        .groupBy("author", "digest", "is_long", "has_link")
        .agg(
            *exprs(
                copies="count(*)", is_repeat=f"is_long AND count(*) >= {MIN_REPEATS}"
            )
        )
        .filter("has_link OR is_repeat")
        .drop("is_long", "has_link")
    )


def with_spam_flags(comments: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add ``has_link``, ``is_repeat`` (a long text repeated by the same author) and ``is_spam``.

    Text is never checkpointed, so the input is scanned twice with ``keep_text`` and once without.
    """
    output_cols = [name for name in comments.columns if keep_text or name != "text"]
    fingerprinted_df = _with_fingerprint(comments).select(
        *output_cols, "digest", "is_long", "has_link"
    )
    fingerprinted_df = fingerprinted_df if keep_text else checkpoint(fingerprinted_df)
    repeats = (
        _aggregate_spam_posts(fingerprinted_df).filter("is_repeat").drop("is_repeat")
    )
    return join_lookup(
        fingerprinted_df, repeats, ["author", "digest"], "comment_id", "left"
    ).selectExpr(
        *output_cols,
        "has_link",
        "copies IS NOT NULL AS is_repeat",
        "has_link OR copies IS NOT NULL AS is_spam",
    )


def find_bot_rings(comments: DataFrame) -> DataFrame:
    """Assign each spam author to a ring: a connected component of accounts sharing spam texts.

    The authors of a text are linked to a hub, ``min(author)``, rather than pairwise, so the number
    of edges grows linearly with the number of accounts that posted it.
    """
    spam_posts = checkpoint(_aggregate_spam_posts(_with_fingerprint(comments)))
    hubs = spam_posts.groupBy("digest").agg(
        *exprs(hub="min(author)", authors="count(*)")
    )
    edges = join_lookup(spam_posts, hubs.filter("authors > 1"), ["digest"], "author")
    components = connected_components(edges, "author", "hub").withColumnRenamed(
        "node", "author"
    )
    members = checkpoint(
        spam_posts.groupBy("author")
        .agg(*exprs(spam_count="sum(copies)"))
        .join(components, "author", "left")
        .selectExpr("author", "coalesce(root, author) AS ring_id", "spam_count")
    )
    rings = members.groupBy("ring_id").agg(
        *exprs(ring_size="count(*)", ring_spam_count="sum(spam_count)")
    )
    return join_lookup(members, rings, ["ring_id"], "author").select(
        "author", "ring_id", "ring_size", "spam_count", "ring_spam_count"
    )
