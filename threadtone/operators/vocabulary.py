"""Look up the words of each text in a vocabulary table."""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from threadtone.functions import text
from threadtone.functions.sql import constant, exprs, let, evaluate_once
from threadtone.operators.joins import join_lookup

MAX_INLINE_WORDS = 50_000
_WORDS_PER_BUCKET = 4


class Vocabulary:
    """A lookup table keyed by ``word``, whose other columns form a single entry per word.

    Tables of up to ``max_inline_words`` rows are inlined in the query plan as a constant, so texts
    are analysed without a shuffle. Larger tables fall back to a join.
    """

    def __init__(self, lookup_df: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self._entries = lookup_df.filter("word IS NOT NULL").selectExpr(
            "word", "struct(* EXCEPT (word)) AS entry"
        )
        self._inline_words = max_inline_words

    @classmethod
    def of_lexicon(
        cls, lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
    ) -> Vocabulary:
        """Build a sentiment vocabulary whose entries hold ``valence``, ``boost`` and ``negates``."""
        return cls(
            lexicon.selectExpr("token AS word", "valence", "boost", "negates"),
            max_inline_words,
        )

    @classmethod
    def of_words(
        cls, words: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
    ) -> Vocabulary:
        """Build a vocabulary from a word list, such as stop words. Duplicates are allowed."""
        return cls(words.selectExpr("word", "true AS listed"), max_inline_words)

    @classmethod
    def of_english_stop_words(cls, spark: SparkSession) -> Vocabulary:
        """Load Spark's English stop words, split at apostrophes to match text tokenisation."""
        stop_words_expr = constant(
            StopWordsRemover.loadDefaultStopWords("english"), "array<string>"
        )
        words_expr = text.words(f"concat_ws(' ', {stop_words_expr})")
        return cls.of_words(spark.sql(f"SELECT explode({words_expr}) AS word"))

    def compute(
        self, df: DataFrame, output_col: str, *, result: str, **bindings: str
    ) -> DataFrame:
        """Add ``output_col`` by evaluating ``result`` with ``bindings``, as in ``let``.

        The bindings must include ``words``, a non-null array. ``result`` can also reference
        ``entries``, which holds each word's entry, or null for an out-of-vocabulary word.
        """
        if self._entry_of_word:
            source_df = df
            entries_expr = f"transform(words, word -> {self._entry_of_word})"
        else:
            source_df = self._joined(df, let(**bindings, result="words"))
            entries_expr = "_entries"
        output_expr = evaluate_once(
            let(**bindings, entries=entries_expr, result=result)
        )
        return source_df.selectExpr("*", f"{output_expr} AS {output_col}").drop(
            "_entries"
        )

    @cached_property
    def _entry_of_word(self) -> str | None:
        """The inline SQL lookup for ``word``, or None if the table is too large to inline.

        Spark map lookups are linear scans, so words are hash-bucketed into many small maps. Many
        words share an entry, so the maps store only an index into the deduplicated entries.
        """
        hashed_df = self._entries.selectExpr("hash(word)", "word", "to_json(entry)")
        rows = hashed_df.limit(self._inline_words + 1).collect()
        if len(rows) > self._inline_words:
            return None
        mask = (1 << (len(rows) // _WORDS_PER_BUCKET).bit_length()) - 1
        buckets = [{} for _ in range(mask + 1)]
        entry_indices: dict[str, int] = {}
        for word_hash, word, entry in rows:
            buckets[word_hash & mask][word] = entry_indices.setdefault(
                entry, len(entry_indices)
            )

        entry_type = self._entries.schema["entry"].dataType.simpleString()
        entries_expr = constant(
            [json.loads(entry) for entry in entry_indices], f"array<{entry_type}>"
        )
        buckets_expr = constant(buckets, "array<map<string, int>>")
        return f"{entries_expr}[{buckets_expr}[hash(word) & {mask}][word]]"

    def _joined(self, df: DataFrame, words_expr: str) -> DataFrame:
        """Add ``_entries`` using joins, deduplicating texts before the lookup."""
        digest_expr = f"unhex(sha2(to_json({words_expr}), 256)) AS _digest"
        occurrences = (
            df.selectExpr(digest_expr, f"{words_expr} AS words")
            .distinct()
            .selectExpr("_digest", "posexplode_outer(words) AS (place, word)")
        )
        ordered_entries_expr = "sort_array(collect_list(struct(place, entry)) FILTER (WHERE place >= 0)).entry"
        entries_by_text = (
            join_lookup(
                occurrences, self._entries.distinct(), ["word"], "_digest", "left"
            )
            .groupBy("_digest")
            .agg(*exprs(_entries=ordered_entries_expr))
        )
        keyed_df = df.selectExpr("*", digest_expr)
        return join_lookup(keyed_df, entries_by_text, ["_digest"], "*").drop("_digest")
