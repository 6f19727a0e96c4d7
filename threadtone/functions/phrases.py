"""Key-phrase extraction (RAKE), based on Rose et al. (2010), "Automatic keyword extraction"."""

from __future__ import annotations

from threadtone.functions.scores import rounded_sum
from threadtone.functions.sql import let, literals
from threadtone.functions.text import count_char

MIN_WORDS, MAX_WORDS = 2, 4
MIN_LENGTH = 5
PHRASES_PER_COMMENT = 5

# Filler phrases dropped during extraction because they say nothing about the subject.
EXTRACTION_FILLERS = (
    "look like",
    "looks like",
    "feel like",
    "feels like",
    "seem like",
    "seems like",
    "sound like",
    "sounds like",
    "really like",
    "pretty much",
)
# Filler phrases excluded from reports even if they were stored.
REPORT_FILLERS = (
    "look like",
    "looks like",
    "feel like",
    "feels like",
    "seem like",
    "seems like",
    "sound like",
    "sounds like",
    "kinda like",
    "kind like",
    "sorta like",
    "sort like",
    "really like",
    "thats like",
    "going like",
    "walks like",
    "really cool",
    "really good",
    "really nice",
    "thats pretty",
)


def mark_phrase_boundaries(words: str, stop_entries: str) -> str:
    """Join words with spaces, putting '#' at both ends and in place of stop words and breaks.

    ``words`` comes from ``tokenize_with_breaks``; ``stop_entries`` is a parallel array that is
    non-null at stop words.
    """
    marked = f"transform({words}, (word, i) -> IF(word = '' OR {stop_entries}[i] IS NOT NULL, '#', word))"
    return f"concat_ws(' ', '#', {marked}, '#')"


def candidate_phrases(
    marked_text: str, min_words: int = 1, max_words: int | None = None
) -> str:
    """Extract whole phrases within the word count limits from ``mark_phrase_boundaries`` output."""
    quantifier = f"{{{min_words - 1},{max_words - 1 if max_words else ''}}}"
    return f"regexp_extract_all({marked_text}, '# ([^# ]++(?: [^# ]++){quantifier}+)(?= #)', 1)"


def word_count(phrase: str) -> str:
    """Count the words in a phrase, assuming they are separated by single spaces."""
    return f"({count_char(' ', phrase)} + 1)"


def noise_rules(phrase: str) -> dict[str, str]:
    """Return named predicates that reject a candidate even if its word count is valid."""
    return {
        "filler": f"{phrase} IN ({literals(EXTRACTION_FILLERS)})",
        "too_short": f"length({phrase}) < {MIN_LENGTH}",
        "digits": rf"{phrase} NOT RLIKE r'[^\p{{Nd}} ]'",
    }


def ranked(marked_text: str) -> str:
    """Return the top distinct candidates as (``phrase_score``, ``phrase``) structs, best first."""
    is_duplicate = "i > 0 AND it.phrase = scored[i - 1].phrase"
    is_excluded = " OR ".join([is_duplicate, *noise_rules("it.phrase").values()])
    return let(
        runs=candidate_phrases(marked_text, MIN_WORDS, MAX_WORDS),
        scored=f"sort_array({_score_phrases('runs')}, false)",
        result=f"slice(filter(scored, (it, i) -> NOT ({is_excluded})), 1, {PHRASES_PER_COMMENT})",
    )


def _score_phrases(candidates: str) -> str:
    """Score each candidate phrase as the sum of its word scores.

    A word's score is the mean word count of the candidates it occurs in. Most comments have no
    repeated words, so an n-word phrase simply scores n squared. The rest use sort-based grouping,
    which keeps long texts at O(n log n).
    """
    all_words_unique = let(
        used=f"split(concat_ws(' ', {candidates}), ' ')",
        result="size(used) = size(array_distinct(used))",
    )
    fast_path_scores = f"""transform({candidates}, run ->
        struct(pow({word_count("run")}, 2) AS phrase_score, run AS phrase))"""

    occurrences = f"""flatten(transform({candidates}, (run, run_no) -> transform(split(run, ' '), word ->
        struct(word AS word, run_no AS run_no, {word_count("run")} AS span))))"""
    word_scores = let(
        mean_span="aggregate(alike, 0, (total, use) -> total + use.span) / size(alike)",
        result="transform(alike, use -> struct(use.run_no AS run_no, mean_span AS score))",
    )
    contributions = f"flatten(transform({_group_by_key(occurrences, 'word')}, alike -> {word_scores}))"
    summed_scores = f"""transform({_group_by_key(contributions, "run_no")}, parts -> struct(
        {rounded_sum("parts", "part", "part.score")} AS phrase_score,
        {candidates}[parts[0].run_no] AS phrase))"""
    return f"IF(size({candidates}) < 2 OR {all_words_unique}, {fast_path_scores}, {summed_scores})"


def _group_by_key(structs: str, key: str) -> str:
    """Group an array of structs into sub-arrays by ``key``, which must be their first field."""
    return let(
        ordered=f"sort_array({structs})",
        bounds=f"""filter(sequence(0, size(ordered)), i ->
            i = 0 OR i = size(ordered) OR ordered[i].{key} != ordered[i - 1].{key})""",
        result="""transform(slice(bounds, 2, size(bounds) - 1), (stop, group_no) ->
            transform(sequence(bounds[group_no], stop - 1), i -> ordered[i]))""",
    )


def is_reportable(phrase: str) -> str:
    """Check whether a stored phrase has multiple words, is long enough and is not a filler."""
    return f"""(length({phrase}) >= {MIN_LENGTH} AND contains(trim({phrase}), ' ')
                AND lower(trim({phrase})) NOT IN ({literals(REPORT_FILLERS)}))"""


def parse_stored_phrases(json_text: str) -> str:
    """Parse a stored JSON array of phrases; null if it is missing, malformed or not an array."""
    return f"from_json({json_text}, 'array<string>')"
