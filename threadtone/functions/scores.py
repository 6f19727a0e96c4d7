"""Sentiment scores and labels, based on the VADER rules of Hutto and Gilbert (ICWSM 2014)."""

from __future__ import annotations

from threadtone.functions.sql import let, percent
from threadtone.functions.text import count_char, is_all_capitals

LABELS = ("positive", "neutral", "negative")
LABEL_THRESHOLD = 0.05

# Weights from the published scoring rules.
CAPITALS_BONUS = 0.733
BOOST_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BONUS, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BONUSES = (0.0, 0.0, 0.36, 0.54, 0.96)  # for 0, 1, 2, 3 and 4+ question marks
NORMALISATION_ALPHA = 15

# Scores have four decimal places. Summing them as scaled integers is exact, so means do not depend
# on how rows are partitioned, and equal means compare as equal.
SCORE_SCALE = 10_000
SCALED_SCORE = f"bigint(rint(sentiment_score * {SCORE_SCALE}))"
MEAN_SCORE = f"avg({SCALED_SCORE}) / {SCORE_SCALE}"


def contextual_valence(tokens: str, lowercase_tokens: str, entries: str) -> str:
    """Sum token valences, adjusted for capitalisation, degree modifiers, negation and contrast.

    The arguments are three parallel arrays: the tokens, their lowercase forms, and their lexicon
    entries, which are null for out-of-vocabulary tokens.
    """
    caps_bonus = (
        f"IF(mixed_case AND {is_all_capitals(f'{tokens}[i]')}, {CAPITALS_BONUS}D, 0D)"
    )
    boost = " + ".join(
        f"coalesce(get({entries}, i - {distance}).boost, 0D) * {damping}D"
        for distance, damping in BOOST_BY_DISTANCE.items()
    )
    negation_count = " + ".join(
        f"IF(get({entries}, i - {distance}).negates, 1, 0)"
        for distance in BOOST_BY_DISTANCE
    )
    contrast = f"CASE WHEN i < but THEN {BEFORE_BUT}D WHEN i > but THEN {AFTER_BUT}D ELSE 1D END"
    valence = f"{entries}[i].valence"
    contribution = f"""
        signum({valence}) * (abs({valence}) + {caps_bonus} + ({boost}))
        * pow({NEGATION_FACTOR}D, {negation_count}) * {contrast}"""
    return let(
        mixed_case=f"exists({tokens}, token -> NOT {is_all_capitals('token')})",
        but=f"nullif(array_position({lowercase_tokens}, 'but'), 0) - 1",
        result=rounded_sum(valence_indices(entries), "i", contribution),
    )


def valence_indices(entries: str) -> str:
    """Return the indices of the lexicon entries with a non-null valence."""
    return f"filter(sequence(0, size({entries})), i -> get({entries}, i).valence IS NOT NULL)"


def rounded_sum(items: str, item: str, value: str) -> str:
    """Sum ``value`` for each ``item``, rounding to nine decimals so opposites cancel exactly."""
    return f"round(aggregate({items}, 0D, (total, {item}) -> total + {value}), 9)"


def apply_punctuation_emphasis(valence: str, text: str) -> str:
    """Increase the magnitude of a non-zero valence based on exclamation and question marks."""
    question_bonuses = f"array({', '.join(f'{bonus}D' for bonus in QUESTION_BONUSES)})"
    emphasis = f"""
        least({count_char("!", text)}, {MAX_EXCLAMATIONS}) * {EXCLAMATION_BONUS}D
        + {question_bonuses}[least({count_char("?", text)}, {len(QUESTION_BONUSES) - 1})]"""
    return let(
        plain=valence, result=f"IF(plain = 0, 0D, plain + signum(plain) * ({emphasis}))"
    )


def normalise_valence(valence: str) -> str:
    """Normalise a valence to a score between -1 and 1, rounded to four decimals."""
    return let(s=valence, result=f"round(s / sqrt(s * s + {NORMALISATION_ALPHA}), 4)")


def label(score: str, threshold: str = f"{LABEL_THRESHOLD}D") -> str:
    """Label a score 'positive' (>= ``threshold``), 'negative' (<= ``-threshold``) or 'neutral'."""
    return f"""CASE WHEN {score} >= {threshold} THEN 'positive'
                    WHEN {score} <= -({threshold}) THEN 'negative' ELSE 'neutral' END"""


def label_counts() -> dict[str, str]:
    """Return a comment count aggregate for each sentiment label, keyed by label."""
    return {name: f"count_if(sentiment_label = '{name}')" for name in LABELS}


def key_figures() -> dict[str, str]:
    """Return aggregates for the percentage of comments with each label and the mean score."""
    label_pcts = {
        f"{name}_pct": percent(count, "count(*)")
        for name, count in label_counts().items()
    }
    return label_pcts | {"avg_score": MEAN_SCORE}
