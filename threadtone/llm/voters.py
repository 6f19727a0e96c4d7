"""Toxicity labeling functions (voters): seed lexicons, lexicons mined from labels, and regexes.

Each lexicon produces three votes: any hit, multiple hits, and high hit density. A *term* is the
hash of a word or of its byte prefix, which serves as a language-agnostic stem.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from threadtone.functions.sql import exprs
from threadtone.llm.arrays import (
    count_by_segment,
    lengths_to_segment_ids,
    search,
    truncate_hashes,
)
from threadtone.llm.tasks import map_texts
from threadtone.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, to_lowercase
from threadtone.operators.joins import join_lookup
from threadtone.runtime import checkpoint

# Abusive English words, by category.
LEXICONS = {
    "insults": """bastard buffoon clown coward creep cretin dimwit dumb dumbass fool fools freak
        halfwit idiot idiotic idiots imbecile jackass jerk loser losers lowlife moron moronic
        morons nitwit scumbag stupid twit""",
    "contempt": """despicable disgrace disgusting filth filthy garbage hideous parasite parasites
        pathetic repulsive revolting scum subhuman trash ugly useless vermin vile worthless""",
    "profanity": """arse asshole assholes bitch bitches bollocks bullshit crap damn dickhead
        douchebag fuck fucked fucker fucking goddamn piss prick shit shitty wanker""",
    "violence": """behead choke exterminate kill kys lynch murder punch slaughter stab strangle
        torture""",
}
# Phrases and writing styles associated with abuse, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |nothing but |just )?(?:an? |so )?"
    r"(?:idiot|moron|stupid|loser|pathetic|worthless|disgusting|dumb|fool|joke)",
    "threat": r"(?i)\b(?:(?:kill|hang|shoot) yourself|(?:will|gonna) (?:kill|hurt|find|destroy) you"
    r"|hope you (?:die|rot|burn)|go to hell|shut up|nobody (?:likes|wants) you)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[$*]{2}hole"
    r"|[1!]d[i1!][o0]t|id[1!][o0]t|idi0t|m0r[o0]n|stup[1!]d|l0ser)",
    "shouting": r"[A-Z]{3,}[!?]* [A-Z]{3,}[!?]* [A-Z]{3,}!",
}

VOTES_PER_LEXICON = ("any", "several", "dense")
_DENSITY_THRESHOLD = 0.01
_STEM_BYTES = (4, 5, 6, 7)
_FILTER_SLOTS = 1 << 18

# A mined term must appear in at least two toxic texts, have this fraction of its occurrences in
# toxic texts, and pass a log-likelihood ratio test. Occurrence counts are capped per text.
_MIN_PRECISION = 0.75
_MIN_EVIDENCE = 7.0
_USES_PER_TEXT = 3
_MIN_SUPPORT = 7


class Lexicon:
    """A set of terms with a hash prefilter that rejects most non-members in a single lookup."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(np.asarray(terms, dtype=np.uint64))
        self._may_hold = np.zeros(_FILTER_SLOTS, dtype=bool)
        self._may_hold[self.terms % _FILTER_SLOTS] = True

    @classmethod
    def of_words(cls, words: str) -> Lexicon:
        return cls(truncate_hashes(tokenize_words(pa.array([words])).hashes()))

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Return the indices of the ``terms`` that are in the lexicon."""
        candidates = np.flatnonzero(
            self._may_hold[(terms & (_FILTER_SLOTS - 1)).view(np.int64)]
        )
        return candidates[search(self.terms, terms[candidates]) >= 0]


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(to_lowercase(texts), ALPHANUMERIC_TABLE)


def _extract_terms(
    words: TokenizedTexts, hashes: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word indices, hashes) for whole words and for each stem length."""
    return [(np.arange(len(hashes)), hashes), *map(words.stems, _STEM_BYTES)]


def _find_lexicon_hits(
    words: TokenizedTexts, hashes: np.ndarray, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and term of every lexicon hit."""
    hit_indices, hit_terms = [], []
    for word_indices, terms in _extract_terms(words, hashes):
        terms = truncate_hashes(terms)
        hits = lexicon.find(terms)
        hit_indices.append(word_indices[hits])
        hit_terms.append(terms[hits])
    return np.concatenate(hit_indices), np.concatenate(hit_terms)


@dataclass
class VoterEnsemble:
    """An ensemble of lexicon and regex voters. Each votes 1 for toxic or 0 to abstain."""

    lexicons: Mapping[str, Lexicon]
    patterns: Mapping[str, str]

    def __post_init__(self):
        self._all = Lexicon(
            np.concatenate([lexicon.terms for lexicon in self.lexicons.values()])
        )

    @property
    def voters(self) -> list[str]:
        lexicon_voters = [
            f"{name}_{rule}" for rule in VOTES_PER_LEXICON for name in self.lexicons
        ]
        return [*lexicon_voters, *self.patterns]

    def count_hits(self, words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        """Count the words of each text (rows) that are in each lexicon (columns)."""
        word_indices, terms = _find_lexicon_hits(words, hashes, self._all)
        hits = [
            np.unique(word_indices[lexicon.find(terms)])
            for lexicon in self.lexicons.values()
        ]
        return np.transpose(
            [np.diff(np.searchsorted(indices, words.bounds)) for indices in hits]
        )

    def match_patterns(self, texts: pa.Array) -> np.ndarray:
        """Return whether each text (rows) matches each pattern (columns)."""
        matches = np.zeros((len(texts), len(self.patterns)), dtype=bool)
        if self.patterns:
            combined_regex = "|".join(
                f"(?:{pattern})" for pattern in self.patterns.values()
            )
            rows = np.flatnonzero(
                pc.match_substring_regex(texts, combined_regex).fill_null(False)
            )
            for column, pattern in enumerate(self.patterns.values()):
                matches[rows, column] = pc.match_substring_regex(
                    texts.take(rows), pattern
                )
        return matches

    def vote(
        self, hits: np.ndarray, word_counts: np.ndarray, matches: np.ndarray
    ) -> np.ndarray:
        """Return one row of votes per text, with columns in the order of ``voters``."""
        is_dense = hits > _DENSITY_THRESHOLD * word_counts[:, None]
        return np.hstack([hits > 0, hits > 1, is_dense, matches]).astype(np.int64)


def mine_lexicons(labelled_df: DataFrame, max_terms: int) -> dict[str, Lexicon]:
    """Mine lexicons of terms that predict toxicity from the ``text`` and ``label`` of all rows.

    A rare, harmless word looks toxic if it appears in a heavily duplicated toxic text. Each toxic
    text therefore credits only its highest-scoring term, and those terms form the ``leading``
    lexicon. Uncredited terms form the ``supporting`` lexicon if they appear in many toxic texts
    and no clean ones.

    ``max_terms`` limits only the final lexicons. Leading terms take priority, and within each
    lexicon terms are ranked by the number of distinct toxic texts that contain them.
    """
    class_counts = dict(labelled_df.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return {"leading": Lexicon([]), "supporting": Lexicon([])}
    base_rate = class_counts[1] / (class_counts[0] + class_counts[1])

    count_cols = ("toxic_texts", "clean_texts", "toxic_uses", "uses")
    schema = ", ".join(f"{name} bigint" for name in ("term", *count_cols))
    counts_by_term = map_texts(labelled_df, _count_terms, schema).groupBy("term")
    totals_df = counts_by_term.agg(*(F.sum(name).alias(name) for name in count_cols))
    precision = "(toxic_uses / uses)"
    llr_expr = f"""toxic_uses * ln({precision} / {base_rate}D)
        + coalesce((uses - toxic_uses) * ln((1 - {precision}) / {1 - base_rate}D), 0)"""
    high_precision_df = totals_df.where(
        f"toxic_texts > 1 AND {precision} >= {max(_MIN_PRECISION, base_rate)}D"
    )
    candidates_df = high_precision_df.select("*", *exprs(evidence=llr_expr)).where(
        f"evidence > {_MIN_EVIDENCE}"
    )
    candidates_df = checkpoint(candidates_df)

    credited_df = candidates_df.join(
        _compute_term_credits(labelled_df.where("label = 1"), candidates_df), "term"
    )
    selected_df = credited_df.withColumn("leads", expr("credit > clean_texts")).where(
        f"leads OR (clean_texts = 0 AND toxic_texts >= {_MIN_SUPPORT})"
    )
    ranked_df = selected_df.orderBy(
        *map(desc, ("leads", "distinct_texts", "evidence")), "term"
    )
    top_pdf = ranked_df.limit(max_terms).toPandas()
    terms = top_pdf["term"].to_numpy(np.uint64)
    is_leading = top_pdf["leads"].to_numpy(bool)
    return {
        "leading": Lexicon(terms[is_leading]),
        "supporting": Lexicon(terms[~is_leading]),
    }


def _compute_term_credits(toxic_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Count each candidate's ``distinct_texts`` and ``credit`` (rows where it scores highest)."""
    texts_df = toxic_df.groupBy("text").agg(
        *exprs(copies="count(*)", content="xxhash64(text)")
    )
    terms_df = map_texts(
        texts_df, _distinct_terms, "content bigint, copies bigint, term bigint"
    )
    hits_df = checkpoint(
        join_lookup(
            terms_df, candidates_df.select("term", "evidence"), ["term"], "content"
        )
    )
    top_term_df = hits_df.groupBy("content", "copies").agg(
        *exprs(term="min_by(term, struct(-evidence, term))")
    )
    credits_df = top_term_df.groupBy("term").agg(*exprs(credit="sum(copies)"))
    doc_freq_df = hits_df.groupBy("term").agg(*exprs(distinct_texts="count(*)"))
    return doc_freq_df.join(credits_df, "term", "left").fillna(0, "credit")


def _term_frequencies(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the distinct (text index, term) pairs and their counts."""
    words = tokenize_words(texts)
    word_indices, hashes = map(
        np.concatenate, zip(*_extract_terms(words, words.hashes()))
    )
    return count_by_segment(lengths_to_segment_ids(words.counts)[word_indices], hashes)


def _count_terms(rows: pa.RecordBatch) -> dict:
    text_indices, terms, freqs = _term_frequencies(rows["text"])
    is_toxic = rows["label"].to_numpy()[text_indices]
    freqs = np.minimum(freqs, _USES_PER_TEXT)
    counts = dict(
        toxic_texts=is_toxic,
        clean_texts=1 - is_toxic,
        toxic_uses=is_toxic * freqs,
        uses=freqs,
    )
    encoded = pa.array(terms.view(np.int64)).dictionary_encode()
    return {"term": encoded.dictionary} | {
        name: np.bincount(encoded.indices, weights).astype(np.int64)
        for name, weights in counts.items()
    }


def _distinct_terms(rows: pa.RecordBatch) -> dict:
    text_indices, terms, _ = _term_frequencies(rows["text"])
    text_metadata = {
        name: rows[name].take(text_indices) for name in ("content", "copies")
    }
    return text_metadata | {"term": terms.view(np.int64)}
