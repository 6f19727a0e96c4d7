"""Pure-Python reference implementations of sentiment scoring and key phrase extraction."""

import math
import re
import string
from collections import defaultdict
from statistics import mean

from threadtone.functions.phrases import EXTRACTION_FILLERS


def score(text: str | None, lexicon: list[dict]) -> float:
    text = text or ""
    tokens = [
        token
        for raw_token in text.split()
        if (token := raw_token.strip(string.punctuation))
    ]
    lower_tokens = [token.lower() for token in tokens]
    entry_by_token = {entry["token"]: entry for entry in lexicon}
    entries = [entry_by_token.get(token, {}) for token in lower_tokens]
    mixed_case = not all(token.isupper() for token in tokens)
    but_index = lower_tokens.index("but") if "but" in lower_tokens else None

    total = 0.0
    for i, entry in enumerate(entries):
        if not entry.get("valence"):
            continue
        intensity = abs(entry["valence"]) + (
            0.733 if mixed_case and tokens[i].isupper() else 0
        )
        factor = math.copysign(1, entry["valence"])
        for damping, prev_entry in zip(
            (1, 0.95, 0.9), reversed(entries[max(i - 3, 0) : i])
        ):
            intensity += damping * (prev_entry.get("boost") or 0)
            factor *= -0.74 if prev_entry.get("negates") else 1
        if but_index is not None and i != but_index:
            factor *= 0.5 if i < but_index else 1.5
        total += intensity * factor

    total = round(total, 9)
    if total:
        question_marks = text.count("?")
        emphasis = 0.292 * min(text.count("!"), 4)
        emphasis += (
            0.96
            if question_marks > 3
            else 0.18 * question_marks if question_marks > 1 else 0
        )
        total += math.copysign(emphasis, total)
    return round(total / math.sqrt(total * total + 15), 4)


def phrases(text: str | None, stop_words: set[str]) -> list[str]:
    candidates = [[]]
    for word, _ in re.findall(r"(\w+)|(\S)", (text or "").lower()):
        if word and word not in stop_words:
            candidates[-1].append(word)
        else:
            candidates.append([])
    candidates = [words for words in candidates if 2 <= len(words) <= 4]

    phrase_lengths = defaultdict(list)
    for words in candidates:
        for word in words:
            phrase_lengths[word].append(len(words))
    word_scores = {word: mean(lengths) for word, lengths in phrase_lengths.items()}
    scored_phrases = {
        (round(sum(word_scores[word] for word in words), 9), " ".join(words))
        for words in candidates
    }
    return [
        phrase
        for _, phrase in sorted(scored_phrases, reverse=True)
        if phrase not in EXTRACTION_FILLERS
        and len(phrase) >= 5
        and not phrase.replace(" ", "").isdecimal()
    ][:5]
