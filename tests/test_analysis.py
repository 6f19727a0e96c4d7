import math
from random import Random

import pytest

from tests import awkward, brute_force
from tests.builders import LEXICON, STOP_WORDS, frame
from tests.support import evaluate, rows, create_text_df
from threadtone.functions.scores import label
from threadtone.operators.analysis import with_phrases, with_sentiment
from threadtone.operators.vocabulary import MAX_INLINE_WORDS, Vocabulary
from threadtone.project import Project
from threadtone.reports.phrases import explode_report_phrases

STOP_SET = {row["word"] for row in STOP_WORDS}


def score_texts(spark, texts, inline_words=MAX_INLINE_WORDS) -> dict:
    lexicon = Vocabulary.of_lexicon(
        frame(spark, "sentiment_lexicon", LEXICON), inline_words
    )
    return dict(
        rows(
            with_sentiment(create_text_df(spark, texts), lexicon),
            "text",
            "sentiment_score",
        )
    )


def phrases(spark, texts, inline_words=MAX_INLINE_WORDS) -> dict:
    stop_words = Vocabulary.of_words(
        frame(spark, "stop_words", STOP_WORDS), inline_words
    )
    return dict(rows(with_phrases(create_text_df(spark, texts), stop_words)))


def test_sentiment_scoring_rules(spark):
    valences = {
        None: 0,
        "nothing known!!!": 0,
        "very meh!": 0,
        "(good)": 1.9,
        "GOOD robot": 1.9 + 0.733,
        "GOOD ROBOT": 1.9,
        "GOOD 100": 1.9 + 0.733,
        "very very very very bad": -(2.5 + 0.293 * (1 + 0.95 + 0.9)),
        "slightly good": 1.9 - 0.293,
        "not a ... a good": 1.9 * -0.74,
        "not a a a good": 1.9,
        "isn't not good": 1.9 * 0.74**2,
        "good BUT bad but great": 0.5 * 1.9 + 1.5 * (-2.5 + 3.1),
        "great awful!!": 0,
        "bad!!!!!!": -(2.5 + 4 * 0.292),
        "good?": 1.9,
        "good???": 1.9 + 3 * 0.18,
        "good????": 1.9 + 0.96,
    }
    expected = {
        text: round(s / math.sqrt(s * s + 15), 4) for text, s in valences.items()
    }
    assert score_texts(spark, valences) == expected


def test_inlined_lexicon_is_safe_from_sql_injection(spark):
    # Synthetic tokens that attempt SQL injection.
    tokens = ["a'),b", 'a"b', "a\\b", "a${env:home}b", "a--b/*c"]
    lexicon_df = frame(
        spark, "sentiment_lexicon", [{"token": t, "valence": 1.0} for t in tokens]
    )
    scored_df = with_sentiment(
        create_text_df(spark, tokens), Vocabulary.of_lexicon(lexicon_df)
    )
    assert rows(scored_df, "sentiment_score") == [(0.25,)] * len(tokens)


def test_label_thresholds_are_inclusive(spark):
    cases = {
        "0.05": "positive",
        "0.0499": "neutral",
        "-0.0499": "neutral",
        "-0.05": "negative",
    }
    assert evaluate(spark, label("double(text)"), cases) == cases


def test_phrase_extraction_rules(spark):
    cases = {
        None: [],
        "Robot\n ARM is lone": ["robot arm"],
        "robot, arm 😀 knee": [],
        "one two three four five": [],
        "looks like. pretty much. 10 20. x y. ab cd. really cool": [
            "really cool",
            "ab cd",
        ],
        "left knee and left knee": ["left knee"],
        "zinc bolt, red arm, big red motor": ["big red motor", "red arm", "zinc bolt"],
        "zinc bolt, like cogs, really like gears": [
            "really like gears",
            "like cogs",
            "zinc bolt",
        ],
        ". ".join(f"part{n} no{n}" for n in range(7)): [
            f"part{n} no{n}" for n in (6, 5, 4, 3, 2)
        ],
    }
    assert phrases(spark, cases) == cases


@pytest.mark.parametrize(
    "inline_words", [MAX_INLINE_WORDS, 2], ids=["inline", "joined"]
)
def test_random_texts_match_brute_force(spark, as_if_large, inline_words):
    rng = Random(7)
    texts = [awkward.text(rng) for _ in range(1000)]
    expected_scores = {text: brute_force.score(text, LEXICON) for text in texts}
    expected_phrases = {text: brute_force.phrases(text, STOP_SET) for text in texts}
    assert score_texts(spark, texts, inline_words) == expected_scores
    assert phrases(spark, texts, inline_words) == expected_phrases


def test_sample_comments_match_brute_force(spark, samples):
    project = Project(spark, samples / "sf0.001")
    lexicon = project.landing.table("sentiment_lexicon").toArrow().to_pylist()
    stop_words = {word for (word,) in rows(project.landing.table("stop_words"))}
    for text, score, actual_phrases in rows(
        project.analysed(), "text", "sentiment_score", "phrases"
    ):
        assert score == brute_force.score(text, lexicon)
        assert actual_phrases == brute_force.phrases(text, stop_words)


def test_very_long_texts_are_not_truncated(spark):
    many_phrases = ", ".join(f"part{n % 5000} side{n % 7}" for n in range(50_000))
    long_phrase = "word " * 100_000
    texts = [
        f"{body}. good closing words here"
        for body in (many_phrases, long_phrase, "x" * 10**6)
    ]
    assert set(score_texts(spark, texts).values()) == {
        brute_force.score("good", LEXICON)
    }
    actual = phrases(spark, texts)
    assert [actual[text] for text in texts] == [
        brute_force.phrases(t, STOP_SET) for t in texts
    ]
    assert {ranked_phrases[0] for ranked_phrases in actual.values()} == {
        "good closing words here"
    }


def test_reports_skip_malformed_lists_and_preserve_ranks(spark):
    # The stored values are deliberately malformed.
    stored = [
        '["Really Cool ", "lonely", null, "a b", "pretty much"]',
        "nope",
        '{"a": 1}',
        None,
    ]
    exploded_df = explode_report_phrases(create_text_df(spark, stored).toDF("phrases"))
    assert rows(exploded_df, "phrase_rank", "phrase") == [(5, "pretty much")]


def test_built_in_stop_words_cover_contractions(spark):
    texts_df = create_text_df(spark, ["The robot arm doesn't lift heavy boxes"])
    result_df = with_phrases(texts_df, Vocabulary.of_english_stop_words(spark))
    assert rows(result_df, "phrases") == [(["lift heavy boxes", "robot arm"],)]
