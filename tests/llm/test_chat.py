"""Tests for chat formatting and parsing. All chat turns are synthetic."""

import random
from statistics import mean

from tests.llm.corpora import frame, collect_records, with_clashing_columns
from tests.support import physical_plan, rows
from threadtone.llm import chat

MESSAGE_SCHEMA = (
    "conv_id int, message_id int, parent_id int, score double, role string, text string"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def said(row):
    return [(turn["role"], turn["text"]) for turn in row["turns"]]


def test_top_branches_match_reference_tree_traversal(spark, as_if_large):
    rng = random.Random(11)
    messages = []
    expected = {}
    for conv_id, size in enumerate([1, 2, 9, 40, 120]):
        paths, scores = {}, [rng.randrange(3) for _ in range(size)]
        for node in range(size):
            parent = rng.choice([0, node - 1, rng.randrange(node)]) if node else None
            paths[node] = [*paths.get(parent, []), node]
            messages.append((conv_id, node, parent, scores[node], "user", str(node)))
        leaves = paths.keys() - {node for path in paths.values() for node in path[:-1]}
        ranked = sorted(
            (-mean(scores[n] for n in paths[leaf]), leaf) for leaf in leaves
        )
        for branch, (_, leaf) in enumerate(ranked[:3], 1):
            expected[conv_id, branch] = [("user", str(node)) for node in paths[leaf]]

    formatted_df = chat.format_reply_trees(
        frame(spark, messages, MESSAGE_SCHEMA), branches=3
    )
    actual = collect_records(chat.parse_conversations(formatted_df), "conv_id")
    assert {(row["conv_id"], row["branch"]): said(row) for row in actual} == expected


def test_best_paths_handles_orphans_cycles_duplicates_and_nulls(spark):
    edges = [
        (1, None, None),
        (2, 1, None),
        (3, 1, -5.0),
        (3, 1, -5.0),
        (4, 99, float("nan")),
    ]
    edges += [(5, 6, 9.0), (6, 5, 9.0), (7, 6, 9.0), (8, 8, 9.0), (None, 1, 9.0)]
    messages = [(1, *edge, "user", "") for edge in edges] + [
        (None, 1, None, 1.0, "user", "")
    ]
    messages += [(2, 1, 1, 1.0, "user", ""), (2, 2, 1, 1.0, "user", "")]
    paths_df = chat.best_paths(
        with_clashing_columns(frame(spark, messages, MESSAGE_SCHEMA)), branches=None
    )
    assert rows(paths_df, "conv_id", "branch", "position", "message_id") == [
        (1, 1, 1, 1),
        (1, 1, 2, 3),
        (1, 2, 1, 1),
        (1, 2, 2, 2),
        (1, 3, 1, 4),
    ]


def test_reply_tree_loss_mask_selects_trained_role(spark):
    messages = [(1, 1, None, 0.0, "asker", "why?"), (1, 2, 1, 1.0, "helper", "no idea")]
    messages += [(1, 3, 1, 2.0, "helper", "because")]
    formatted_df = chat.format_reply_trees(
        frame(spark, messages, MESSAGE_SCHEMA), trained="helper"
    )
    assert rows(chat.parse_conversations(formatted_df), "n_turns", "loss_text") == [
        (2, "because")
    ]


def test_transcript_round_trip_is_lossless(spark):
    rng = random.Random(12)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|",
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "assistant",
        "é",
        "🙂",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    transcripts = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(length)
        ]
        for length in [*range(1, 30), 64]
    ]
    transcripts.append([("user", "q" * 1_000_000), ("assistant", "🙂" * 500_000)])
    turns = [
        (n, 5 * i, *turn)
        for n, transcript in enumerate(transcripts)
        for i, turn in enumerate(transcript)
    ]
    parsed_df = chat.parse_conversations(
        chat.format_transcripts(frame(spark, turns, TURN_SCHEMA))
    )
    assert "Python" not in physical_plan(parsed_df)

    for row, transcript in zip(
        collect_records(parsed_df, "conv_id"), transcripts, strict=True
    ):
        answers = [text for role, text in transcript if role == "assistant"]
        assert said(row) == transcript and row["loss_text"] == "".join(answers)
        text = row["formatted"]
        assert (
            text.count(chat.TURN_START) == text.count(chat.TURN_END) == row["n_turns"]
        )
        span_texts = [
            text[span["start"] :][: span["chars"]] for span in row["loss_spans"]
        ]
        assert span_texts == [answer.replace("<|", "<|\\") for answer in answers]


def test_handles_tied_duplicate_and_null_turns(spark):
    turns = [
        (1, None, "user", "z"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    turns += [(1, 2, "assistant", "c")] * 2 + [(None, 0, "user", "lost")]
    input_df = with_clashing_columns(
        frame(spark, turns, TURN_SCHEMA), "score", "message_id", "branch"
    )
    (row,) = collect_records(
        chat.parse_conversations(chat.format_transcripts(input_df)), "conv_id"
    )
    assert [text for _, text in said(row)] == ["", "a", "b", "c", "c", "z"]
    assert row["formatted"].startswith(
        "<|im_start|>\n<|im_end|>\n<|im_start|>user\na<|im_end|>\n"
    )
    assert row["loss_text"] == "cc"


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.parse_conversations(
            chat.format_transcripts(frame(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
    assert chat.format_reply_trees(frame(spark, [], MESSAGE_SCHEMA)).collect() == []
