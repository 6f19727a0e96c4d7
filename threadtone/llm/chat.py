"""Build training conversations from reply trees using only Spark's built-in functions.

Root-to-leaf paths are enumerated by pointer doubling, using self-joins on the parent-child edges.
The branches of each tree are ranked by score, and only the selected ones are joined to their text.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Every ``<|`` in a role or text is
escaped with a trailing backslash so that content cannot be mistaken for a control token. A newline
in a role is escaped as ``<|n``. Both escapes are lossless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from threadtone.functions.sql import exprs, let
from threadtone.runtime import checkpoint

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_BRANCH_KEY = ["conv_id", "branch"]


def format_reply_trees(
    messages: DataFrame, branches: int | None = 1, trained: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` of each reply tree, or all branches if ``None``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``.
    Rows sharing an ID are deduplicated to the minimum (role, text). Other columns are ignored, and
    empty input gives empty output. The loss mask covers the turns of the ``trained`` role.
    See ``best_paths`` and ``format_paths`` for details.
    """
    contents = messages.groupBy("conv_id", "message_id").agg(
        *exprs(said="min(struct(role, text))")
    )
    return format_paths(
        best_paths(messages, branches),
        contents.select("conv_id", "message_id", "said.*"),
        trained,
    )


def format_transcripts(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """Format linear conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Every row is a turn, including duplicates. Null turn numbers sort last, and ties are broken by
    role and text. Rows with a null ``conv_id`` are dropped, other columns are ignored, and empty
    input gives empty output.
    """
    sort_order = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    turn_number = row_number().over(Window.partitionBy("conv_id").orderBy(*sort_order))
    messages = turns.select("conv_id", turn_number.alias("message_id"), "role", "text")
    turn_counts = turns.groupBy("conv_id").agg(*exprs(turns="int(count(*))"))
    edges = turn_counts.select(
        "conv_id", *exprs(message_id="explode(sequence(1, turns))")
    )
    edges = edges.select("*", *exprs(parent_id="nullif(message_id - 1, 0)", score="0D"))

    # A linear path contains messages 1 to n, so its positions fit in one array indexed by message.
    # Joining on conv_id alone reuses the window's partitioning and avoids reshuffling the text.
    positions = exprs(
        positions="sort_array(collect_list(struct(message_id, position))).position"
    )
    paths = best_paths(edges).groupBy(*_BRANCH_KEY, "branch_score").agg(*positions)
    path_messages = messages.join(paths, "conv_id")
    return _render(
        path_messages.withColumn("position", expr("positions[message_id - 1]")), trained
    )


def best_paths(edges: DataFrame, branches: int | None = 1) -> DataFrame:
    """Select the top-scoring paths of each tree and return one row per message on each path.

    Rows include ``branch`` (1-based), ``branch_score`` and ``position``. A branch's score is the
    mean of its messages' non-null scores. Unscored branches rank last, and ties go to the lower
    leaf ID. A message with a null or missing parent is a root. Rows with a null ``conv_id`` or
    ``message_id`` are dropped, as are messages in a cycle and their descendants. Rows sharing an
    ID are deduplicated using the minimum parent ID and maximum score.
    """
    valid_edges = edges.filter("conv_id IS NOT NULL AND message_id IS NOT NULL")
    nodes = valid_edges.groupBy("conv_id", col("message_id").alias("node")).agg(
        *exprs(ancestor="min(parent_id)", score="max(nanvl(double(score), NULL))")
    )
    nodes = checkpoint(nodes)
    path_nodes = checkpoint(_find_ancestors(nodes).join(nodes, ["conv_id", "node"]))

    paths = path_nodes.groupBy("conv_id", "leaf").agg(
        *exprs(
            length="count(*)",
            nodes="count(DISTINCT node)",
            branch_score="round(avg(score), 9)",
        )
    )
    score_window = Window.partitionBy("conv_id").orderBy(
        desc_nulls_last("branch_score"), "leaf"
    )
    ranked = paths.filter("length = nodes").withColumn(
        "branch", row_number().over(score_window)
    )
    selected = ranked if branches is None else ranked.filter(col("branch") <= branches)
    return path_nodes.join(selected, ["conv_id", "leaf"]).select(
        *_BRANCH_KEY,
        "branch_score",
        *exprs(position="length - distance", message_id="node"),
    )


def _find_ancestors(nodes: DataFrame) -> DataFrame:
    """Pair each ``leaf`` with every ``node`` on its path to the root and their ``distance``.

    Pointer doubling takes log2(depth) iterations. At the start of each, ``paths`` covers distances
    below ``stride`` and ``jumps`` points to the ancestors exactly ``stride`` levels up. Both sides
    of each join are read from checkpoints, so Spark can split partitions skewed by nodes with many
    replies.
    """
    join_keys = ["conv_id", "node"]
    jumps = nodes.filter("ancestor IS NOT NULL").select(*join_keys, "ancestor")
    parents = jumps.selectExpr("conv_id", "ancestor AS node").distinct()
    leaves = nodes.join(parents, join_keys, "left_anti")
    paths = checkpoint(leaves.select(*join_keys, *exprs(leaf="node", distance="0L")))
    max_tree_size = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0

    # A path longer than its tree's message count must contain a cycle, so stop following it.
    stride = 1
    while stride <= max_tree_size and not jumps.isEmpty():
        # Include the jumps, marked by a null distance, so the same join also doubles their length.
        jump_targets = jumps.selectExpr("conv_id", "ancestor AS node", "node AS leaf")
        paths_and_jumps = paths.unionByName(jump_targets, allowMissingColumns=True)
        extended = checkpoint(
            paths_and_jumps.join(jumps, join_keys).selectExpr(
                "conv_id",
                "ancestor AS node",
                "leaf",
                f"distance + {stride} AS distance",
            )
        )
        paths = paths.union(extended.filter("distance IS NOT NULL"))
        jumps = extended.filter("distance IS NULL").selectExpr(
            "conv_id", "leaf AS node", "node AS ancestor"
        )
        stride *= 2
    return paths


def format_paths(
    paths: DataFrame, messages: DataFrame, trained: str = "assistant"
) -> DataFrame:
    """Return one row per path with ``n_turns``, the ``formatted`` conversation and ``loss_spans``.

    Each span locates the escaped text of one turn of the ``trained`` role: ``start`` (0-based) and
    ``chars`` in code points, ``offset`` and ``bytes`` in UTF-8 bytes. A null role or text is
    treated as empty. Each path is a single output value, so one task assembles it regardless of
    its length.
    """
    contents = messages.select("conv_id", "message_id", "role", "text")
    return _render(paths.join(contents, ["conv_id", "message_id"]), trained)


def _render(path_messages: DataFrame, trained: str) -> DataFrame:
    role = f"""replace({_escape("coalesce(role, '')")}, '\\n', '<|n')"""
    parts = exprs(
        head=f"concat('{TURN_START}', {role}, '\\n')",
        body=_escape("coalesce(text, '')"),
    )
    is_trained = (col("role") == trained).alias("is_trained")
    turns = path_messages.select(
        *_BRANCH_KEY, "branch_score", "position", is_trained, *parts
    ).withColumn("turn", concat("head", "body", lit(f"{TURN_END}\n")))

    def body_offset_sql(length_fn: str) -> str:
        running_total = f"sum({length_fn}(turn)) OVER (PARTITION BY conv_id, branch ORDER BY position)"
        return f"{running_total} - {length_fn}(turn) + {length_fn}(head)"

    span_fields = exprs(
        start=body_offset_sql("length"),
        chars="length(body)",
        offset=body_offset_sql("octet_length"),
        bytes="octet_length(body)",
    )
    turns_with_spans = turns.withColumn(
        "span", when(col("is_trained"), struct(*span_fields))
    )
    return turns_with_spans.groupBy(*_BRANCH_KEY, "branch_score").agg(
        *exprs(
            n_turns="count(*)",
            formatted="array_join(sort_array(collect_list(struct(position, turn))).turn, '')",
            loss_spans="sort_array(collect_list(span))",
        )
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Parse ``formatted`` into (role, text) ``turns`` and extract its spans as ``loss_text``."""
    content = f"substring(turn, {len(TURN_START) + 1})"
    role = f"replace(substring_index({content}, '\\n', 1), '<|n', '\\n')"
    text = "substring(turn, instr(turn, '\\n') + 1)"
    turns = f"""transform(filter(split(formatted, r'\\Q{TURN_END}\\E\\n'), turn -> turn != ''),
        turn -> struct({_unescape(role)} AS role, {_unescape(text)} AS text))"""
    span_text = _unescape(
        "string(substring(encoded, int(span.offset) + 1, span.bytes))"
    )
    loss_text = let(
        encoded="binary(formatted)",
        result=f"array_join(transform(loss_spans, span -> {span_text}), '')",
    )
    return conversations.withColumns(
        {"turns": expr(turns), "loss_text": expr(loss_text)}
    )


def _escape(text: str) -> str:
    return f"replace({text}, '<|', '<|\\\\')"


def _unescape(text: str) -> str:
    return f"replace({text}, '<|\\\\', '<|')"
