"""Connected components of similar nodes within groups, without materialising all pairs.

Groups of any size are processed in *tiles* of bounded byte size. Each tile compares only nodes that
are not already known to be connected, and returns fewer links than it has nodes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadtone.functions.sql import exprs
from threadtone.llm.arrays import run_offsets
from threadtone.llm.tasks import ROW_BYTES, map_groups
from threadtone.operators.components import connected_components
from threadtone.operators.joins import join_groups
from threadtone.runtime import checkpoint

# Takes a batch of payloads and returns a function that flags the candidates similar to a given row.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_MIN_NODES_PER_BLOCK = 4


def link_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_bytes: int
) -> DataFrame:
    """Link similar nodes within each group and return the ``root`` of every non-root ``node``.

    ``members`` has ``group``, ``node`` and ``bytes``, the size of the node's ``payload`` in
    ``payloads``. A group larger than ``block_bytes`` is first partitioned into blocks by two
    independent hashes, which connects a large cluster of similar nodes in linear time. Nodes still
    outside the group's largest component are then compared with the whole group, so no link is
    missed.
    """
    members = members.withColumn("bytes", col("bytes") + ROW_BYTES)
    groups = members.groupBy("group").agg(
        *exprs(
            size="count(*)", blocks=_num_blocks("sum(bytes)", "count(*)", block_bytes)
        )
    )
    members = checkpoint(
        join_groups(members, groups.filter("size > 1"), ["group"], "node")
    )

    def find_links(tiles: DataFrame) -> DataFrame:
        rows = tiles.join(payloads, "node").selectExpr(
            "explode(tiles) AS tile", "label", "payload"
        )
        link_fn = partial(_spanning_links, matcher=matcher)
        return map_groups(rows, "tile", "payload", link_fn, "node bigint, root bigint")

    roots = connected_components(find_links(_diagonal_tiles(members)), "node", "root")
    remaining = _remaining_tiles(members.filter("blocks > 1"), roots, block_bytes)
    if remaining is None:
        return roots
    return connected_components(roots.union(find_links(remaining)), "node", "root")


def _num_blocks(bytes_sql: str, count_sql: str, block_bytes: int) -> str:
    """Build SQL for the block count, capped so very large nodes do not leave most blocks empty."""
    return f"ceil(least(({bytes_sql}) / {block_bytes}, ({count_sql}) / {_MIN_NODES_PER_BLOCK}))"


def _diagonal_tiles(members: DataFrame) -> DataFrame:
    tiles_sql = """transform(sequence(1, least(blocks, 2)),
        cut -> xxhash64(group, cut, pmod(xxhash64(node, group, cut), blocks)))"""
    return members.select("node", *exprs(label="node", tiles=tiles_sql))


def _remaining_tiles(
    members: DataFrame, roots: DataFrame, block_bytes: int
) -> DataFrame | None:
    """Pair blocks outside a group's largest component with all its blocks; None if none remain."""
    if members.isEmpty():
        return None
    labelled = members.join(roots, "node", "left").select(
        "group", "node", "bytes", *exprs(label="coalesce(root, node)")
    )
    components = labelled.groupBy("group", "label").agg(
        *exprs(nodes="count(*)", bytes="sum(bytes)")
    )
    largest = "max(struct(bytes, nodes, label))"
    groups = components.groupBy("group").agg(
        *exprs(
            size="sum(nodes)",
            main=f"{largest}.label",
            inside=_num_blocks(f"{largest}.bytes", f"{largest}.nodes", block_bytes),
            outside=_num_blocks(
                f"sum(bytes) - {largest}.bytes",
                f"sum(nodes) - {largest}.nodes",
                block_bytes,
            ),
        )
    )
    disconnected_groups = checkpoint(groups.filter("outside > 0"))
    if disconnected_groups.isEmpty():
        return None
    block_sql = "IF(label = main, outside + pmod(hash(node), inside), pmod(hash(node), outside))"
    tiles_sql = f"""transform(sequence(0, outside + IF(label = main, 0, inside) - 1),
        other -> xxhash64(group, least({block_sql}, other), greatest({block_sql}, other)))"""
    joined_df = join_groups(labelled, disconnected_groups, ["group"], "node")
    return joined_df.select("node", "label", *exprs(tiles=tiles_sql))


def _spanning_links(rows: pa.RecordBatch, matcher: Matcher) -> dict:
    are_similar = matcher(rows["payload"])
    all_labels = rows["label"].to_numpy().copy()
    links = set()
    for start, stop in pairwise(run_offsets(rows["tile"].to_numpy()).tolist()):
        tile_labels = all_labels[start:stop]
        for row in range(start, stop - 1):
            label = all_labels[row]
            candidates = row + 1 + np.flatnonzero(all_labels[row + 1 : stop] != label)
            if not len(candidates):
                continue
            for matched_label in set(
                all_labels[candidates[are_similar(row, candidates)]].tolist()
            ):
                tile_labels[tile_labels == matched_label] = label
                links.add((matched_label, int(label)))
    nodes, roots = np.array(sorted(links), dtype=np.int64).reshape(-1, 2).T
    return {"node": nodes, "root": roots}
