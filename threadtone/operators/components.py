"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from threadtone.functions.sql import exprs
from threadtone.operators.joins import join_lookup
from threadtone.runtime import checkpoint

EDGES_PER_TASK = 250_000


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Edges point from a ``high`` node to a ``low`` one and are rewired until each component is a
    star around its smallest node. The edge count never grows, and paths shrink geometrically.
    Before each iteration, every task contracts its own ``edges_per_task`` edges in memory.
    """
    edges = df.filter(f"{src_col} != {dst_col}").select(
        *exprs(
            high=f"greatest({src_col}, {dst_col})", low=f"least({src_col}, {dst_col})"
        )
    )
    while True:
        edges = checkpoint(edges.distinct())
        num_partitions = edges.count() // edges_per_task + 1
        edges = checkpoint(
            _contract_partitions(edges.coalesce(num_partitions), edges_per_task)
        )
        if num_partitions == 1:
            return edges.toDF("node", "root")
        if _is_star_forest(edges):
            return edges.distinct().toDF("node", "root")
        edges = _small_star(checkpoint(_large_star(edges)))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*exprs(lowest="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours_df, ["low"], "high", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    return join_lookup(edges, _min_neighbours(edges), ["high"], "low").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single centre, counting an edge target as its own centre."""
    centres_df = edges.selectExpr("explode(array(high, low)) AS node", "low")
    conflicts_df = (
        centres_df.groupBy("node")
        .agg(*exprs(is_torn="min(low) != max(low)"))
        .filter("is_torn")
    )
    return conflicts_df.isEmpty()


def _contract_partitions(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Contract each partition into stars with union-find; this combiner saves whole iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        def build_star_edges(schema: pa.Schema) -> pa.RecordBatch:
            return pa.record_batch(
                [list(parents), [find_root(node) for node in parents]], schema=schema
            )

        for batch in batches:
            for edge in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
                low, high = sorted(find_root(node) for node in edge)
                if low != high:
                    parents[high] = low
                if len(parents) >= max_nodes:
                    yield build_star_edges(batch.schema)
                    parents.clear()
        if parents:
            yield build_star_edges(batch.schema)

    return edges.mapInArrow(contract_partition, edges.schema)
