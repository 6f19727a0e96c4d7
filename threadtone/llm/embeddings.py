"""Near-duplicate embedding detection via an IVF-PQ (inverted file, product quantisation) self-join.

Each distinct vector is a *member* of its nearest inverted list and a *query* against every list
that may contain a match. Small lists are grouped into a *shard* so that a query is shuffled once
for all of them. Shards are split into size-bounded *tiles*, which receive members as PQ codes and
queries as int8 vectors. Each tile prunes pairs by query-to-code distance, one *cell* (a block of
members by a block of queries) at a time. Full vectors are fetched only for the remaining candidates
and reranked by exact cosine similarity. Each cell returns link counts and a spanning forest rather
than every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from threadtone.functions.sql import exprs
from threadtone.llm.arrays import (
    lengths_to_offsets,
    list_array,
    struct_array,
    normalise_rows,
)
from threadtone.llm.corpus import bottom_k_sample, temp_column_name, with_struct_fields
from threadtone.llm.quantiser import ProductQuantiser, dequantise_int8, quantise_int8
from threadtone.llm.tasks import make_batch_udf, broadcast_model
from threadtone.operators.components import connected_components
from threadtone.operators.joins import join_groups, semi_join
from threadtone.runtime import checkpoint

_IS_VALID_EMBEDDING = """exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
# Two hashes of the embedding form the deduplication key; all invalid embeddings share one key.
_CONTENT_HASH = f"""IF({_IS_VALID_EMBEDDING},
    struct(xxhash64(1, embedding) AS high, xxhash64(2, embedding) AS low),
    struct(0L AS high, 0L AS low))"""
_SAMPLE_ROWS_PER_LIST = 16
# A cell is keyed by its first member and its first query.
_CANDIDATE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "is_member": pa.bool_(),
        "home": pa.int32(),
        "first_member": pa.int64(),
        "first_query": pa.int64(),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """The cosine similarity threshold for linking two vectors, and the index settings.

    The index is trained on at most ``sample_values`` scalar values from distinct vectors, which
    also bounds the broadcast size. ``lists`` is the number of inverted lists; it defaults to twice
    the square root of the vector count, capped by the sample size. A ``recall`` of 1 finds every
    link, at quadratic cost on unclustered vectors. A lower value skips lists that are unlikely to
    contain a match, and is the target recall for pairs exactly at the threshold.
    ``tile_rows`` limits the encoded members and queries per UDF call, and ``cell_rows`` limits how
    many are compared at once; both are for performance tuning only.
    """

    threshold: float = 0.9
    recall: float = 1.0
    sample_values: int = 1 << 22
    lists: int | None = None
    tile_rows: int = 32_768
    cell_rows: int = 1024

    def __post_init__(self):
        if not (-1 <= self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError("The threshold is a cosine, and the recall a share.")


def with_similar_vectors(
    df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows whose double-precision cosine similarity meets the threshold.
    ``component_id`` is the minimum id in the connected component, and ``kept`` flags the rows with
    that id. Vectors that are null, empty or all zero, or contain a null or non-finite value, are
    never linked, nor are vectors of different dimensions. Duplicate rows link to each other, and
    ``component_id`` is null only if every id in the component is null. Empty input gives empty
    output, and existing columns with the same names are overwritten.
    """
    valid_df = df.where(_IS_VALID_EMBEDDING).select(
        "vec_id", "embedding", *exprs(content=_CONTENT_HASH)
    )
    distinct_df = valid_df.groupBy("content").agg(
        *exprs(embedding="first(embedding)", first_id="min(vec_id)", copies="count(*)")
    )
    # Node ids are only read from the checkpoint, so a task retry cannot change them.
    nodes = checkpoint(distinct_df.withColumn("node", monotonically_increasing_id()))
    link_dfs = [
        _search_by_dimension(
            nodes.where(F.size("embedding") == dim), dim, count, config
        )
        for dim, count in nodes.groupBy(F.size("embedding")).count().collect()
    ]
    empty_df = nodes.select("node", *exprs(links="0L", root="node")).limit(0)
    summary = _summarise_components(
        nodes, checkpoint(reduce(DataFrame.union, link_dfs, empty_df))
    )

    row_col = temp_column_name(df)
    keyed_df = df.select(
        struct("*").alias(row_col), "vec_id", *exprs(content=_CONTENT_HASH)
    )
    sizes = keyed_df.groupBy("content").agg(*exprs(size="count(*)"))
    joined_df = join_groups(
        keyed_df, sizes.join(summary, "content", "left"), ["content"], "vec_id"
    )
    component_id = expr("IF(n_links IS NULL, vec_id, component_id)")
    new_columns = {
        "n_links": expr("coalesce(n_links, 0)"),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("vec_id")),
    }
    row = reduce(
        lambda acc, field: acc.withField(*field), new_columns.items(), col(row_col)
    )
    return joined_df.select(row.alias(row_col)).select(f"{row_col}.*")


def _summarise_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each valid ``content`` hash."""
    link_counts = links.groupBy("node").agg(*exprs(links="sum(links)"))
    roots = connected_components(links, "node", "root")
    node_df = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    stat_cols = exprs(
        n_links="coalesce(links, 0) + copies - 1", root="coalesce(root, node)"
    )
    node_df = checkpoint(node_df.select("content", "first_id", *stat_cols))
    components = node_df.groupBy("root").agg(
        *exprs(size="count(*)", component_id="min(first_id)")
    )
    joined_df = join_groups(node_df, components, ["root"], "content")
    return joined_df.select("content", "n_links", "component_id")


def _search_by_dimension(
    nodes: DataFrame, dim: int, count: int, config: SearchConfig
) -> DataFrame:
    """Search vectors of size ``dim``; return each linked ``node``, ``links`` and ``root`` per cell."""
    spark = nodes.sparkSession
    model = _fit_quantiser(nodes, dim, count, config)
    quantiser = broadcast_model(spark, model)
    # Use at least one shard per core. Shards average half a tile, so few need a second tile.
    num_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(2 * count / config.tile_rows)
    )
    lists_per_shard = math.ceil(len(model.centres) / num_shards)

    def encode(embeddings: pa.Array) -> Iterator[pa.Array]:
        for block in _iter_blocks(embeddings, config.cell_rows):
            vectors = normalise_rows(_to_scaled_matrix(block))
            list_ids, codes, errors = quantiser.value.encode(vectors)
            probes = _build_probe_masks(
                quantiser.value.probes(vectors, list_ids), list_ids, lists_per_shard
            )
            probed = probes.any(axis=2)
            yield struct_array(
                home=list_ids.astype(np.int32),
                shards=list_array(
                    lengths_to_offsets(probed.sum(axis=1)), np.nonzero(probed)[1]
                ),
                probes=_pack_rows(probes),
                codes=_pack_rows(codes),
                error=errors,
                direction=_pack_rows(quantise_int8(vectors)),
            )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        batches = _filter_tile_candidates(
            tile, quantiser.value, lists_per_shard, config
        )
        return pa.Table.from_batches(batches, _CANDIDATE_SCHEMA).combine_chunks()

    def rerank(cell: pa.Table) -> pa.Table:
        return _rerank_cell(cell, config.threshold)

    routing_schema = "home int, shards array<bigint>, probes binary"
    encode_udf = make_batch_udf(
        encode, f"{routing_schema}, codes binary, error double, direction binary"
    )
    encoded = nodes.select("node", encode_udf("embedding").alias("coded")).select(
        "node", "coded.*"
    )
    tiles = _assign_tiles(checkpoint(encoded), lists_per_shard, config.tile_rows)
    by_tile = tiles.groupBy("shard", "member_block", "query_block")
    candidates = checkpoint(
        by_tile.applyInArrow(filter_candidates, from_arrow_schema(_CANDIDATE_SCHEMA))
    )
    # When there are few candidates, the semi join avoids shuffling the other vectors.
    candidate_vectors = semi_join(
        nodes.select("node", "copies", "embedding"), candidates, ["node"]
    )
    by_cell = candidates.join(candidate_vectors, "node").groupBy(
        "first_member", "first_query"
    )
    return by_cell.applyInArrow(rerank, "node bigint, links bigint, root bigint")


def _fit_quantiser(
    nodes: DataFrame, dim: int, count: int, config: SearchConfig
) -> ProductQuantiser:
    sample_rows = max(1, min(count, config.sample_values // dim))
    sampled_ids = bottom_k_sample(
        nodes.selectExpr("node", "content.high AS draw"), sample_rows
    )
    sample = (
        nodes.join(broadcast(sampled_ids), "node").select("draw", "embedding").toArrow()
    )
    sample = normalise_rows(
        _to_scaled_matrix(sample.sort_by("draw")["embedding"].combine_chunks())
    )
    num_lists = config.lists or min(
        2 * math.isqrt(count), sample_rows // _SAMPLE_ROWS_PER_LIST + 1
    )
    return ProductQuantiser.fit(sample, num_lists, config.threshold, config.recall)


def _build_probe_masks(
    probes: np.ndarray, list_ids: np.ndarray, lists_per_shard: int
) -> np.ndarray:
    """Build a bitmask of the probed inverted lists for each query and shard.

    Each pair is compared once, with the vector in the lower-numbered list as the query. A shard
    holds ``lists_per_shard`` consecutive lists, so this halves the shuffle volume.
    """
    forward_probes = probes & (np.arange(probes.shape[1]) >= list_ids[:, None])
    padded = np.pad(forward_probes, [(0, 0), (0, -probes.shape[1] % lists_per_shard)])
    return np.packbits(padded.reshape(len(list_ids), -1, lists_per_shard), axis=2)


def _assign_tiles(
    encoded: DataFrame, lists_per_shard: int, tile_rows: int
) -> DataFrame:
    """Replicate each member and query across its row or column of the shard's tile grid."""
    query_roles = (
        "transform(shards, shard -> struct(shard AS shard, false AS is_member))"
    )
    roles = f"array_prepend({query_roles}, struct(home div {lists_per_shard} AS shard, true AS is_member))"
    entries = encoded.select("*", inline(expr(roles)))
    mask_bytes = math.ceil(lists_per_shard / 8)
    grids = entries.groupBy("shard").agg(
        *exprs(
            member_blocks=f"ceil(count_if(is_member) / {tile_rows})",
            query_blocks=f"ceil(count_if(NOT is_member) / {tile_rows})",
        )
    )
    # Safe to broadcast: at most one row per list, smaller than the sample-bounded centroids.
    replicated = entries.join(
        broadcast(grids.where("member_blocks > 0")), "shard"
    ).withColumn(
        "other",
        expr("explode(sequence(0, IF(is_member, query_blocks, member_blocks) - 1))"),
    )
    return replicated.select(
        *["shard", "is_member", "node", "home"],
        *exprs(
            member_block="IF(is_member, pmod(hash(node), member_blocks), other)",
            query_block="IF(is_member, other, pmod(hash(node), query_blocks))",
            probes=f"IF(is_member, NULL, substring(probes, int(shard) * {mask_bytes} + 1, {mask_bytes}))",
            packed="IF(is_member, codes, direction)",
            error="IF(is_member, error, NULL)",
        ),
    )


def _filter_tile_candidates(
    tile: pa.Table,
    quantiser: ProductQuantiser,
    lists_per_shard: int,
    config: SearchConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield each cell's members and queries that may still have a match after PQ pruning.

    Small lists share a cell and are compared with every query that probes any of them.
    """
    # Sort so that a task retry produces the same cells.
    tile = tile.sort_by([("home", "ascending"), ("node", "ascending")])
    is_member = tile["is_member"].to_numpy()
    if is_member.all():
        return
    queries = tile.filter(~is_member)
    key_cols = _CANDIDATE_SCHEMA.names[:3]
    vectors, query_errors = dequantise_int8(_unpack_rows(queries["packed"], np.int8))
    vectors = vectors.astype(np.float32)
    probes = np.unpackbits(_unpack_rows(queries["probes"], np.uint8), axis=1)
    for members in _iter_blocks(tile.filter(is_member), config.cell_rows):
        list_ids = members["home"].to_numpy()
        codes = _unpack_rows(members["packed"], np.uint8)
        errors = members["error"].to_numpy() + query_errors.max()
        query_indices = np.flatnonzero(
            probes[:, np.unique(list_ids) % lists_per_shard].any(axis=1)
        )
        for start in range(0, len(query_indices), config.cell_rows):
            rows = query_indices[start : start + config.cell_rows]
            pair_mask = quantiser.may_reach(
                vectors[rows], list_ids, codes, errors, config.threshold
            )
            if not (has_candidate := pair_mask.any(axis=1)).any():
                continue
            sides = members.select(key_cols).filter(has_candidate), queries.select(
                key_cols
            ).take(rows)
            pair_mask = pair_mask[has_candidate] & _canonical_pair_mask(*sides)
            sides = sides[0].filter(pair_mask.any(axis=1)), sides[1].filter(
                pair_mask.any(axis=0)
            )
            cell_key = members["node"][0], queries["node"][rows[0]]
            for batch in pa.concat_tables(sides).to_batches():
                cell_cols = [pa.repeat(node_id, len(batch)) for node_id in cell_key]
                yield pa.record_batch(
                    [*batch.columns, *cell_cols], schema=_CANDIDATE_SCHEMA
                )


def _canonical_pair_mask(members: pa.Table, queries: pa.Table) -> np.ndarray:
    """Deduplicate symmetric pairs by requiring the query to sort first by list, then by node."""
    member_lists = members["home"].to_numpy()[:, None]
    query_lists = queries["home"].to_numpy()
    query_id_is_lower = queries["node"].to_numpy() < members["node"].to_numpy()[:, None]
    return (query_lists < member_lists) | (
        (query_lists == member_lists) & query_id_is_lower
    )


def _rerank_cell(cell: pa.Table, threshold: float) -> pa.Table:
    nodes, copies, is_member = (
        cell[name].to_numpy() for name in ("node", "copies", "is_member")
    )
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    vectors = _to_scaled_matrix(cell["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[members] @ vectors[queries].T / np.outer(norms[members], norms[queries])
    )
    adjacency = (cosines >= threshold) & _canonical_pair_mask(
        cell.take(members), cell.take(queries)
    )

    row_mask = adjacency.any(axis=1)
    col_mask = adjacency.any(axis=0)
    members = members[row_mask]
    queries = queries[col_mask]
    adjacency = adjacency[row_mask][:, col_mask]
    node_ids = nodes[np.concatenate([members, queries])]
    link_counts = np.concatenate(
        [adjacency @ copies[queries], copies[members] @ adjacency]
    )
    return pa.table(
        {
            "node": node_ids,
            "links": link_counts,
            "root": node_ids[_component_roots(adjacency)],
        }
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label the rows, then columns, of a biadjacency matrix with their component's first row."""
    row_roots = np.full(adjacency.shape[0], -1)
    col_roots = np.full(adjacency.shape[1], -1)
    for root in range(len(row_roots)):
        frontier = [root] if row_roots[root] < 0 else []
        while len(frontier):
            row_roots[frontier] = root
            col_mask = adjacency[frontier].any(axis=0) & (col_roots < 0)
            col_roots[col_mask] = root
            frontier = np.flatnonzero(
                adjacency[:, col_mask].any(axis=1) & (row_roots < 0)
            )
    return np.concatenate([row_roots, col_roots])


def _iter_blocks(rows: pa.Array | pa.Table, size: int) -> Iterator[pa.Array | pa.Table]:
    return (rows.slice(start, size) for start in range(0, len(rows), size))


def _pack_rows(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _unpack_rows(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert to float64 rows, scaled by powers of two to avoid over- or underflow when squared."""
    vectors = (
        embeddings.flatten().cast(pa.float64()).to_numpy().reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
