"""Exact maximum inner product search (MIPS) using cover trees over both queries and data.

Both inputs are sorted by nearest pivot and partitioned into blocks of bounded size, with one tree
per block. Each query block first searches its nearest data block to establish a score threshold
(``floor``) per query. Remaining data blocks are pruned if their bounding ball cannot reach the
query block's lowest threshold, and the rest return only hits that meet each query's own threshold.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.llm.batches import with_arrow_columns
from reelsync.llm.cover_tree import (
    LOWEST,
    BOUND_TOLERANCE,
    CoverTree,
    DualTreeSearch,
    build_tree,
    row_norms,
)
from reelsync.operators.groups import top_n_per_key
from reelsync.operators.ordering import with_position
from reelsync.sources.scratch import materialize

_BLOCK_SCHEMA = """block bigint, cell int, n_rows bigint, centre array<double>, length double,
    radius double, tree binary"""
_HITS_SCHEMA = "block bigint, query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class BlockingConfig:
    """Block, leaf and pivot sample sizes. These affect performance only, not results."""

    data_rows: int = 8192
    query_rows: int = 1024
    leaf_rows: int = 128
    pivots: int = 256


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component ``x`` to ``floor(scale * x)``, stored as a double."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(vector, quantise_component)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<double>) AS vector"
    )
    return df.filter("vec_id IS NOT NULL AND forall(vector, x -> x - rint(x) <=> 0D)")


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _sample_pivots(data: DataFrame, n_dims: int, n_pivots: int) -> np.ndarray:
    """Sample pivots and return them in cover tree order, so adjacent cells are close in space."""
    sample = data.orderBy(F.xxhash64("vec_id")).limit(n_pivots).toArrow()["vector"]
    points = (
        _to_matrix(sample.combine_chunks(), n_dims)
        if len(sample)
        else np.zeros((1, n_dims))
    )
    return build_tree(np.arange(len(points)), points, leaf_size=1).points


def _serialise_tree(tree: CoverTree) -> bytes:
    """Serialise a tree to bytes, downcasting its points to the smallest dtype that fits."""
    max_abs = np.abs(tree.points).max()
    buffer = io.BytesIO()
    dtype = np.min_scalar_type(-int(max_abs) - 1) if max_abs < 2**31 else float
    np.savez(buffer, **vars(replace(tree, points=tree.points.astype(dtype))))
    return buffer.getvalue()


def _deserialise_tree(serialised: bytes) -> CoverTree:
    tree = CoverTree(**np.load(io.BytesIO(serialised)))
    return replace(tree, points=tree.points.astype(float))


def _build_block_index(
    df: DataFrame, pivots: np.ndarray, max_block_size: int, leaf_size: int
) -> DataFrame:
    """Return one row per evenly sized block, with its median cell, bounding ball and cover tree."""
    n_dims = pivots.shape[1]

    def find_nearest_pivots(vectors: pa.Array) -> list:
        return [
            (
                2 * _to_matrix(vectors, n_dims) @ pivots.T - row_norms(pivots) ** 2
            ).argmax(axis=1)
        ]

    def index_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        points = _to_matrix(block["vector"].combine_chunks(), n_dims)
        tree = build_tree(block["vec_id"].to_numpy(), points, leaf_size)
        row = {
            "block": block["block"][0],
            "cell": block["cell"][len(block) // 2],
            "n_rows": len(block),
            "centre": tree.points[0],
            "length": row_norms(tree.points[0]),
            "radius": tree.radius[0],
            "tree": _serialise_tree(tree),
        }
        return pa.table({name: [value] for name, value in row.items()})

    with_cells = materialize(
        with_arrow_columns(df, ["vector"], find_nearest_pivots, "cell int", 1 << 18)
    )
    n_rows = max(with_cells.count(), 1)
    block_size = math.ceil(n_rows / math.ceil(n_rows / max_block_size))
    ordered = with_position(with_cells, ["cell", "vec_id"])
    blocks = ordered.selectExpr(
        "*", f"(position - 1) DIV {block_size} AS block"
    ).groupBy("block")
    return blocks.applyInArrow(index_block, _BLOCK_SCHEMA)


def _search_pairs(pairs: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        for i in range(len(batch)):
            (pair,) = batch[i : i + 1].to_pylist()
            query_tree, threshold_by_id = _deserialise_tree(pair["asks"]), dict(
                pair["floors"] or ()
            )
            thresholds = np.array(
                [
                    threshold_by_id.get(query_id, LOWEST)
                    for query_id in query_tree.ids.tolist()
                ]
            )
            hits = DualTreeSearch(
                query_tree, _deserialise_tree(pair["holds"]), thresholds, k
            ).run()
            columns = [np.full(hits.shape[1], pair["block"]), *hits]
            yield pa.record_batch(columns, ["block", "query_id", "vec_id", "score"])


def _search_blocks(
    pairs: DataFrame, query_blocks: DataFrame, data_blocks: DataFrame, k: int
) -> DataFrame:
    """Return each query's top ``k`` hits per ``(block, other)`` pair that meet its ``floors`` entry."""
    with_queries = pairs.join(query_blocks.selectExpr("block", "tree AS asks"), "block")
    with_data = pairs.select("block", "other").join(
        data_blocks.selectExpr("block AS other", "tree AS holds"), "other"
    )
    tree_pairs = with_queries.join(with_data.hint("merge"), ["block", "other"])
    return tree_pairs.mapInArrow(partial(_search_pairs, k=k), _HITS_SCHEMA)


def _compute_block_bounds(query_blocks: DataFrame, data_blocks: DataFrame) -> DataFrame:
    """Compute the cell distance (``gap``) and score upper ``bound`` for each query/data block pair."""
    dot_product = (
        "aggregate(zip_with(q.centre, d.centre, (a, b) -> a * b), 0D, (a, b) -> a + b)"
    )
    max_norm_product = (
        f"(q.length + q.radius) * (d.length + d.radius) * (1 + {BOUND_TOLERANCE}D)"
    )
    ball_struct = "(cell, centre, length, radius)"
    data_block_ids = f"sequence(0L, {data_blocks.count()})"
    return (
        query_blocks.selectExpr(
            "block",
            "n_rows",
            f"{ball_struct} AS q",
            f"explode({data_block_ids}) AS other",
        )
        .join(data_blocks.selectExpr("block AS other", f"{ball_struct} AS d"), "other")
        .selectExpr(
            "block",
            "n_rows",
            "other",
            "(abs(q.cell - d.cell), xxhash64(block, other)) AS gap",
            f"{dot_product} + {max_norm_product} - q.length * d.length AS bound",
        )
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    config: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need a ``vec_id`` and an integer-valued ``vector``; see :func:`quantise`. Matches
    with the query's own id are excluded, and ties go to the smaller ``vec_id``. Rows are dropped if
    their id or vector is null, or any component is null, non-finite or fractional. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Scores are clamped to the 64-bit integer range. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, data = (
        materialize(
            _filter_valid_vectors(df)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        for df in (queries, data)
    )
    n_dims = queries.union(data).agg(F.max(F.size("vector"))).first()[0] or 1
    pivots = _sample_pivots(data, n_dims, config.pivots)
    query_blocks = materialize(
        _build_block_index(queries, pivots, config.query_rows, config.leaf_rows)
    )
    data_blocks = materialize(
        _build_block_index(data, pivots, config.data_rows, config.leaf_rows)
    )
    bounds = materialize(_compute_block_bounds(query_blocks, data_blocks))

    null_thresholds = F.lit(None).cast("map<bigint, bigint>").alias("floors")
    nearest_pairs = bounds.groupBy("block").agg(
        F.min_by("other", "gap").alias("other"), null_thresholds
    )
    initial_hits = materialize(
        _search_blocks(nearest_pairs, query_blocks, data_blocks, k)
    )
    thresholds = (
        initial_hits.groupBy("block", "query_id")
        .agg(F.expr(f"if(count(*) = {k}, min(score), {LOWEST}) AS floor"))
        .groupBy("block")
        .agg(F.expr("map_from_entries(collect_list((query_id, floor))) AS floors"))
    )
    min_threshold = (
        f"if(size(floors) = n_rows, array_min(map_values(floors)), {LOWEST})"
    )
    candidate_pairs = materialize(
        bounds.join(nearest_pairs, ["block", "other"], "left_anti")
        .join(thresholds, "block", "left")
        .filter(f"greatest(bound, {LOWEST}) >= {min_threshold}")
        .select("block", "other", "floors")
    )
    hits = initial_hits.union(
        _search_blocks(candidate_pairs, query_blocks, data_blocks, k)
    )
    ranked = top_n_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")
