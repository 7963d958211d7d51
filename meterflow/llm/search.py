"""Exact top-k inner product search using tiled matrix multiplication and a tree reduction.

Queries are hash-partitioned into tiles and candidates into shards. Each task multiplies one tile by
one shard and keeps the top ``k`` per query, so the score matrix is never materialized as rows. The
partial results are then merged ``fan_in`` at a time. No step holds more than one tile and one
shard, and nothing is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from meterflow.llm.arrays import lengths_to_offsets
from meterflow.llm.batches import list_array, flatten_lists, struct_array
from meterflow.llm.frames import store

SCORE_BATCH_SIZE = 1 << 20
MAX_SCORE = 2**63 - 1
EXCLUDED_SCORE = -(2**63)
# Cost is the negated score, so an ascending sort puts the best match first and breaks ties by id.
TOP_K_SCHEMA = "query_id long, variant long, best array<struct<cost long, vec_id long>>"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null or not finite."""

    def quantize_component(x: Column) -> Column:
        x = x.cast("double")
        return when(F.abs(x) < math.inf, floor(x * scale))

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_rows: int = 8192,
    fan_in: int = 16,
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``vector``, an array of integers (see :func:`quantize`); other
    columns are ignored. Ties go to the smaller id, and candidates with the query's id are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate
    candidates are returned once per occurrence, duplicate queries are deduplicated, and distinct
    vectors sharing a query id are ranked separately. Scores saturate at the 64-bit limit.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2.")
    queries = store(_filter_valid_vectors(queries).distinct())
    duplicate_index = explode(sequence(lit(1), least("count", lit(k))))
    candidate_counts = (
        _filter_valid_vectors(candidates).groupBy("vec_id", "vector").count()
    )
    candidates = store(
        candidate_counts.withColumn("count", duplicate_index).drop("count")
    )
    num_tiles, num_shards = (
        math.ceil(df.count() / tile_rows) or 1 for df in (queries, candidates)
    )

    top_k_lists = (
        _replicate_and_group(queries, "tile", num_tiles, "shard", num_shards)
        .cogroup(
            _replicate_and_group(candidates, "shard", num_shards, "tile", num_tiles)
        )
        .applyInArrow(
            lambda key, tile, shard: _search_tile(tile, shard, k, key[1].as_py()),
            f"{TOP_K_SCHEMA}, shard long",
        )
    )
    while num_shards > 1:
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
        parent_shard = expr(f"shard DIV {fan_in} AS shard")
        top_k_lists = top_k_lists.groupBy("query_id", "variant", parent_shard).agg(
            merged.alias("best")
        )
        num_shards = math.ceil(num_shards / fan_in)
    return top_k_lists.select("query_id", posexplode("best")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "-col.cost AS score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    return typed_df.filter("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")


def _replicate_and_group(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
):
    """Hash rows into ``partition_col``, replicate them across ``replica_col`` and group by both."""
    group_columns = {
        partition_col: pmod(xxhash64("vec_id", "vector"), lit(num_partitions)),
        replica_col: explode(expr(f"sequence(0L, {num_replicas - 1}L)")),
    }
    return df.withColumns({"variant": xxhash64("vector"), **group_columns}).groupBy(
        "tile", "shard"
    )


def _search_tile(tile: pa.Table, shard: pa.Table, k: int, shard_id: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = tile["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    query_matrix, candidate_matrix = _cast_for_exact_product(
        _to_matrix(tile["vector"]), _to_matrix(shard["vector"])
    )
    matches = [np.zeros((3, 0), np.int64)]
    batch_size = max(SCORE_BATCH_SIZE // max(len(candidate_ids), 1), 1)
    for start in range(0, len(query_ids) if len(candidate_ids) else 0, batch_size):
        products = query_matrix[start : start + batch_size] @ candidate_matrix.T
        scores = np.clip(products, -MAX_SCORE, MAX_SCORE).astype(np.int64)
        scores[query_ids[start : start + batch_size, None] == candidate_ids] = (
            EXCLUDED_SCORE
        )
        rows, columns = np.nonzero(_top_k_mask(scores, min(k, len(candidate_ids))))
        matches.append(
            np.stack([rows + start, -scores[rows, columns], candidate_ids[columns]])
        )
    query_index, cost, vec_id = np.concatenate(matches, axis=1)
    order = np.lexsort((vec_id, cost, query_index))
    best = struct_array(cost=cost[order], vec_id=vec_id[order])
    return pa.table(
        {
            "query_id": query_ids,
            "variant": tile["variant"],
            "best": list_array(
                best,
                lengths_to_offsets(np.bincount(query_index, minlength=len(query_ids))),
            ),
            "shard": np.full(len(query_ids), shard_id),
        }
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    components, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components.to_numpy()
    return matrix


def _cast_for_exact_product(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype in which their product is exact."""
    width = min(left.shape[1], right.shape[1])
    bound = width * math.prod(
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (left, right)
    )
    dtype = np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object
    return left[:, :width].astype(dtype), right[:, :width].astype(dtype)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting. Ties go to the lowest index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied
        & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        & (kth_score != EXCLUDED_SCORE)
    )
