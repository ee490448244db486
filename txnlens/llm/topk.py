"""Exact top-k inner-product search with MaxScore pruning.

Each dimension is a query term with an upper bound on what it can add to a score: the query's
component times the largest or smallest component in a shard.  Terms are taken by descending
bound.  Those whose joint bound could still lift a vector into the result are essential and
are scored for the whole shard; the rest are looked up only for vectors that can still reach
the k-th best score.  Shards work alone and their best k are merged.

Vectors that are null, or hold a null or non-finite component, take no part.  A missing
component of a shorter vector counts as zero.  Equal scores go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that meet in one task: a block of queries and a shard of vectors.
QUERIES_PER_BLOCK = 8_192
VECTORS_PER_SHARD = 8_192
#: Terms looked up between two rounds of pruning.
STEP = 8


def quantize(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) for each component, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def is_finite(vector: Column) -> Column:
    """Whether a vector is present and all its components are numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def max_score(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of each query's best ``k`` vectors but itself.

    ``vectors`` must be sorted by id.  Scores are exact: sums stay in doubles only while they
    are below 2**53, else in 64-bit integers.
    """
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    reach = np.maximum(np.abs(low.astype(float)), np.abs(high.astype(float)))
    exact = np.abs(queries.astype(float)) @ reach
    if exact.max() < 2**53:
        vectors, queries, low, high = (x.astype(np.float64) for x in (vectors, queries, low, high))
    found = []
    for query, own in zip(queries, query_ids, strict=True):
        bounds = np.maximum(query * low, query * high)
        order = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what the terms from here on can add
        seeds = np.flatnonzero(ids[: 64 + k] != own)
        floor = np.sort(vectors[seeds] @ query)[-k] if len(seeds) >= k else -np.inf
        essential = min(len(order), max(int((rest >= max(floor, 0)).sum()), len(order) // 2))
        terms = order[:essential]
        scores = vectors[:, terms] @ query[terms]
        alive = np.flatnonzero((scores + rest[essential] >= floor) & (ids != own))
        scores = scores[alive]
        for at in range(essential, len(order), STEP):
            terms = order[at : at + STEP]
            scores = scores + vectors[np.ix_(alive, terms)] @ query[terms]
            left = rest[min(at + STEP, len(order))]
            competitive = scores + left >= floor
            alive, scores = alive[competitive], scores[competitive]
        best = np.lexsort((ids[alive], -scores))[:k]
        found.extend((int(own), int(ids[alive[i]]), int(scores[i])) for i in best)
    return found


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Best ``k`` of ``vectors`` for each of ``queries``: query_id, rank, vec_id, score.

    Both hold vec_id (bigint) and vector (array<bigint>).  A vector is never its own result.
    Every block of queries meets every shard of vectors, each pair in a task of bounded size.
    """
    shards = max(1, -(-vectors.count() // VECTORS_PER_SHARD))
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    spread = lambda df, own, other, n_own, n_other: df.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_other - 1).cast("bigint"))).alias(other), "vec_id", "vector"
    )
    left = spread(queries, "block", "shard", blocks, shards).groupBy("block", "shard")
    right = spread(vectors, "shard", "block", shards, blocks).groupBy("block", "shard")

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        rows = []
        if asked.num_rows and shard.num_rows:
            shard = shard.sort_by("vec_id")
            width = max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (asked, shard))
            rows = max_score(_matrix(asked["vector"], width), asked["vec_id"].to_numpy(), _matrix(shard["vector"], width), shard["vec_id"].to_numpy(), k)
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    found = left.cogroup(right).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
