"""Exact nearest neighbours by inner product, in blocks of vectors.

Queries and candidates are cut into blocks and every pair of blocks is one tile.
A tile first multiplies 8-bit versions of its vectors. The rounding errors are
bounded, so most candidates can be ruled out for certain; the pairs that survive
are computed again from the original vectors. Heaps merge the tiles' results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 8192
CELLS_PER_PRODUCT = 1 << 21


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, the scale of each vector, and its rounding error's length.

    The numbers are kept as floats wide enough for their products to add up exactly,
    at the speed of a float matrix product.
    """
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None])
    exact = np.float32 if 127 ** 2 * vectors.shape[1] < 1 << 24 else np.float64
    return whole.astype(exact), scale, np.linalg.norm(vectors - whole * scale[:, None], axis=1)


def normalised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors over a power of two each, so that the largest component is from 0.5 to 1, and the powers.

    This changes no digit, and products neither overflow nor vanish.
    """
    power = np.frexp(np.abs(vectors).max(axis=1))[1]
    return np.ldexp(vectors, -power[:, None]), power


def times_power(x: np.ndarray, power: np.ndarray) -> np.ndarray:
    """``x`` times two to the ``power``; infinite where no double is large enough."""
    with np.errstate(over="ignore"):
        return np.ldexp(x, power)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, its ``k`` nearest here other than itself: ids and scores, nearest first."""
    vectors, power = normalised(vectors)
    whole, scale, error = quantised(vectors)
    length = np.linalg.norm(vectors, axis=1)
    rows = max(1, CELLS_PER_PRODUCT // len(ids))
    for at in range(0, len(query_ids), rows):
        (q, q_power), own = normalised(queries[at:at + rows]), query_ids[at:at + rows]
        powers = q_power[:, None] + power
        q_whole, q_scale, q_error = quantised(q)
        about = (q_whole @ whole.T).astype(np.float64) * q_scale[:, None] * scale
        # |q.c - q'.c'| <= |q - q'||c| + |q'||c - c'|, with a little more for float rounding
        bound = (q_error[:, None] * length + (np.linalg.norm(q, axis=1) + q_error)[:, None] * error) * (1 + 1e-9) + 1e-12 * np.abs(about)
        least = np.where(own[:, None] == ids, -np.inf, times_power(about - bound, powers))
        kth = np.partition(least, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(q), -np.inf)
        survives = (times_power(about + bound, powers) >= kth[:, None]) & (own[:, None] != ids)
        for i, near in enumerate(survives):
            near = np.flatnonzero(near)
            scores = times_power((vectors[near] * q[i]).sum(axis=1), powers[i, near])
            best = np.lexsort((ids[near], -scores))[:k]
            yield int(own[i]), ids[near][best], scores[best]


def usable(vector: Column) -> Column:
    """False for vectors that are null, empty, zero or hold a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest vectors: query_id, rank (from 1), key, ``score`` (inner product).

    A query never finds a vector with its own key. Ties go to the smaller key. If a key
    repeats, its smallest vector counts; rows without a key don't. Unusable vectors take no part, and
    vectors are compared only with those of the same length. A query with fewer
    candidates gets them all; one with none gets no row. Products too large for a double
    score infinity and tie.

    No block is sent to all tasks: candidates are repeated once per query block, and
    queries once per candidate block, so memory stays bounded by the blocks' sizes. What is
    shuffled grows with the number of queries times the number of vectors.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
            F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(
            F.min("vector").alias("vector")).withColumn("size", F.size("vector"))

    queries, vectors = prepared(queries), prepared(vectors)
    across = max(1, -(-queries.count() // QUERY_BLOCK))
    down = max(1, -(-vectors.count() // CANDIDATE_BLOCK))

    def block(count: int, own: str, other: str, others: int) -> list[Column]:
        return [F.pmod(F.xxhash64("id"), F.lit(count)).alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)]

    tile = ["size", "across", "down"]
    left = queries.select("id", "vector", "size", *block(across, "across", "down", down)).withColumn("down", F.col("down").cast("bigint"))
    right = vectors.select("id", "vector", "size", *block(down, "down", "across", across)).withColumn("across", F.col("across").cast("bigint"))

    def search(q: pa.Table, c: pa.Table) -> pa.Table:
        found = []
        if len(q) and len(c):
            (qi, qv), (ci, cv) = ((t.column("id").to_numpy(), t.column("vector").combine_chunks().flatten().to_numpy().reshape(len(t), -1))
                                  for t in (q, c))
            found = list(nearest_in_tile(qi, qv, ci, cv, k))
        return pa.table({"query_id": pa.array([f[0] for f in found], pa.int64()),
                         "ids": pa.array([f[1] for f in found], pa.list_(pa.int64())),
                         "scores": pa.array([f[2] for f in found], pa.list_(pa.float64()))})

    tiles = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(
        search, "query_id bigint, ids array<bigint>, scores array<double>")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, heap = None, []  # the worst of the k nearest so far is on top

        def ranked() -> pa.RecordBatch:
            best = sorted(heap, reverse=True)
            return pa.record_batch([pa.array([now] * len(best), pa.int64()), pa.array(range(1, len(best) + 1), pa.int32()),
                                    pa.array([-i for _, i in best], pa.int64()), pa.array([s for s, _ in best], pa.float64())],
                                   names=["query_id", "rank", "id", "score"])

        for batch in batches:
            for query, ids, scores in zip(*(column.to_pylist() for column in batch.columns)):
                if query != now:
                    if heap:
                        yield ranked()
                    now, heap = query, []
                for one in zip(scores, (-i for i in ids)):
                    if len(heap) < k:
                        heapq.heappush(heap, one)
                    elif one > heap[0]:
                        heapq.heapreplace(heap, one)
                    else:
                        break  # the tile's others are farther still
        if heap:
            yield ranked()

    return (tiles.repartition("query_id").sortWithinPartitions("query_id")
            .mapInArrow(merge, "query_id bigint, rank int, id bigint, score double").withColumnRenamed("id", key))
