"""Approximate nearest neighbours by counting collisions in query-centred windows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
# A vector at distance d lies in a window of half width 1.5 d with probability 0.87. It is
# verified once it shares 78 % of the windows, which misses about one true neighbour in fifty.
REACH = 1.5
SHARED = 0.78
GROWTH = 1.3
CANDIDATES_AT_ONCE = 16_384
QUERIES_AT_ONCE = 4_096


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """(query, position, distance) of the nearest ``k`` vectors found for each query, its own id left out.

    The index is one sorted array per random projection. All windows are
    centred on the query and widen together by a constant factor; only what a
    window gains is counted. Vectors that share enough windows are measured.
    The search ends when the k-th distance lies within reach of the windows, or
    when they cover everything.
    """
    random = np.random.default_rng(11).standard_normal((vectors.shape[1], PROJECTIONS))
    shadows, centres = (vectors @ random).T, (queries @ random).T
    order = np.argsort(shadows, axis=1, kind="stable").astype(np.int32)
    lines = np.take_along_axis(shadows, order, axis=1)
    enough = math.ceil(SHARED * PROJECTIONS)
    n, active = len(vectors), np.arange(len(queries))
    counts = np.zeros((len(queries), n), np.uint8)
    measured = [np.empty(0, np.int64)] * len(queries)
    distances = [np.empty(0)] * len(queries)
    low = np.stack([np.searchsorted(line, c) for line, c in zip(lines, centres)], axis=1)
    high = low.copy()
    half = 0.05 * max(float(np.sqrt((vectors**2).sum(axis=1).mean())), 1e-300)
    while len(active):
        wider_low = np.stack([np.searchsorted(line, c[active] - half, "left") for line, c in zip(lines, centres)], axis=1)
        wider_high = np.stack([np.searchsorted(line, c[active] + half, "right") for line, c in zip(lines, centres)], axis=1)
        going = []
        for i, q in enumerate(active):
            new_low, new_high = np.minimum(wider_low[i], low[q]), np.maximum(wider_high[i], high[q])
            gained = [order[j, a:b] for j, (a, b) in enumerate(zip(new_low, low[q])) if a < b]
            gained += [order[j, a:b] for j, (a, b) in enumerate(zip(high[q], new_high)) if a < b]
            low[q], high[q] = new_low, new_high
            if gained:
                before = counts[q].copy()
                counts[q] = after = before + np.bincount(np.concatenate(gained), minlength=n).astype(np.uint8)
                fresh = np.flatnonzero((after >= enough) & (before < enough))
                fresh = fresh[ids[fresh] != query_ids[q]]
                measured[q] = np.append(measured[q], fresh)
                distances[q] = np.append(distances[q], np.sqrt(((vectors[fresh] - queries[q]) ** 2).sum(axis=1)))
            found = distances[q]
            near = len(found) >= k and np.partition(found, k - 1)[k - 1] <= half / REACH
            if not near and ((new_low > 0) | (new_high < n)).any():
                going.append(q)
        active = np.array(going, np.int64)
        half *= GROWTH
    rows = []
    for q, (places, found) in enumerate(zip(measured, distances)):
        best = np.lexsort((ids[places], found))[:k]
        rows.append((np.full(len(best), q), places[best], found[best]))
    return tuple(np.concatenate(column) for column in zip(*rows))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1).astype(np.float64)


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not queries.num_rows or not vectors.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        query_ids, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
        q, at, score = nearest_in_block(_matrix(queries), query_ids, _matrix(vectors), ids, k)
        return pa.table([pa.array(query_ids[q]), pa.array(ids[at]), pa.array(score)], names=names)

    return run


def nearest_neighbours(
    df: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The nearest ``k`` rows found for each query row: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact Euclidean distance. Ties go to the smaller id.
    Queries and candidates meet in blocks of bounded size. Vectors that are
    null, zero or hold a null or non-finite component take no part, nor do rows
    without an id; vectors of another length are never compared. If there are
    fewer candidates than ``k``, all are returned.
    """
    v = F.col(vector_col)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = v.isNotNull() & ~odd & F.exists(v, lambda x: x != 0) & F.col(id_col).isNotNull()
    rows = df.where(sound).select(
        F.col(id_col).cast("bigint").alias("id"), v.cast("array<double>").alias("vector"), F.size(v).alias("width"), is_query.alias("asks")
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = max(1, math.ceil(total / CANDIDATES_AT_ONCE)), max(1, math.ceil(asking / QUERIES_AT_ONCE))

    def dealt(side: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    queries = dealt(rows.where("asks"), "group", groups, "block", blocks).groupBy("width", "group", "block")
    vectors = dealt(rows, "block", blocks, "group", groups).groupBy("width", "group", "block")
    found = queries.cogroup(vectors).applyInArrow(_search(k), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
