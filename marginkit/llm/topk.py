"""Exact nearest vectors by inner product: columnar branch and bound.

Vectors lie dimension by dimension. A query adds up its scores a block of dimensions at a
time; candidates whose score so far plus the most that the remaining dimensions could add
stays under the k-th best known score are dropped, and the rest are compacted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .vectors import matrix, usable

#: Dimensions added at a time; rows and queries that meet in one task.
DIMENSIONS, ROWS, QUERIES = 8, 20_000, 2_000
#: Sums of whole numbers below this are exact in doubles; scores are longs, from -LONG up to LONG - 1.
EXACT, LONG = 2.0**52, 2**63


def whole_products(query: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers of any size; those outside the range of a long become its nearest end."""
    sums = sum((int(q) * np.array([int(x) for x in column], object) for q, column in zip(query, columns) if q), np.zeros(columns.shape[1], object))
    return np.array([max(-LONG, min(LONG - 1, s)) for s in sums], np.int64)


class ColumnarBlock:
    """Candidates with integer components, one contiguous row per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.columns = ids[order], np.ascontiguousarray(vectors[order].T)
        squares = np.add.reduceat(self.columns**2, np.arange(0, max(1, len(self.columns)), DIMENSIONS), axis=0)
        #: length of what is left of each vector from each block of dimensions on
        self.rest = np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])
        self.longest = self.rest[0].max(initial=0.0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k highest inner products with vectors other than the query's own; ties to smaller ids."""
        alive = np.flatnonzero(self.ids != query_id)
        score, known = np.zeros(len(alive)), -np.inf
        # how far a sum in doubles can be from the exact one: not at all for vectors of usual length
        length = math.sqrt(float(query @ query))
        exact = length * self.longest < EXACT
        error = np.zeros(len(self.ids)) if exact else np.where(length * self.rest[0] < EXACT, 0.0, length * self.rest[0] * (len(query) + 8) * 2.0**-51)
        for block, first in enumerate(range(0, len(query), DIMENSIONS)):
            if len(alive) > k:
                left = math.sqrt(float(query[first:] @ query[first:])) * self.rest[block, alive]
                if first:
                    # the full scores of any k candidates are a floor for the k-th best
                    ahead = alive[np.argpartition(score, -k)[-k:]]
                    known = max(known, self.floor(query @ self.columns[:, ahead] - error[ahead]))
                keep = score + left * (1 + 1e-9) + 1e-6 + error[alive] >= known
                alive, score = alive[keep], score[keep]
            part = slice(first, first + DIMENSIONS)
            score = score + query[part] @ self.columns[part, alive] if len(alive) < len(self.ids) / 2 else score + (query[part] @ self.columns[part])[alive]
        if exact:
            score = score.astype(np.int64)
        else:
            if len(alive) > k:
                known = self.floor(np.partition(score - error[alive], -k)[-k:])
                alive = alive[score + error[alive] >= known]
            score = whole_products(query, self.columns[:, alive])
        top = np.lexsort((alive, ~score))[:k]
        return self.ids[alive[top]], score[top]

    @staticmethod
    def floor(scores: np.ndarray) -> float:
        """The least of some scores; beyond the range of a long all scores are equal."""
        least = min(float(scores.min()), float(LONG))
        return least if least > -LONG else -np.inf


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's k highest integer inner products among all vectors with another vec_id.

    Components enter as floor(scale * x). Both tables hold vec_id and embedding. Vectors that
    are null or hold null or non-finite components take no part; shorter vectors end in zeros;
    of rows that share a vec_id the smallest vector counts. Returns query_id, rank (from 1),
    vec_id, score. Queries and vectors are dealt into blocks that meet in one task each, so a
    task holds a bounded number of both. Scores are exact for components of any size that a float
    holds; a score outside the range of a long counts as the nearest long.
    """
    one = lambda df: usable(df).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    queries, vectors = one(queries), one(vectors)
    n_queries = queries.count()
    n, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    rows, columns = math.ceil(max(1, n) / ROWS), math.ceil(max(1, n_queries) / QUERIES)
    deal = lambda own, other, a, b: [F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(a), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(b)]
    left = queries.select("vec_id", "embedding", *deal(columns, rows, "j", "i"))
    right = vectors.select("vec_id", "embedding", *deal(rows, columns, "i", "j"))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        whole = lambda t: np.floor(scale * matrix(t["embedding"], max(1, width or 1)))
        block = ColumnarBlock(there["vec_id"].to_numpy(), whole(there))
        found = [(q, *block.best(q, v, k)) for q, v in zip(asked["vec_id"].to_pylist(), whole(asked))] if len(there) else []
        ids = [np.full(len(i), q, np.int64) for q, i, _ in found]
        pick = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        return pa.table({"query_id": pick(ids), "vec_id": pick([i for _, i, _ in found]), "score": pick([s for _, _, s in found])})

    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
