"""Nearest vectors by inner product, searched in forests of sorted hash strings.

All rows are dealt into blocks, and every block has its own forest: per tree, the array of its vectors'
hash strings in order. One bit of a string tells the side of a random plane. A query descends to
the longest prefixes that it shares with any tree's strings, and then ascends in all trees
together, one bit at a time, and scores what each step adds. It stops as soon as a vector as near
as the k-th best so far would have been met with the wanted probability. So queries with close
neighbours see few vectors, and those without any climb until the result is sure enough.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from aquaspark.llm.staging import staged

NEAREST = 20
#: Wanted probability of meeting each of the nearest vectors.
RECALL = 0.95
TREES = 32
BITS = 32
#: Vectors indexed, and queries answered, in one task; larger blocks repeat fewer rows and take more memory.
BLOCK_VECTORS = 16_384


class Forest:
    """Sorted hash strings of a block of distinct vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        self.vectors, self.trees, self.bits = vectors, trees, bits
        squares = (vectors**2).sum(1)
        self.longest = math.sqrt(squares.max())
        # one more coordinate makes all vectors equally long, so the largest inner product has the smallest angle
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(0, squares.max() - squares))])
        self.planes = np.random.default_rng(31).normal(size=(lifted.shape[1], trees * bits))
        codes = self.strings(lifted)
        self.order = codes.argsort(0).T.copy()
        self.codes = np.take_along_axis(codes.T, self.order, 1)

    def strings(self, lifted: np.ndarray) -> np.ndarray:
        """One hash string per vector and tree, as a number with the first bit highest."""
        sides = (lifted @ self.planes > 0).reshape(len(lifted), self.trees, self.bits)
        return sides @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))

    def spans(self, queries: np.ndarray) -> np.ndarray:
        """Range of each tree's array that shares a prefix with each query: (query, prefix length, tree, start and end)."""
        codes = self.strings(np.column_stack([queries, np.zeros(len(queries))]))
        out = np.empty((len(queries), self.bits + 1, self.trees, 2), np.int64)
        for length in range(self.bits + 1):
            free = self.bits - length
            low = codes >> free << free
            for tree in range(self.trees):
                out[:, length, tree, 0] = np.searchsorted(self.codes[tree], low[:, tree])
                out[:, length, tree, 1] = np.searchsorted(self.codes[tree], low[:, tree] + (1 << free))
        return out

    def nearest(self, query: np.ndarray, spans: np.ndarray, k: int, recall: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of at least the ``k`` best vectors met, with all ties of the last."""
        seen = np.zeros(len(self.vectors), bool)
        at, scores, reach = np.zeros(0, np.int64), np.zeros(0), math.sqrt(query @ query) * self.longest
        enough = np.flatnonzero((spans[:, :, 1] - spans[:, :, 0]).sum(1) >= k)
        for length in range(enough.max() if len(enough) else 0, -1, -1):
            met = np.concatenate([self.order[tree, a:b] for tree, (a, b) in enumerate(spans[length].tolist()) if a < b] or [at[:0]])
            fresh = np.zeros_like(seen)
            fresh[met] = True
            new = np.flatnonzero(fresh & ~seen)
            seen |= fresh
            at, scores = np.append(at, new), np.append(scores, self.vectors[new] @ query)
            if len(at) > k:
                last = np.partition(scores, -k)[-k]
                at, scores = at[near := scores >= last - 1e-9 * reach], scores[near]
            if len(at) >= k:
                alike = 1 - math.acos(max(-1.0, min(1.0, scores.min() / reach))) / math.pi
                if (1 - alike**length) ** self.trees <= 1 - recall:
                    break
        return at, (self.vectors[at] * query).sum(1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array([np.asarray(v, float) for v in vectors])


def _search(rows: pd.DataFrame, queries: pd.DataFrame, k: int, recall: float) -> pd.DataFrame:
    """(query_id, vec_id, score) of the best ``k`` rows of one block for each query."""
    out = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
    if len(rows) and len(queries):
        rows = rows.sort_values("vec_id", ignore_index=True)
        distinct, which = np.unique(_matrix(rows["embedding"]), axis=0, return_inverse=True)
        # of equal vectors only the least k + 1 ids can be among the nearest, as one may be the query's own
        held = rows["vec_id"].groupby(which.ravel()).apply(lambda ids: ids.to_numpy()[: k + 1]).tolist()
        asked, asks = np.unique(_matrix(queries["embedding"]), axis=0, return_inverse=True)
        forest, found = Forest(distinct), []
        for start in range(0, len(asked), 512):
            some = asked[start : start + 512]
            for query, spans in zip(some, forest.spans(some)):
                at, scores = forest.nearest(query, spans, k + 1, recall)
                ids = np.concatenate([held[i] for i in at])
                scores = np.repeat(scores, [len(held[i]) for i in at])
                best = np.lexsort((ids, -scores))[: k + 1]
                found.append((ids[best], scores[best]))
        for query_id, n in zip(queries["vec_id"], asks.ravel()):
            ids, scores = found[n]
            other = ids != query_id
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[other][:k], "score": scores[other][:k]}))
    return pd.concat(out)


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = NEAREST, recall: float = RECALL, block: int = BLOCK_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows nearest to each row of ``vectors(vec_id, embedding)`` that is ``asked`` for.

    Nearness is the inner product in double precision; ties go to the smaller vec_id. A row is never
    its own neighbour, nor is another row with its vec_id; queries that share a vec_id share a list. Vectors that are null, empty, all zero or
    hold a null or non-finite component take no part, nor do rows without vec_id. Only vectors of equal length
    are compared. With ``k`` other vectors or fewer, all are returned. Equal vectors are found together.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = staged(vectors.where(F.col("vec_id").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("width"), F.coalesce(asked, F.lit(False)).alias("asked")), "vectors")
    queries = rows.where("asked")
    blocks, batches = (max(1, math.ceil(side.count() / block)) for side in (rows, queries))

    def dealt(side: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return side.select("vec_id", "embedding", "width", F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other))

    keys = ["width", "block", "batch"]
    met = (dealt(rows, "block", blocks, "batch", batches).groupBy(*keys)
           .cogroup(dealt(queries, "batch", batches, "block", blocks).groupBy(*keys))
           .applyInPandas(lambda a, b: _search(a, b, k, recall), "query_id long, vec_id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
