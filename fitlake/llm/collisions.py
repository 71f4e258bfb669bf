"""Nearest neighbours by largest inner product, found by counting collisions of random projections.

Every vector is projected on a set of random lines, and each line keeps its projections in a
sorted array. A query's window on a line is centred on its own projection; all windows widen
together, by a factor for each round (virtual rehashing), and a vector that lies in enough of
them at once is a candidate. Candidates are verified by their exact inner product.

Inner products become distances by one more coordinate: with M the largest length, a vector x
gets sqrt(M^2 - |x|^2) and a query, scaled to length one, gets 0. The nearest vector then has
the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitlake.llm.common import saved

LINES = 48  # random lines
COLLISIONS = 43  # windows that must hold a vector for it to become a candidate
FIRST_WIDTH = 0.5  # half of the first window, in deviations of a block's projections
WIDENING = 1.2  # factor from one round to the next
#: Windows widen until this many candidates of a block are found, beside the answers. Vectors spread
#: evenly over 64 dimensions need about 2500 in a full block for nine of ten true neighbours.
CANDIDATES = 3000
ROUNDS = 24  # after these, every vector of the block is a candidate
BLOCK = 8192  # vectors of one sorted index
QUERY_BLOCK = 2048  # queries answered by one task at a time


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id, v: vectors that are not null, not all zero and hold only finite numbers; the most frequent length."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("bigint").alias("id"), v.alias("v")).filter(
        F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    )


class SortedLines:
    """The sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, LINES))
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        on_lines = np.column_stack([vectors, rest]) / longest @ self.lines
        order = np.argsort(on_lines, axis=0, kind="stable")
        self.places = np.take_along_axis(on_lines, order, axis=0)
        self.ranks = np.empty((LINES, len(vectors)), dtype=np.int32 if len(vectors) > 32767 else np.int16)
        np.put_along_axis(self.ranks, order.T, np.arange(len(vectors), dtype=self.ranks.dtype)[None], axis=1)
        self.width = FIRST_WIDTH * max(on_lines.std(), 1e-9)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and inner products of its k best candidates, its own id left out."""
        centres = queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self.lines[:-1]
        rounds: list[tuple[np.ndarray, np.ndarray]] = []

        def candidates(q: int, r: int) -> np.ndarray:
            if r == ROUNDS:
                return np.arange(len(self.ids))
            if r == len(rounds):
                rounds.append(self._windows(centres, self.width * WIDENING**r))
            low, high = (cut[q, :, None] for cut in rounds[r])
            hits = ((self.ranks >= low) & (self.ranks < high)).view(np.uint8).sum(0, dtype=np.uint8)
            return np.flatnonzero(hits >= COLLISIONS)

        r = 0  # most queries end in the round of the one before, so the search for theirs begins there
        for q, vector in enumerate(queries):
            found = candidates(q, r)
            while r and len(found) > k + CANDIDATES and len(fewer := candidates(q, r - 1)) > k + CANDIDATES:
                found, r = fewer, r - 1
            while r < ROUNDS and len(found) <= k + CANDIDATES:
                r += 1
                found = candidates(q, r)
            found = found[self.ids[found] != own[q]]
            products = self.vectors[found] @ vector
            if len(found) > k:  # only what ties with the k-th best or beats it is sorted
                enough = products >= np.partition(products, -k)[-k]
                found, products = found[enough], products[enough]
            best = np.lexsort((self.ids[found], -products))[:k]
            yield self.ids[found[best]], products[best]

    def _windows(self, centres: np.ndarray, half: float) -> tuple[np.ndarray, np.ndarray]:
        cut = lambda at, side: np.column_stack(
            [np.searchsorted(self.places[:, j], at[:, j], side) for j in range(LINES)]
        )
        low, high = cut(centres - half, "left"), cut(centres + half, "right")
        return low.astype(self.ranks.dtype), high.astype(self.ranks.dtype)


def nearest(vectors: DataFrame, id_col: str, vector_col: str, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k largest inner products found for each query.

    `queries` has the same columns. A query never finds its own id; equal scores rank by the smaller
    id. Vectors that are null, zero, or hold null or non-finite numbers take no part, neither do
    rows without an id or of another dimension than the table's most frequent one. Of equal
    vectors only the k + 1 smallest ids can be among the k best of any query, so only those are
    indexed. Each pair of a vector block and a query block is one task of bounded size.
    """
    data = _usable(vectors, id_col, vector_col)
    common = data.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if common is None:
        return data.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    same = F.size("v") == common["dim"]
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    data = saved(data.filter(same).distinct().withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy"))
    asked = saved(_usable(queries, id_col, vector_col).filter(same).dropDuplicates(["id"]))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows, longest = data.agg(F.count("*"), F.max(length)).first()
    blocks, query_blocks = -(-rows // BLOCK), max(1, -(-asked.count() // QUERY_BLOCK))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = data.select("*", dealt(blocks).alias("block")).select("*", every(query_blocks).alias("part"))
    right = asked.select("*", dealt(query_blocks).alias("part")).select("*", every(blocks).alias("block"))

    def answer(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            index = SortedLines(vectors["id"].to_numpy(), np.stack(vectors["v"]), longest)
            own = queries["id"].to_numpy()
            for query, (ids, scores) in zip(own, index.search(np.stack(queries["v"]), own, k)):
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
        answer, "query_id bigint, vec_id bigint, score double"
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
