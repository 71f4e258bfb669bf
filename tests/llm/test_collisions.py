"""The neighbour search against every inner product."""

from __future__ import annotations

import numpy as np
import pytest

from fitlake.llm.collisions import BLOCK, nearest


def test_recall_order_and_unusable_vectors(spark):
    pick = np.random.default_rng(3)
    vectors = pick.standard_normal((3000, 24)) * pick.uniform(0.5, 2, (3000, 1))
    vectors[100:1100] = vectors[100]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    unusable = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (None, rows[0][1])]
    table = spark.createDataFrame(rows + unusable, "vec_id bigint, embedding array<double>")
    found = nearest(table, "vec_id", "embedding", table.filter("vec_id % 100 = 0"), 20).toPandas()
    assert sorted(found["query_id"].unique()) == list(range(0, 3000, 100))
    hits = 0
    for query, group in found.groupby("query_id"):
        group = group.sort_values("rank")
        products = vectors @ vectors[query]
        products[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(products, 9)))[:20]
        hits += len(set(best) & set(group["vec_id"]))
        assert list(group["rank"]) == list(range(1, 21))
        assert np.allclose(group["score"], products[group["vec_id"]])
    assert hits >= 0.9 * 20 * 30
    assert nearest(table.limit(0), "vec_id", "embedding", table.limit(0)).count() == 0


@pytest.mark.parametrize("blocks", [1, 3])
def test_recall_in_full_blocks(spark, blocks):
    vectors = np.random.default_rng(5).standard_normal((blocks * BLOCK, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    queries = range(0, len(vectors), len(vectors) // 64)
    found = nearest(table, "vec_id", "embedding", table.filter(table["vec_id"].isin(*queries)), 20).toPandas()
    hits = 0
    for query in queries:
        products = vectors @ vectors[query]
        products[query] = -np.inf
        hits += len(set(np.argsort(-products)[:20]) & set(found.loc[found["query_id"] == query, "vec_id"]))
    assert hits >= 0.9 * 20 * len(queries)
