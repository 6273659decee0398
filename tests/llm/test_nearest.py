"""Nearest neighbours against a full comparison."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratum.llm.nearest import CentroidGraph, halved, nearest_neighbours

VECTORS = "vec_id long, embedding array<float>, score string"


def brute(rows, queries, k):
    ids, v = np.array([i for i, _ in rows]), np.array([x for _, x in rows], float)
    found = {}
    for q in queries:
        scores = (v * v[ids == q]).sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), scores[i]) for i in order]
    return found


def results(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_on_tables(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in df.collect() if r.embedding]
    got = results(nearest_neighbours(df, F.col("id") % 20 == 0))
    want = brute(rows, [i for i, _ in rows if i % 20 == 0], 20)
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9


@pytest.mark.parametrize("spread", [0.25, 4.0])
def test_recall_with_hundreds_of_lists(spark, monkeypatch, spread):
    """In groups of vectors, where lists save work, and without groups, where they don't."""
    monkeypatch.setattr("stratum.llm.nearest.LIST", 32)
    r = np.random.default_rng(5)
    v = (r.normal(size=(300, 32))[r.integers(0, 300, 17_000)] + spread * r.normal(size=(17_000, 32))).astype(np.float32)
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(len(v)), "embedding": pa.array(list(v))}))
    got, want = results(nearest_neighbours(df, F.col("id") % 100 == 0)), brute(list(enumerate(v)), range(0, len(v), 100), 20)
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.98


def test_small_and_odd_vectors_are_exact(spark):
    r = np.random.default_rng(1)
    rows = [(i, (r.normal(size=4) * r.choice([0.1, 1, 5])).astype(np.float32).tolist()) for i in range(40)]
    rows += [(i, rows[3][1]) for i in range(40, 90)]  # ties
    odd = [(100, None), (120, [0.0] * 4), (140, [1.0, None, 1.0, 1.0]), (160, [float("nan")] * 4), (180, [float("inf"), 1.0, 1.0, 1.0]), (200, [1.0]), (220, []), (None, [1.0] * 4), rows[0], rows[0]]
    df = spark.createDataFrame([(*x, "s") for x in rows + odd], VECTORS)
    got, want = results(nearest_neighbours(df, F.col("id") % 20 == 0)), brute(rows, [0, 20, 40, 60, 80], 20)
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=1e-12)
    few = results(nearest_neighbours(df.where("vec_id < 5"), F.col("id") == 0))
    assert len(few[0]) == 4
    assert nearest_neighbours(df.limit(0), F.lit(True)).collect() == nearest_neighbours(df.where("vec_id = 100"), F.lit(True)).collect() == []


def test_graph_finds_the_nearest_centroids():
    points = np.random.default_rng(2).normal(size=(4096, 16))
    centroids = halved(points, 256)
    found, _ = CentroidGraph.over(centroids).search(points[:200], 8)
    true = np.argsort(((points[:200, None] - centroids) ** 2).sum(2), 1)[:, :8]
    assert np.mean([len(set(a) & set(b)) / 8 for a, b in zip(found.tolist(), true.tolist(), strict=True)]) > 0.95


def test_lists_searched_in_parts_give_the_same(spark, monkeypatch):
    r = np.random.default_rng(4)
    rows = [(i, r.normal(size=6).astype(np.float32).tolist(), "") for i in range(300)]
    df = spark.createDataFrame(rows, VECTORS)
    whole = results(nearest_neighbours(df, F.col("id") % 3 == 0, 5))
    monkeypatch.setattr("stratum.llm.nearest.PART", 40)
    assert results(nearest_neighbours(df, F.col("id") % 3 == 0, 5)) == whole
