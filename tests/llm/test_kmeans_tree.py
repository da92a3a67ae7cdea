"""Nearest neighbours against all distances of made-up vectors."""

import numpy as np
import pytest

from tillroll.llm import kmeans_tree

VECTORS = "vec_id long, embedding array<float>, rank int"


def true_neighbours(rows, wanted, k):
    out = {}
    usable = {i: np.array(np.float32(v), float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    for q in usable:
        if wanted(q):
            near = sorted((np.sqrt(((usable[q] - v) ** 2).sum()), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
            out[q] = [(i, d) for d, i in near[:k]]
    return {q: near for q, near in out.items() if near}


def found_neighbours(table, k=10, **options):
    out = {}
    for r in sorted(kmeans_tree.nearest_vectors(table, table.filter("vec_id % 10 = 0"), k, **options).collect()):
        assert r["rank"] == len(out.setdefault(r["query_id"], [])) + 1
        out[r["query_id"]].append((r["vec_id"], r["score"]))
    return out


@pytest.fixture
def small_leaves(monkeypatch):
    monkeypatch.setattr(kmeans_tree, "LEAF_ROWS", 50)
    monkeypatch.setattr(kmeans_tree, "VECTORS_EACH", 64)
    monkeypatch.setattr(kmeans_tree, "QUERIES_EACH", 16)


def test_neighbours_and_odd_vectors(spark, small_leaves):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(900, 12)) + rng.normal(size=(30, 12))[np.arange(900) % 30] * 2
    data[300:600] = data[300]  # many copies, so ties go by id
    rows = [(k, np.float32(v).tolist()) for k, v in enumerate(data)]
    odd = [None, [], [0.0] * 12, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], [1.5, 2.0], [1.0]]
    rows += [(1000 + 10 * k, v) for k, v in enumerate(odd)]
    table = spark.createDataFrame([(*row, 1) for row in rows] + [(None, [1.0] * 12, 1)], VECTORS).repartition(4)
    true = true_neighbours(rows, lambda k: k % 10 == 0, 10)
    exact = found_neighbours(table, recall=1.0)
    met = sum(len({i for i, _ in near} & {i for i, _ in exact.get(q, [])}) for q, near in true.items())
    assert met >= 0.97 * sum(map(len, true.values()))
    assert {q for q in exact if q >= 1000} == {1060, 1070} and exact[1060] == [(1070, 0.5)]
    assert [i for i, _ in exact[400]] == list(range(300, 310))
    distances = {(q, i): np.linalg.norm(np.float64(np.float32(dict(rows)[q])) - np.float32(dict(rows)[i])) for q in exact for i, _ in exact[q]}
    assert all(np.isclose(d, distances[q, i], rtol=1e-12, atol=1e-12) for q in exact for i, d in exact[q])


def test_recall_is_reached_without_visiting_all(spark, small_leaves):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16)) * 3
    data = centres[rng.integers(60, size=4000)] + rng.normal(size=(4000, 16))
    rows = [(k, np.float32(v).tolist()) for k, v in enumerate(data)]
    true = true_neighbours(rows, lambda k: k % 10 == 0, 10)
    found = found_neighbours(spark.createDataFrame([(*row, 1) for row in rows], VECTORS), recall=0.95)
    met = sum(len({i for i, _ in near} & {i for i, _ in found[q]}) for q, near in true.items())
    assert 0.9 <= met / sum(map(len, true.values())) < 1


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(10, [1.0, 0.0], 1), (20, [0.0, 1.0], 1), (3, [1.0, 1.0], 1)], VECTORS)
    assert found_neighbours(table) == {10: [(3, 1.0), (20, 2**0.5)], 20: [(3, 1.0), (10, 2**0.5)]}
    assert found_neighbours(table.limit(0)) == {} and found_neighbours(table.filter("vec_id = 10")) == {}
