"""Approximate search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import nearest as search
from quarry.llm.nearest import nearest


def brute_force(rows, k, is_query):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for i in np.flatnonzero([is_query(v) for v in ids]):
        score = np.round(x @ x[i], 12)
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 12)))
    return out


def test_recall(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 32))
    x = (centres[rng.integers(0, 12, 6000)] + rng.normal(size=(6000, 32))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = found(nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(4), F.col("vec_id") % 50 == 0))
    want = brute_force([(i, np.float32(v)) for i, v in rows], 5, lambda i: i % 50 == 0)
    assert set(got) == set(want)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 5 * len(want)


def test_recall_with_many_lists(spark, monkeypatch):
    """Evenly spread vectors in short lists, so that there are as many lists as in a large table."""
    monkeypatch.setattr(search, "LIST_ROWS", 12)
    x = np.random.default_rng(4).normal(size=(12_000, 64)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = found(nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(4), F.col("vec_id") % 20 == 0))
    want = brute_force(rows, 5, lambda i: i % 20 == 0)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want)


def test_copies_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(i, [float(i), 1.0]) for i in range(40, 60)]
    odd = [(100, None), (150, [0.0, 0.0]), (200, [float("nan"), 1.0]), (250, [None, 1.0]), (300, [1.0]), (None, [1.0, 2.0]), (350, [float("inf"), 1.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<float>, list int").coalesce(2)
    got = found(nearest(table, F.col("vec_id") % 50 == 0))
    want = brute_force(rows, 5, lambda i: i % 50 == 0)
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    assert nearest(table.limit(0), F.lit(True)).count() == 0
    assert found(nearest(table.filter("vec_id < 2"), F.lit(True))) == {0: [(1, 1.0)], 1: [(0, 1.0)]}
