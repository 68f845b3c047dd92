"""Hand-worked graph cases: parents, unreached targets, snapshots and components."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException

import os

from pyspark.sql import types as T

from quarry.plans import graph as G

LINES = ["1: 2 3", "2: 4", "3: 4", "4: 1", "5:", "x: 1", "", "6: 6 6 7  ", "8: 99999999999999999999"]


def _edges(spark, lines=LINES):
    df = spark.createDataFrame([(l,) for l in lines], T.StructType([T.StructField("line", T.StringType())]))
    return df, G.graph_edges(df)


def test_edges(spark):
    _, edges = _edges(spark)
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 2), (1, 3), (2, 4), (3, 4), (4, 1), (6, 6), (6, 7)]


def test_degrees_include_lines_without_links(spark):
    lines, _ = _edges(spark)
    got = {r.node: (r.out_degree, r.in_degree) for r in G.graph_degrees(lines).collect()}
    assert got[5] == (0, 0) and got[6] == (2, 1) and got[7] == (0, 1) and got[8] == (0, 0) and got[4] == (1, 2)


def test_bfs_smallest_parent_and_snapshots(spark, tmp_out):
    _, edges = _edges(spark)
    known = G.bfs_distances(edges, source=1, max_hops=6, snapshots=f"{tmp_out}/bfs")
    assert sorted(tuple(r) for r in known.collect()) == [(1, None, 0), (2, 1, 1), (3, 1, 1), (4, 2, 2)]
    assert [d for d in sorted(os.listdir(f"{tmp_out}/bfs")) if d.startswith("distance=")] == \
        ["distance=0", "distance=1", "distance=2"]
    assert G.snapshot(known, 1).count() == 3


def test_shortest_path_cases(spark):
    _, edges = _edges(spark)
    assert [tuple(r) for r in G.shortest_path(edges, 1, 4).collect()] == [(0, 1), (1, 2), (2, 4)]
    assert G.shortest_path(edges, 1, 5).count() == 0
    assert [tuple(r) for r in G.shortest_path(edges, 1, 1).collect()] == [(0, 1)]


def test_search_stops_at_hop_limit(spark):
    chain = [f"{i}: {i + 1}" for i in range(1, 20)]
    _, edges = _edges(spark, chain)
    assert G.shortest_path(edges, 1, 8, max_hops=6).count() == 0
    assert G.shortest_path(edges, 1, 7, max_hops=6).count() == 7


def test_components(spark):
    lines, _ = _edges(spark, LINES + ["10: 11", "12: 11"])
    got = {r.node: r.component for r in G.graph_components(lines).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 6, 8: 8, 10: 10, 11: 10, 12: 10}


def test_components_long_chain(spark):
    n = 200
    lines, _ = _edges(spark, [f"{i}: {i + 1}" for i in range(n, 0, -1)])
    got = {r.node: r.component for r in G.graph_components(lines).collect()}
    assert set(got.values()) == {1} and len(got) == n + 1


def test_search_refuses_a_used_snapshot_folder(spark, tmp_out):
    edges = spark.createDataFrame([(1, 2)], "src long, dst long")
    G.bfs_distances(edges, snapshots=f"{tmp_out}/bfs")
    with pytest.raises(AnalysisException):
        G.bfs_distances(edges, snapshots=f"{tmp_out}/bfs")


def _exact_ranks(edges, nodes):
    """Ranks from a dense system of linear equations."""
    at = {v: i for i, v in enumerate(sorted(nodes))}
    n = len(at)
    moves = np.zeros((n, n))
    for a, b in edges:
        moves[at[b], at[a]] = 1
    links = moves.sum(axis=0)
    moves = np.where(links > 0, moves / np.maximum(links, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    return {v: ranks[i] for v, i in at.items()}


def test_page_rank_is_within_its_error(spark, monkeypatch, odd_dir):
    """Loops, a hub that all nodes link to, ends without links, and repeated lines."""
    monkeypatch.setattr(G, "LINK_ROW", 3)
    rows = [f"{i}: {i * i % 20} {i + 100} 50" for i in range(20)] + ["50: " + " ".join(map(str, range(10))), "7: 7 7", "7: 7", "60:", "x: 1", ""]
    given = [spark.createDataFrame([(r,) for r in rows], "line string"), G.load(spark, odd_dir)]
    for lines in given:
        edges = {tuple(r) for r in G.graph_edges(lines).collect()}
        nodes = {r.node for r in G.line_nodes(lines).collect()} | {v for e in edges for v in e}
        if len(nodes) > 3000:
            continue
        found, exact = dict(map(tuple, G.page_rank(lines).collect())), _exact_ranks(edges, nodes)
        assert found.keys() == exact.keys()
        assert all(abs(found[v] - exact[v]) <= 0.01 * exact[v] for v in exact)
        assert abs(sum(found.values()) - 1) < 0.01


def test_page_rank_of_nothing(spark):
    assert G.page_rank(spark.createDataFrame([], "line string")).count() == 0


def test_page_rank_passes_on_only_what_still_matters(spark, monkeypatch):
    """Two nodes that feed a ring unevenly; most others soon have nothing left to pass on."""
    passed, store = [], G.WorkTables.store

    def watch(tables, df, name):
        stored = store(tables, df, name)
        if "passed" in stored.columns:
            passed.append(stored.filter("passed != 0").count())
        return stored

    monkeypatch.setattr(G.WorkTables, "store", watch)
    rows = [f"{i}: {(i + 1) % 200}" for i in range(200)] + ["500: 0", "501: 0"]
    assert G.page_rank(spark.createDataFrame([(r,) for r in rows], "line string")).count() == 202
    assert passed[0] == 202
    assert sum(passed) < 202 * len(passed) / 2
