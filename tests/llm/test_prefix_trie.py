"""The trie equals one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from quarry.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string"


def rebuilt(rows):
    given = defaultdict(list)
    for conv, turn, role, text in rows:
        given[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [(r, t) for *_, r, t in sorted(turns)] for c, turns in given.items()}
    h = {c: zlib.crc32(str(c).encode()) % 6 for c in talks}
    return {c: talks.get(c - c % 100, [])[:h[c]] + talks[c][h[c]:] for c in talks}


def plain_trie(talks):
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    saved, leaves, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, some in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(some) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:d]] += node not in children
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
    return sorted((min(some), len(node), min(members[node[:-1]]) if node else None, len(some), children[node] if node in children else 0,
                   leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest()) for node, some in members.items())


def found(df):
    return sorted((tuple(r) for r in df.collect()))


@pytest.mark.parametrize("seed", range(3))
def test_random_talks(spark, seed, monkeypatch):
    """Made-up turns of few different texts, so that beginnings, ends and whole talks coincide."""
    monkeypatch.setattr(pt, "LIST_PIECE", 3)
    rng = random.Random(seed)
    convs = rng.sample(range(400), 150)
    rows = [(c, rng.choice([None, 0, 1, 2, 3]) if rng.random() < 0.2 else t, rng.choice(["user", None]), rng.choice(["a", "bé", "🙂🙂", None, ""]))
            for c in convs for t in range(rng.choice([1, 1, 2, 3, 9]))]
    rows += rows[:20]
    turns = pt.turns_in_order(spark.createDataFrame(rows, SCHEMA))
    assert found(pt.prefix_trie(pt.share_openings(turns))) == plain_trie(rebuilt(rows))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_all_conversations(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{data}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert found(pt.run_prefix_trie(spark, data)) == plain_trie(rebuilt(rows))


def test_empty_table(spark):
    turns = pt.turns_in_order(spark.createDataFrame([], SCHEMA))
    assert pt.prefix_trie(pt.share_openings(turns)).count() == 0
