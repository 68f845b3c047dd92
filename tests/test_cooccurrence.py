"""Counting shared members in bounded runs."""

import re
from itertools import combinations

import numpy as np
import pandas as pd

from quarry.operators import cooccurrence


def test_busy_member_is_counted_in_bounded_runs(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "_FLUSH_PAIRS", 7)
    rows = [(f"g{i}", "busy") for i in range(12)] + [("g1", "b"), ("g2", "b"), ("g3", "c")]
    found = cooccurrence.shared_member_counts(spark.createDataFrame(rows, "g string, m string"), "g", "m")
    expected = {pair: 1 for pair in combinations(sorted(f"g{i}" for i in range(12)), 2)}
    expected["g1", "g2"] = 2
    assert {(r.group_a, r.group_b): r.shared for r in found.collect()} == expected


def test_members_are_dealt_out_by_number(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TASK_ROWS", 50)
    rows = spark.createDataFrame([(f"g{i % 5}", i // 5) for i in range(1000)], "g string, m long")
    found = cooccurrence.shared_member_counts(rows, "g", "m", repeated=False)
    assert re.search(r"hashpartitioning\(member#\d+L?, 21\)", found._jdf.queryExecution().toString())
    assert {r.shared for r in found.collect()} == {200} and found.count() == 10


def test_pairs_held_at_a_time_are_few():
    rows = pd.DataFrame({"member": np.zeros(2000, np.int64), "gidx": np.arange(2000)})
    held = [int(part["n"].sum()) for part in cooccurrence._count_pairs()(iter([rows]))]
    assert sum(held) == 2000 * 1999 // 2
    assert max(held) <= 1_000_000
