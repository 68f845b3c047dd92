"""Exact duplicates against a dictionary of texts."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import drop_duplicates, duplicate_groups

ROWS = [(1, "Abc"), (2, "aBC"), (3, "abd"), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "abc"), (8, "abc"), (None, "abc"), (None, "only"),
        (None, "only"), (9, "x" * 100_000), (10, "X" * 100_000), (11, " abc")]


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("weak", [False, True])
def test_groups_also_when_hashes_collide(spark, keep, weak):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, hash string")
    args = {"hash_of": lambda text: F.length(text) % 3} if weak else {}
    groups = {}
    for i, t in ROWS:
        groups.setdefault(fold(t), []).append(i)
    want = []
    for i, t in ROWS:
        ids = [x for x in groups[fold(t)] if x is not None]
        stays = (min if keep == "smallest" else max)(ids, default=None)
        want.append((i, stays, len(groups[fold(t)]), i == stays, hashlib.sha256(fold(t).encode()).hexdigest()))
    assert sorted(map(str, map(tuple, duplicate_groups(docs, keep, **args).collect()))) == sorted(map(str, want))


def test_one_row_of_each_text_stays(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, _keep string")
    left = drop_duplicates(docs)
    assert left.columns == docs.columns
    got = [(r["doc_id"], r["text"]) for r in left.collect()]
    assert len(got) == len({fold(t) for _, t in got}) == len({fold(t) for _, t in ROWS})
    assert (1, "Abc") in got and (4, None) in got and (None, "only") in got
    assert drop_duplicates(docs.limit(0)).count() == 0
