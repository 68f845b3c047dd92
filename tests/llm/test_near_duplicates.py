"""Near-duplicate groups against brute force over all pairs."""

import random
import re

import numpy as np
import pytest

from quarry.llm import near_duplicates
from quarry.llm.near_duplicates import drop_near_duplicates, meeting_keys, near_duplicate_groups, overlaps


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent):
    sets = [(i, shingle_set(t, n)) for i, t in rows]
    label = {i: i for i, _ in rows}
    changed = True
    links = [(i, j) for i, a in sets for j, b in sets if i < j and a and b and 100 * len(a & b) >= percent * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            if label[i] != low or label[j] != low:
                label[i] = label[j] = low
                changed = True
    return sorted((i, len(s), label[i]) for i, s in sets)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.choice([0, 1, 1])] = [f"n{rng.randrange(10**6)}"] * rng.choice([0, 1, 1])
    return words


def families(seed):
    """Invented texts: families of edited copies, some without their original, chains of
    edits, and a passage that many texts share."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("aeiou") + rng.choice("abcdefghij")
    passage = [word() for _ in range(40)]
    texts = []
    for family in range(12):
        base = [word() for _ in range(rng.choice([4, 30, 80, 200]))] + passage * (family % 2)
        if family % 3:
            texts.append(base)
        texts += [edited(rng, base, rng.randrange(5)) for _ in range(rng.choice([2, 6, 40]))]
        chain = base
        for _ in range(6):
            chain = edited(rng, chain, 2)
            texts.append(chain)
    texts = [" ".join(t) for t in texts] + ["", "  ", "a", "A", "a b", "b a", "a b c", "x " * 50, "x " * 90]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)] + [(0, None)]


@pytest.mark.parametrize("seed,n,percent,members", [(1, 3, 90, 512), (2, 5, 80, 512), (3, 3, 90, 6), (4, 5, 80, 1)])
def test_equals_brute_force(spark, monkeypatch, seed, n, percent, members):
    """Also where few or no blocks are small enough for one task."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", members)
    rows = families(seed)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, size int").coalesce(3)
    assert sorted(map(tuple, near_duplicate_groups(docs, n, percent).collect())) == brute_force(rows, n, percent)


def test_keys_are_compared_in_passes(spark, monkeypatch):
    """Each pass takes a part of the keys, and together they find the same groups."""
    met, store = {}, near_duplicates.WorkTables.store

    def watched(tables, df, name):
        stored = store(tables, df, name)
        if name.startswith("meetings-"):
            met[name] = {r["key"] for r in stored.select("key").distinct().collect()}
        return stored

    monkeypatch.setattr(near_duplicates.WorkTables, "store", watched)
    monkeypatch.setattr(near_duplicates, "PASS_KEYS", 1000)
    monkeypatch.setattr(near_duplicates, "MOST_PASSES", 3)
    rows = families(5)
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    assert sorted(map(tuple, near_duplicate_groups(docs, 5, 80).collect())) == brute_force(rows, 5, 80)
    every = set().union(*met.values())
    assert len(met) == 3 and sum(map(len, met.values())) == len(every)
    assert max(map(len, met.values())) < len(every) / 2


def test_passes_do_not_look_documents_up_again(spark, monkeypatch):
    """Sets are told apart once, however many passes compare their keys."""
    plans, store = {}, near_duplicates.WorkTables.store

    def watched(tables, df, name):
        plans[name] = df._jdf.queryExecution().analyzed().toString()
        return store(tables, df, name)

    monkeypatch.setattr(near_duplicates.WorkTables, "store", watched)
    monkeypatch.setattr(near_duplicates, "PASS_KEYS", 1000)
    monkeypatch.setattr(near_duplicates, "MOST_PASSES", 3)
    near_duplicate_groups(spark.createDataFrame(families(6), "doc_id long, text string"), 5, 80)
    passes = [plan for name, plan in plans.items() if name.startswith(("groups-", "meetings-"))]
    assert len(passes) == 6 and not any("print_a" in plan for plan in passes)


def test_very_long_texts(spark):
    long = [f"w{i * i % 99991}" for i in range(150_000)]
    texts = [long, long[:60_000] + ["new"] + long[60_000:], long[75_000:], ["w"] * 150_000]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [tuple(r)[::2] for r in near_duplicate_groups(docs).orderBy("doc_id").collect()] == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_overlaps_equal_set_intersections():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 9000, size)) for size in (0, 1, 5000, 8000, 8000, 20_000)]
    assert overlaps(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text), (2, text + " x"), (5, "other words of its own here"), (None, text), (None, None), (7, ""), (7, "")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, row int").coalesce(2)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in left.collect()) == ["2", "5", "7", "7", "None", "None"]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_have_a_key_in_common(percent):
    rng = np.random.default_rng(7)
    for _ in range(3000):
        size = int(np.exp(rng.uniform(1, 7)))
        a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        new = int(rng.integers(0, size * (100 - percent) // percent + 1))
        gone = int(rng.integers(0, size * (100 - percent) // 100 + 1))
        b = np.unique(np.concatenate([rng.permutation(a)[gone:], rng.integers(0, 2**64, new, dtype=np.uint64)]))
        common = len(np.intersect1d(a, b))
        if 100 * common >= percent * (len(a) + len(b) - common) and len(a) + len(b) > 2 * common:
            assert len(np.intersect1d(meeting_keys(a, percent), meeting_keys(b, percent)))
