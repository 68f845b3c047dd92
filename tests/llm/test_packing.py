"""Packed sequences hold every document's tokens, without gaps and with little room left."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import fill, pack, plan, run_packing, sequences

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected_ids(text):
    return Tokenizer.from_file(MODEL).encode(text or "", add_special_tokens=False).ids + [0]


def test_fill_swaps_the_shortest_for_two():
    """Greedily 6 + 3 leaves 1 of 10; 6 + 2 + 2 leaves none."""
    assert fill({2: 2, 3: 1, 6: 1}, [2, 3, 6], 10) == Counter({6: 1, 2: 2})


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    counts = Counter(min(64, int(rng.expovariate(1 / 15)) + 1) for _ in range(3000))
    runs = plan(counts, 64).to_pylist()
    held, after = defaultdict(list), {}
    for run, following in zip(runs, [*runs[1:], None]):
        last = following["first"] if following and following["length"] == run["length"] else counts[run["length"]]
        for k in range(last - run["first"]):
            held[run["sequence"] + k // run["times"]].append((run["offset"] + k % run["times"] * run["length"], run["length"]))
        after[run["length"]] = last
    assert after == counts
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(held) <= -(-sum(n * c for n, c in counts.items()) // 64) + 2


def test_odd_documents(spark):
    texts = [None, "", "a", "a", "word " * 5000, "x<|endoftext|>y", "\n" * 300_000, "naïve façade 漢字 🙂", " "]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(2, "a", 1), (None, "b", 1)], "doc_id long, text string, piece int")
    packed = pack(docs, MODEL, size=100, with_ids=True)
    rows = packed.collect()
    by_doc = defaultdict(list)
    for r in rows:
        assert r.length <= 100 and r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        by_doc[r.doc_id].append(r)
    for i in set(range(len(texts))) - {2}:
        parts = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in parts] == [*range(len(parts))]
        assert all(r.length == 100 for r in parts[1:])
        assert [r.start for r in parts] == [sum(x.length for x in parts[:k]) for k in range(len(parts))]
        if i != 6:
            assert np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist() == expected_ids(texts[i])
    assert len(by_doc[2]) == 2 and len(by_doc[None]) == 1
    whole = {r.sequence_id: r for r in sequences(packed).collect()}
    for r in rows:
        assert whole[r.sequence_id].ids[4 * r.offset:4 * (r.offset + r.length)] == r.ids
    assert sum(s.n_tokens for s in whole.values()) == sum(r.length for r in rows)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0


def test_all_documents(spark, small_dir):
    rows = run_packing(spark, small_dir).collect()
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    assert {r.doc_id for r in rows} == set(texts)
    tokens, held = Counter(), defaultdict(list)
    for r in rows:
        tokens[r.doc_id] += r.length
        held[r.sequence_id].append((r.offset, r.length))
    for i in list(texts)[:50]:
        assert tokens[i] == len(expected_ids(texts[i]))
    for pieces in held.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(pieces), sorted(pieces)[1:]))
        assert sum(n for _, n in pieces) <= 2048
    assert len(held) <= -(-sum(tokens.values()) // 2048) * 1.01 + 1
