"""Source mixing: every part of the output keeps to the target shares."""

from collections import Counter

from quarry.llm import mixing
from quarry.llm.mixing import in_mixed_order, mix_sources, tempered_weights


def documents(spark):
    sizes = {"a": 3000, "b": 900, "c": 300, None: 40, "z": 7}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))] + [(None, "a"), (None, "a"), (5, "a")]
    return spark.createDataFrame([(i, s, f"text {i}", 1, 2) for i, s in rows], "doc_id long, source string, text string, lane int, mix int").coalesce(4)


def test_shares_hold_everywhere(spark):
    docs = documents(spark)
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 1.0), (None, 0.7)], "source string, weight double")
    rows = [r.asDict(True) for r in mix_sources(docs, weights, block_docs=4).collect()]
    assert Counter(r["text"] for r in rows) == Counter(r["text"] for r in docs.collect())
    assert {r["source"] for r in rows if r["mix"]["slot"] is None} == {"z"}
    slots = {r["mix"]["slot"]: (r["source"], r["mix"]["block"]) for r in rows if r["source"] != "z"}
    assert len(slots) == len(set(slots.values()))
    last = min(max(s for s, (x, _) in slots.items() if x == name) for name in ("a", "b", "c", None))
    share = {"a": 5 / 9.7, "b": 3 / 9.7, "c": 1 / 9.7, None: 0.7 / 9.7}
    for end in range(1, last):
        for name, w in share.items():
            blocks = [b for s, (x, b) in slots.items() if x == name and s < end]
            # Blocks that no document fell into still count: a source's blocks come in order.
            assert max(blocks, default=-1) + 1 < end * w * 1.001 + 1
    for r in rows:
        if r["source"] != "z":
            assert r["mix"]["release"] <= r["mix"]["slot"] < r["mix"]["deadline"]


def test_shares_do_not_drift(spark):
    """A source with one slot in 8,001 waits that long for its second block."""
    sizes = {"often": 16_000, "seldom": 60}
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))], "doc_id long, source string")
    weights = spark.createDataFrame([("often", 8000.0), ("seldom", 1.0)], "source string, weight double")
    rows = mix_sources(docs, weights, block_docs=1).filter("source = 'seldom'").collect()
    assert len(rows) == 60
    assert all(r["mix"]["block"] * 8001 <= r["mix"]["slot"] < (r["mix"]["block"] + 1) * 8001 for r in rows)


def test_each_of_many_sources_has_its_share(spark):
    """Seven hundred sources, of which the last has no weight."""
    share = {f"s{i}": 1 + i % 5 for i in range(699)} | {"none": 0}
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(s for s in share for _ in range(6))], "doc_id long, source string")
    weights = spark.createDataFrame([(s, float(w)) for s, w in share.items()], "source string, weight double")
    rows, total = mix_sources(docs, weights, block_docs=1).collect(), sum(share.values())
    assert len(rows) == 4200 and {r["source"] for r in rows if r["mix"]["slot"] is None} == {"none"}
    for r in rows:
        if r["source"] != "none":
            block, slot, w = r["mix"]["block"], r["mix"]["slot"], share[r["source"]]
            assert block * total // w <= slot < -(-(block + 1) * total // w)


def test_blocks_are_full(spark):
    docs = documents(spark)
    sizes = Counter(r["source"] for r in docs.collect())
    held = Counter((r["source"], r["mix"]["block"]) for r in mix_sources(docs, tempered_weights(docs), block_docs=50).collect())
    assert held == {(s, b): min(50, n - 50 * b) for s, n in sizes.items() for b in range(-(-n // 50))}


def test_order_and_columns(spark):
    docs = documents(spark)
    mixed = in_mixed_order(docs, tempered_weights(docs), block_docs=8)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert Counter(r["text"] for r in rows) == Counter(r["text"] for r in docs.collect())
    start = Counter(r["source"] for r in rows[:600])
    assert start["a"] < 400 and start["b"] > 120 and start["c"] > 60
    empty = docs.limit(0)
    assert in_mixed_order(empty, tempered_weights(empty)).count() == 0


def test_pieces_and_spans_change_nothing(spark, monkeypatch):
    """Small pieces of the schedule and spans of few buckets give the same result as whole ones."""
    docs = documents(spark).filter("doc_id IS NOT NULL AND doc_id != 5").drop("mix")
    rows = lambda: sorted((r.doc_id, *r.mix) for r in mix_sources(docs, weights, block_docs=4).filter("mix.slot IS NOT NULL").collect())
    weights = tempered_weights(docs)
    whole = rows()
    monkeypatch.setattr(mixing, "SPAN_BUCKETS", 3)
    monkeypatch.setattr(mixing, "BUCKET_DOCS", 16)
    assert len(rows()) == len(whole)
    monkeypatch.setattr(mixing, "BUCKET_DOCS", 256)
    assert rows() == whole
    one = next(mixing.schedule([5.0, 3.0, 0.0], [40, 9, 3]))
    assert sum((p.to_pylist() for p in mixing.schedule([5.0, 3.0, 0.0], [40, 9, 3], piece=7)), []) == one.to_pylist()
