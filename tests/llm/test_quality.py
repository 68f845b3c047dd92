"""Quality selection: accuracy on documents that the model has not seen, and its limits."""

import random

from pyspark.sql import functions as F

from quarry.llm.quality import fit_quality, keep_good, kth_largest, resample


def corpus(n=600):
    """Invented prose, and junk of three kinds for every sixth document."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(["an", "er", "the", "in", "on", "st"], k=rng.randrange(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(20, 300))]
        if i % 6 == 0:
            words = [[w.upper() + "!!" for w in words], [w + "%%%" for w in words], [w for w in words[:9] for _ in range(12)]][i // 6 % 3]
        rows.append((i, " ".join(words), int(i % 6 > 0)))
    return rows


def test_held_out_accuracy(spark):
    rows = corpus()
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").coalesce(3)
    docs, labels = table.drop("quality").withColumn("selected", F.lit(1)), table.filter("doc_id % 4 = 1 OR doc_id % 24 = 0").select("doc_id", "quality")
    got = {r["doc_id"]: r["selected"] for r in resample(docs, fit_quality(docs, labels)).collect()}
    held_out = [(got[i], bool(q)) for i, _, q in rows if i % 4 != 1 and i % 24]
    assert sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
    left = keep_good(docs, labels)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {i for i, s in got.items() if s}


def test_sample_size_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "x"), (4, "w " * 50_000)], "doc_id long, text string").coalesce(2)
    labels = spark.createDataFrame([(3, 1), (4, 0), (None, 1), (2, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    rows = resample(docs, model, k=2).collect()
    assert len(rows) == 6 and 2 <= sum(r["selected"] for r in rows) <= 3
    assert {r["log_weight"] for r in rows if r["doc_id"] in (1, 2)} == {0.0}
    assert resample(docs.limit(0), model).count() == 0
    assert keep_good(docs, labels.limit(0)).count() == 6


def test_kth_largest(spark):
    values = [random.Random(5).gauss(0, 10) for _ in range(3000)] + [1.5] * 500
    df = spark.createDataFrame([(v,) for v in values], "v double").coalesce(2)
    for k in (1, 2, 1700, 3500):
        assert kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]
