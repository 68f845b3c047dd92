"""Generic operators on small hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators.latest import upsert
from quarry.operators.topk import top_k, top_per_group


def test_upsert_latest_row_per_key_wins(spark):
    base = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], "k int, v string, seq int")
    updates = spark.createDataFrame([(2, "c", 1), (2, "d", 2), (3, "e", 1)], "k int, v string, seq int")
    got = sorted((r.k, r.v) for r in upsert(base, updates, ["k"], ["seq"]).collect())
    assert got == [(1, "a"), (2, "d"), (3, "e")]


def test_top_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("h", "a", 5), ("h", "b", 5), ("h", "c", 1), ("g", "z", 2)], "g string, t string, v int")
    got = sorted((r.g, r.t) for r in top_per_group(df, ["g"], [F.col("v").desc()]).collect())
    assert got == [("g", "z"), ("h", "a"), ("h", "b")]


def test_top_k_numbers_the_first_rows(spark):
    df = spark.range(100).select((F.col("id") % 17).alias("v"), F.col("id").alias("i"))
    got = [(r.rank, r.v, r.i) for r in top_k(df, [F.col("v").desc(), F.col("i").asc()], 3).collect()]
    assert got == [(1, 16, 16), (2, 16, 33), (3, 16, 50)]
