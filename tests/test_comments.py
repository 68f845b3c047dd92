"""Hand-worked cases and laws of the comment jobs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.plans import comments as C
from quarry.sources.schemas import COMMENT_SCHEMA
from tests.rows import frame


def _comments(spark, rows):
    filled = []
    for i, r in enumerate(rows):
        base = {"id": f"c{i}", "created_utc": str(1748736000 + i), "retrieved_on": 1750000000,
                "link_id": "t3_x", "parent_id": "t3_x", "name": f"t1_c{i}"}
        base.update(r)
        filled.append(base)
    return frame(spark, COMMENT_SCHEMA, filled)


def _sample(spark):
    return _comments(spark, [
        {"subreddit": "tea", "score": 3, "author": "a"},
        {"subreddit": "tea", "score": 1, "author": "b"},
        {"subreddit": "ELM", "score": 0, "author": "c"},
        {"subreddit": "ELM", "score": -2, "author": "d"},
        {"subreddit": "cat", "score": 4, "author": "e"},
        # broken records: made up for the test
        {"subreddit": None, "score": 5, "author": "f"},
        {"subreddit": "tea", "score": None, "author": "g"},
    ])


def test_average_score(spark):
    got = {r.subreddit: r.avg_score for r in C.average_score(_sample(spark)).collect()}
    assert got == {"ELM": -1.0, "cat": 4.0, "tea": 2.0}


def test_comment_split_zero_is_negative(spark):
    rows = C.comment_split(_sample(spark), "e").collect()
    pos = sorted(r.author for r in rows if r.polarity == "positive")
    neg = sorted(r.author for r in rows if r.polarity == "negative")
    assert pos == ["a", "b"] and neg == ["c", "d"]


def test_comment_split_ignores_case(spark):
    rows = C.comment_split(_comments(spark, [{"subreddit": "CETPLARS", "score": 1, "author": "x"}]), "e").collect()
    assert len(rows) == 1


def test_comment_split_write_makes_two_folders(spark, tmp_out, small_dir):
    out = f"{tmp_out}/split"
    result = C.run_comment_split(spark, small_dir, out=out)
    back = spark.read.json(out)
    assert back.count() == result.count()
    assert {r.polarity for r in back.select("polarity").distinct().collect()} == {"positive", "negative"}


def test_relative_score_drops_non_positive_means(spark):
    expected = [(1.5, "a"), (1.0, "e"), (0.5, "b")]
    for df in (C.relative_score(_sample(spark)), C.relative_score_broadcast(_sample(spark))):
        assert [(r.relative_score, r.author) for r in df.collect()] == expected


def test_relative_score_broadcast_plan_broadcasts_means(spark, small_dir):
    plan = C.relative_score_broadcast(C.load(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_relative_score_json_arrays(spark, tmp_out):
    out = f"{tmp_out}/rel"
    from quarry.sources import sinks
    sinks.write_json_arrays(C.relative_score(_sample(spark)), out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ['[0.5,"b"]', '[1.0,"e"]', '[1.5,"a"]']


def test_comment_load_law(spark, odd_dir, tmp_out):
    source = C.load(spark, odd_dir)
    n_bad = C.store_comments(source, f"{tmp_out}/t", f"{tmp_out}/q")
    n_good = spark.read.parquet(f"{tmp_out}/t").count()
    assert n_good + n_bad == source.count()
    assert n_bad > 0


def test_keyed_upsert_laws(spark, odd_dir):
    source = C.load(spark, odd_dir)
    once = C.keyed_upsert(source)
    assert once.count() == source.select("id").distinct().count()
    assert once.select("id").distinct().count() == once.count()
    twice = C.keyed_upsert(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_keyed_upsert_refuses_to_overwrite_input(spark, odd_dir):
    from quarry.sources.readers import table_path
    try:
        C.run_keyed_upsert(spark, odd_dir, out=table_path(odd_dir, C.TABLE))
    except ValueError:
        return
    raise AssertionError("writing over the input must fail")


def test_rows_to_threshold_hand_case(spark):
    rows = _comments(spark, [
        {"author": "a", "score": 4, "created_utc": "100"}, {"author": "a", "score": 6, "created_utc": "200"},
        {"author": "a", "score": 1, "created_utc": "300"}, {"author": "b", "score": 12, "created_utc": "100"},
        {"author": "c", "score": 1, "created_utc": "100"}, {"author": "c", "score": 2, "created_utc": "200"},
    ])
    result = C.comment_rows_to_threshold(rows, threshold=10, bucket_seconds=150)
    assert {r.author: r.n_rows for r in result.collect()} == {"a": 2, "b": 1, "c": None}
    assert C.rows_to_threshold_mean(result).first()[0] == 1.5


def test_rows_to_threshold_many_buckets_equals_brute_force(spark):
    # One prolific author spread over many time buckets, scores rising and falling.
    rows, expected = [], {}
    for author, n in (("heavy", 400), ("light", 7)):
        running, hit = 0, None
        for i in range(n):
            score = (i * 37) % 11 - 4
            running += score
            if hit is None and running >= 60:
                hit = i + 1
            rows.append({"id": f"{author}{i:04d}", "author": author, "score": score, "created_utc": str(1000 + i * 7)})
        expected[author] = hit
    result = C.comment_rows_to_threshold(_comments(spark, rows), threshold=60, bucket_seconds=50)
    assert {r.author: r.n_rows for r in result.collect()} == expected


def test_subreddit_author_overlap_brute_force(spark, odd_dir):
    source = C.load(spark, odd_dir)
    pairs = {(r.subreddit_a, r.subreddit_b): r.shared_authors
             for r in C.subreddit_author_overlap(source, min_shared=1).collect()}
    members = {}
    for r in (source.filter(F.col("subreddit").isNotNull() & F.col("author").isNotNull()
                            & (F.col("author") != "[deleted]")).select("subreddit", "author").distinct().collect()):
        members.setdefault(r.subreddit, set()).add(r.author)
    names = sorted(members)
    brute = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            n = len(members[a] & members[b])
            if n:
                brute[(a, b)] = n
    assert pairs == brute


def test_overlap_heavy_member(spark):
    # One author in every forum, others in one or two.
    rows = [{"subreddit": f"f{i:02d}", "author": "everywhere", "score": 1} for i in range(30)]
    rows += [{"subreddit": "f00", "author": "x", "score": 1}, {"subreddit": "f01", "author": "x", "score": 1}]
    result = C.subreddit_author_overlap(_comments(spark, rows), min_shared=1)
    got = {(r.subreddit_a, r.subreddit_b): r.shared_authors for r in result.collect()}
    assert len(got) == 30 * 29 // 2
    assert got[("f00", "f01")] == 2 and got[("f00", "f02")] == 1


def test_thread_depth_hand_case(spark):
    rows = _comments(spark, [
        {"id": "a", "parent_id": "t3_x"}, {"id": "b", "parent_id": "t1_a"}, {"id": "c", "parent_id": "t1_b"},
        {"id": "d", "parent_id": "t1_zz"}, {"id": "e", "parent_id": "t1_d"},
    ])
    got = {r.id: r.depth for r in C.comment_thread_depth(rows).collect()}
    assert got == {"a": 1, "b": 2, "c": 3, "d": None, "e": None}


def test_thread_depth_long_chain(spark):
    n = 300
    rows = [{"id": "n0", "parent_id": "t3_x"}] + [{"id": f"n{i}", "parent_id": f"t1_n{i - 1}"} for i in range(1, n)]
    got = {r.id: r.depth for r in C.comment_thread_depth(_comments(spark, rows)).collect()}
    assert all(got[f"n{i}"] == i + 1 for i in range(n))


def test_approx_distinct_authors_within_bounds(spark, small_dir):
    source = C.load(spark, small_dir)
    approx = {r.subreddit: r.n_authors for r in C.approx_distinct_authors(source).collect()}
    exact = {r.subreddit: r.n for r in source.filter(F.col("subreddit").isNotNull() & F.col("author").isNotNull())
             .groupBy("subreddit").agg(F.count_distinct("author").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_score_quantiles_within_bounds(spark, small_dir):
    source = C.load(spark, small_dir)
    got = {r.subreddit: r for r in C.score_quantiles(source).collect()}
    latest = C.latest_snapshot(source.filter(F.col("subreddit").isNotNull() & F.col("score").isNotNull()))
    values = {}
    for r in latest.select("subreddit", "score").collect():
        values.setdefault(r.subreddit, []).append(r.score)
    assert set(got) == set(values)
    for k, scores in values.items():
        n = len(scores)
        assert got[k].n == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90)):
            target = math.ceil(q * n)
            assert sum(s < v for s in scores) <= target + 0.01 * n
            assert sum(s <= v for s in scores) >= target - 0.01 * n


def test_comment_sample_size_and_repeatability(spark, small_dir):
    source = C.load(spark, small_dir)
    n, p = source.count(), 0.1
    first = C.comment_sample(source, p, seed=3)
    size = first.count()
    assert abs(size - n * p) <= 5 * math.sqrt(n * p * (1 - p))
    again = C.comment_sample(C.load(spark, small_dir), p, seed=3)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_rows_to_threshold_writes_mean_alongside(spark, odd_dir, tmp_out):
    result = C.run_rows_to_threshold(spark, odd_dir, threshold=10, out=f"{tmp_out}/r")
    mean = spark.read.json(f"{tmp_out}/r/mean").first()[0]
    values = [r.n_rows for r in result.collect() if r.n_rows is not None]
    assert abs(mean - sum(values) / len(values)) < 1e-9


def test_sample_does_not_depend_on_how_files_are_split(spark, small_dir):
    drawn = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        drawn.append(sorted(map(str, C.run_comment_sample(spark, small_dir, 0.1).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert drawn[0] == drawn[1] and drawn[0]


def test_sliced_broadcast_equals_the_shuffle_join(spark, odd_dir):
    table = C.load(spark, odd_dir)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(C.relative_score_broadcast(table, slice_forums=7)) == rows(C.relative_score(table))


def _plain_keywords(rows, k):
    """The same scores from a plain count; ``rows`` are the latest snapshots."""
    counts = defaultdict(Counter)
    for r in rows:
        if r.subreddit is not None and r.body is not None and r.body not in ("[deleted]", "[removed]"):
            counts[r.subreddit].update(t.lower() for t in re.split(r"[!-/:-@\[-`{-~ \t\n\r\x0b\x0c]+", r.body) if t)
    counts = {forum: words for forum, words in counts.items() if words}
    forums = Counter(w for words in counts.values() for w in words)
    out = []
    for forum, words in counts.items():
        scored = sorted((-round(n * math.log(len(counts) / forums[w]), 6), w.encode(), n) for w, n in words.items() if forums[w] < len(counts))
        out += [(forum, i, w.decode(), n, -s) for i, (s, w, n) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_keywords_equal_a_plain_count(spark, request, folder):
    comments = C.load(spark, request.getfixturevalue(folder))
    rows = C.latest_snapshot(comments.filter("subreddit IS NOT NULL AND body IS NOT NULL")).select("subreddit", "body").collect()
    found, want = sorted(tuple(r) for r in C.subreddit_keywords(comments).collect()), _plain_keywords(rows, 20)
    assert [r[:4] for r in found] == [r[:4] for r in want]
    assert all(abs(a[4] - b[4]) < 2e-6 for a, b in zip(found, want))
