"""Tables in buckets: updates equal a full upsert and leave other files alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import comments as C
from quarry.sources.schemas import COMMENT_SCHEMA
from tests.rows import frame


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_merged_dumps_equal_a_full_upsert(spark, odd_dir, small_dir, tmp_out):
    for name, folder in (("odd", odd_dir), ("small", small_dir)):
        comments = C.load(spark, folder)
        table = C.stored_comments(spark, f"{tmp_out}/{name}", buckets=8)
        assert table.read().count() == 0
        part = F.pmod(F.xxhash64("id", "retrieved_on"), F.lit(3))
        for p in (2, 0, 1):  # later snapshots may arrive before earlier ones
            C.merge_dump(table, comments.filter(part == p))
        assert _rows(table.read()) == _rows(C.keyed_upsert(comments))
        files = set(table.read().inputFiles())
        again = C.merge_dump(table, comments)
        assert again.filter("added + updated + score_change != 0").count() == 0
        assert set(table.read().inputFiles()) == files


def test_report_and_untouched_files(spark, tmp_out):
    def dump(*rows):
        return frame(spark, COMMENT_SCHEMA, [dict(zip(("id", "retrieved_on", "subreddit", "score"), r)) for r in rows])

    table = C.stored_comments(spark, f"{tmp_out}/t")
    C.merge_dump(table, dump(*[(f"c{i}", 10, "a", 1) for i in range(200)], ("n", 10, "b", None)))
    before = set(table.read().inputFiles())
    report = C.merge_dump(table, dump(("c1", 11, "a", 5), ("c1", 12, "a", 4), ("c2", 9, "a", 9), ("n", 11, "b", 3),
                                      ("new", 1, "c", 2), ("lost", 1, None, 2)))
    assert sorted(map(tuple, report.collect())) == [("a", 0, 1, 199, 3), ("b", 0, 1, 0, 0), ("c", 1, 0, 0, 0)]
    assert 1 <= len(before - set(table.read().inputFiles())) <= 4


def test_unfinished_update_is_not_seen(spark, tmp_out):
    """As if an update had stopped before its list was complete, an unfinished list is laid there."""
    table = C.stored_comments(spark, f"{tmp_out}/t", buckets=2)
    one = frame(spark, COMMENT_SCHEMA, [{"id": "a", "retrieved_on": 1}])
    table.put(one)
    spark.createDataFrame([(0, 2), (1, 2)], "bucket int, version long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_out}/t/index/2")
    assert table.read().count() == 1
    table.put(one.withColumn("id", F.lit("b")))
    assert sorted(r.id for r in table.read().collect()) == ["a", "b"]
