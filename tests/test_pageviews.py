"""Hand-worked cases of the page-view jobs and the bounds of the approximate ranking."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import pageviews as P
from quarry.sources.schemas import LINES_SCHEMA
from tests.rows import frame

HOUR_FILE = "pagecounts-20250601-130000-00.gz"


def _lines(spark, lines, file_name=HOUR_FILE):
    return frame(spark, LINES_SCHEMA, [{"file_name": file_name, "line": l} for l in lines])


def _one_hour(spark):
    return _lines(spark, ["en A 5 100", "en B 5 100", "en Main_Page 9 1", "en Special:X 8 1", "de Z 9 1",
                          "EN Loud 1 1", "bad line", "", "en C x 1", "en D 3", "en E 4 5 extra"])


def test_hourly_max_views(spark):
    assert [tuple(r) for r in P.hourly_max_views(_one_hour(spark)).collect()] == [("20250601-13", 5)]


def test_hourly_top_page_breaks_ties_by_greatest_title(spark):
    assert [tuple(r) for r in P.hourly_top_page(_one_hour(spark)).collect()] == [("20250601-13", 9, "Z")]


def test_hourly_top_pages_keeps_ties(spark):
    got = [tuple(r) for r in P.hourly_top_pages(_one_hour(spark)).collect()]
    assert got == [("20250601-13", "A", 5), ("20250601-13", "B", 5)]


def test_hourly_tied_titles(spark):
    got = [tuple(r) for r in P.hourly_tied_titles(_one_hour(spark)).collect()]
    assert got == [("20250601-13", 9, "Main_Page , Z")]


def test_files_of_one_hour_are_pooled(spark):
    a = _lines(spark, ["en A 5 1"], "pagecounts-20250601-130000-00.gz")
    b = _lines(spark, ["en A 7 1"], "pagecounts-20250601-130000-01.gz")
    got = [tuple(r) for r in P.language_hourly_views(a.unionByName(b)).collect()]
    assert got == [("20250601-13", "en", 12, 1)]


def test_pagecount_load_quarantines_unusable_lines(spark, tmp_out):
    lines = _one_hour(spark)
    P.store_pagecounts(lines, f"{tmp_out}/t", f"{tmp_out}/q")
    good, bad = spark.read.parquet(f"{tmp_out}/t"), spark.read.parquet(f"{tmp_out}/q")
    assert good.count() + bad.count() == lines.count()
    assert {r.line for r in bad.collect()} == {"bad line", "", "en C x 1", "en D 3", "en E 4 5 extra"}


def test_hour_read_from_file_names(spark, tmp_out):
    import gzip
    import os
    folder = os.path.join(tmp_out, "dumps")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, HOUR_FILE), "wt") as fh:
        fh.write("en A 5 100\nen B 6 100\n")
    got = [tuple(r) for r in P.hourly_max_views(P.load_files(spark, folder)).collect()]
    assert got == [("20250601-13", 6)]


def test_daily_top_pages_ranks_and_ties(spark):
    lines = _lines(spark, ["en b 5 1", "en a 5 1", "en c 9 1", "en d 1 1"])
    got = [tuple(r)[1:] for r in P.daily_top_pages(lines, k=3).orderBy("rank").collect()]
    assert got == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]


def test_approx_top_pages_bounds(spark, small_dir):
    s = 0.01
    lines = P.load(spark, small_dir)
    english = P.ordinary_english(P.page_views(lines))
    exact = {r.title: r.v for r in english.groupBy("title").agg(F.sum("views").alias("v")).collect()}
    total = sum(exact.values())
    got = {r.title: r.views for r in P.approx_top_pages(lines, s).collect()}
    for title, v in exact.items():
        if v >= s * total:
            assert title in got
    for title, est in got.items():
        assert exact[title] >= s * total / 2
        assert abs(est - exact[title]) <= s * total / 2
