"""Word counts, frequent words and rebalanced files."""

from __future__ import annotations

import glob
import gzip
import os

from pyspark.sql import functions as F

from quarry.plans import text as X
from quarry.sources.schemas import LINES_SCHEMA
from tests.rows import frame


def _lines(spark, lines):
    return frame(spark, LINES_SCHEMA, [{"file_name": "f.txt.gz", "line": l} for l in lines])


def test_word_count_hand_case(spark):
    got = {r.word: r["count"] for r in X.word_count(_lines(spark, ["Don't stop, don't!", "", "a_b É"])).collect()}
    assert got == {"a": 1, "b": 1, "don": 2, "stop": 1, "t": 2, "é": 1}


def test_word_count_unicode_rules(spark):
    got = {r.word: r["count"] for r in X.word_count(_lines(spark, ["İstanbul ΛΌΓΟΣ a b ¿qué? x—y \tSTRASSE ß"])).collect()}
    assert "i̇stanbul" in got and "λόγος" in got and "a b" in got and "¿qué" in got
    assert "x—y" in got and "strasse" in got and "ß" in got


def test_word_count_reads_gzip_folder(spark, tmp_out):
    folder = os.path.join(tmp_out, "corpus")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "a.txt.gz"), "wt") as fh:
        fh.write("one two\ntwo\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("TWO three\n")
    X.run_word_count_files(spark, folder, out=f"{tmp_out}/counts")
    lines = [r.value for r in spark.read.text(f"{tmp_out}/counts").collect()]
    assert lines == ["one 1", "three 1", "two 3"]


def test_approx_top_words_bounds(spark, small_dir):
    s = 0.005
    lines = X.load(spark, small_dir)
    exact = {r.word: r["count"] for r in X.word_count(lines).collect()}
    total = sum(exact.values())
    got = {r.word: r["count"] for r in X.approx_top_words(lines, s).collect()}
    assert got
    for w, c in exact.items():
        if c >= s * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= s * total / 2 and abs(est - exact[w]) <= s * total / 2


def test_rebalance_keeps_lines_and_evens_sizes(spark, small_dir, tmp_out):
    lines = X.load(spark, small_dir)
    X.rebalance_files(lines, f"{tmp_out}/even", 4)
    files = glob.glob(f"{tmp_out}/even/*.txt.gz")
    assert len(files) == 4
    sizes = [len(gzip.open(f).read()) for f in files]
    assert max(sizes) <= 2 * (sum(sizes) / len(sizes))
    back = spark.read.option("lineSep", "\n").text(f"{tmp_out}/even").select(F.col("value").alias("line"))
    assert sorted(r.line for r in back.collect()) == sorted(r.line for r in lines.select("line").collect())
