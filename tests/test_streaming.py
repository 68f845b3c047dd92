"""Streaming jobs: several micro-batches and a restart from the checkpoint give the
batch answer, with nothing lost or counted twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.plans import comments as C
from quarry.plans import logs as L
from quarry.sources import schemas
from quarry.sources.readers import read_store, read_table, table_path
from quarry.streaming import jobs as S
from quarry.streaming.runner import run_to_completion
from quarry.streaming.sources import read_messages, read_table_stream


def _messages(spark, values, offset0=0):
    return spark.createDataFrame([(0, offset0 + i, None, v.encode()) for i, v in enumerate(values)],
                                 schemas.MESSAGE_SCHEMA)


def _rows(df):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())


def test_regression_hand_case_over_two_batches(spark, tmp_out):
    topic = os.path.join(tmp_out, "topic")
    _messages(spark, ["1 5", "2 7"]).write.parquet(f"{topic}/a")
    stream = read_messages(spark, fmt="parquet", path=topic, options={"recursiveFileLookup": "true"},
                           max_files_per_trigger=1)
    result, checkpoint = f"{tmp_out}/result", f"{tmp_out}/checkpoint"
    run_to_completion(S.stream_regression(stream, result, checkpoint))
    first = spark.read.parquet(result).first()
    assert abs(first.intercept - 3) < 1e-9 and abs(first.slope - 2) < 1e-9
    # A second batch arrives after the query stopped; the restart continues from the checkpoint.
    _messages(spark, ["3 9", "bad", "", "4", "5  1", "6 15 99"], offset0=2).write.parquet(f"{topic}/b")
    stream = read_messages(spark, fmt="parquet", path=topic, options={"recursiveFileLookup": "true"},
                           max_files_per_trigger=1)
    run_to_completion(S.stream_regression(stream, result, checkpoint))
    final = spark.read.parquet(result).first()
    batch = S.point_regression(spark.read.option("recursiveFileLookup", "true").parquet(topic)).first()
    assert batch.n == 4
    assert abs(final.intercept - batch.intercept) < 1e-9 and abs(final.slope - batch.slope) < 1e-9


def test_stream_average_score_with_restart(spark, small_dir, tmp_out):
    comments = C.load(spark, small_dir)
    folder = os.path.join(tmp_out, "comments")
    parts = comments.withColumn("__part", F.abs(F.xxhash64("id", "retrieved_on")) % 3)
    for p in range(3):
        parts.filter(F.col("__part") == p).drop("__part").write.parquet(f"{folder}/p{p}")
    result, checkpoint = f"{tmp_out}/result", f"{tmp_out}/checkpoint"

    def run():
        stream = read_table_stream(spark, folder, schemas.COMMENT_SCHEMA, options={"recursiveFileLookup": "true"},
                                   max_files_per_trigger=1)
        run_to_completion(S.stream_average_score(stream, result, checkpoint))

    run()
    run()  # a restart with nothing new must not count anything twice
    got = {r.subreddit: r.avg_score for r in S.average_score_table(spark, result).read().collect()}
    want = {r.subreddit: r.avg_score for r in C.average_score(comments).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_stream_log_bytes_equals_batch(spark, small_dir, tmp_out):
    lines = read_table(spark, small_dir, "access_lines")
    got = S.run_stream_log_bytes(spark, small_dir, work=f"{tmp_out}/w")
    want = L.host_totals(L.log_parse(lines)).select("host", F.col("n").alias("requests"), F.col("b").alias("bytes"))
    assert _rows(got) == _rows(want)


def _arrive(spark, lines, folder):
    gz = lines.filter(F.col("file_name").contains(".gz")).select(F.col("line").alias("value"))
    plain = lines.filter(~F.col("file_name").contains(".gz")).select(F.col("line").alias("value"))
    gz.write.option("compression", "gzip").text(f"{folder}/gz")
    plain.write.text(f"{folder}/plain")


def test_incremental_log_load_loads_each_file_once(spark, small_dir, tmp_out):
    lines = read_table(spark, small_dir, "access_lines")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    half = len(names) // 2
    landing, table = f"{tmp_out}/landing", f"{tmp_out}/table"
    _arrive(spark, lines.filter(F.col("file_name").isin(names[:half])), f"{landing}/a")
    first = L.load_logs_incrementally(spark, landing, table)
    first_rows = {r.id: tuple(r) for r in first.collect()}
    L.load_logs_incrementally(spark, landing, table)  # restart, nothing new
    assert read_store(spark, table, options={"recursiveFileLookup": "true"}).count() == len(first_rows)
    _arrive(spark, lines.filter(F.col("file_name").isin(names[half:])), f"{landing}/b")
    final = L.load_logs_incrementally(spark, landing, table)
    final_rows = {r.id: tuple(r) for r in final.collect()}
    assert len(final_rows) == final.count()
    assert all(final_rows[i] == row for i, row in first_rows.items())
    want = L.log_parse(L.gzip_files_only(lines))
    assert _rows(final.select(*L.LOG_COLUMNS)) == _rows(want)


def test_table_file_streams_from_its_folder(spark, small_dir):
    stream = read_table_stream(spark, table_path(small_dir, "point_messages"), schemas.MESSAGE_SCHEMA)
    assert stream.isStreaming


def test_incremental_load_keeps_the_rows_of_a_full_load(spark, tmp_out):
    """New files are added to a table that a full load wrote; earlier ids stay."""
    line = 'h{}.example - - [01/Jun/2025:10:20:{} -0400] "GET /a HTTP/1.0" 200 5'
    full = spark.createDataFrame([("web.gz", line.format(i, "10")) for i in range(3)], "file_name string, line string")
    L.with_row_ids(L.log_parse(full)).write.parquet(f"{tmp_out}/table")
    before = {tuple(r) for r in spark.read.parquet(f"{tmp_out}/table").select("id", "host").collect()}
    for turn, second in enumerate(["59", "60"]):  # second 60 is not a valid time
        new = spark.createDataFrame([(line.format(9 + turn, second),)], "value string")
        new.write.option("compression", "gzip").text(f"{tmp_out}/landing/{turn}")
        after = {tuple(r) for r in L.load_logs_incrementally(spark, f"{tmp_out}/landing", f"{tmp_out}/table").select("id", "host").collect()}
        assert before < after and {h for _, h in after - before} == {"h9.example"}


def test_full_load_remembers_its_files(spark, tmp_out):
    line = 'h{}.example - - [01/Jun/2025:10:20:00 -0400] "GET /a HTTP/1.0" 200 5'
    landing, table = f"{tmp_out}/landing", f"{tmp_out}/table"
    spark.createDataFrame([(line.format(i),) for i in range(3)], "value string").write.option("compression", "gzip").text(f"{landing}/1")
    before = {tuple(r) for r in L.run_log_load_files(spark, landing, table).collect()}
    assert len(before) == 3
    assert {tuple(r) for r in L.load_logs_incrementally(spark, landing, table).collect()} == before
    assert L.run_log_total_bytes(spark, "", table).first().total_bytes == 15
    assert L.run_log_load_files(spark, landing, table).count() == 3  # replaced, not added


def test_stop_between_write_and_commit_keeps_ids(spark, tmp_out):
    """As if the run had ended before it could record its batch, the record is taken away."""
    line = 'h{}.example - - [01/Jun/2025:10:20:00 -0400] "GET /a HTTP/1.0" 200 5'
    landing, table = f"{tmp_out}/landing", f"{tmp_out}/table"
    spark.createDataFrame([(line.format(i),) for i in range(3)], "value string").write.option("compression", "gzip").text(f"{landing}/1")
    before = {tuple(r) for r in L.load_logs_incrementally(spark, landing, table).collect()}
    for name in ("0", ".0.crc"):
        os.remove(f"{table}/_checkpoint/commits/{name}")
    assert {tuple(r) for r in L.load_logs_incrementally(spark, landing, table).collect()} == before


def test_points_need_whole_numbers(spark):
    values = ["1 5\n", "1e-1 2", "-3 +4.5", "1 5 x", "1", "a 1", "1e 2"]
    messages = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    assert sorted(tuple(r) for r in S.parse_points(messages).collect()) == [(-3.0, 4.5), (0.1, 2.0), (1.0, 5.0)]


def test_running_totals_rewrite_only_changed_buckets(spark, tmp_out):
    """A second batch about one host leaves the files of other buckets alone, and a batch that is
    run again, as after a stop before its record, changes no total."""
    line = 'h{}.example - - [01/Jun/2025:10:20:00 -0400] "GET /a HTTP/1.0" 200 5'
    folder, result, checkpoint = f"{tmp_out}/lines", f"{tmp_out}/result", f"{tmp_out}/checkpoint"
    table = S.host_bytes_table(spark, result)

    def arrive(name, hosts):
        spark.createDataFrame([("web", line.format(h)) for h in hosts], schemas.LINES_SCHEMA).write.parquet(f"{folder}/{name}")

    def run():
        stream = read_table_stream(spark, folder, schemas.LINES_SCHEMA, options={"recursiveFileLookup": "true"})
        run_to_completion(S.stream_log_bytes(stream, result, checkpoint))
        return {r.host: (r.requests, r.bytes) for r in table.read().collect()}

    arrive("a", range(100))
    assert run() == {f"h{h}.example": (1, 5) for h in range(100)}
    before = set(table.read().inputFiles())
    arrive("b", [7, 7])
    want = {f"h{h}.example": (3, 15) if h == 7 else (1, 5) for h in range(100)}
    assert run() == want
    assert len(before - set(table.read().inputFiles())) == 1
    for name in ("1", ".1.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    assert run() == want
