"""Hand-worked log cases, the keyed table and reading only gzip files."""

from __future__ import annotations

import gzip
import os

from quarry.plans import logs as L
from quarry.sources.schemas import LINES_SCHEMA
from tests.rows import frame


def _line(host, size, method="GET", proto=" HTTP/1.0", time="01/Aug/1995:00:00:01"):
    return f'{host} - - [{time} -0400] "{method} /a{proto}" 200 {size}'


HAND = [_line("h1", 100), _line("h2", 150), _line("h2", 150), _line("h3", 50), _line("h3", 50),
        _line("h3", 100), _line("h3", "-"), _line("h4", 5, method="get"), _line("h4", 5, proto=""),
        _line("h4", 5, time="31/Jun/1995:00:00:01"), _line("h4", 5, time="01/Foo/1995:00:00:01"), "truncated"]


def _lines(spark, lines=HAND, file_name="access.log.gz"):
    return frame(spark, LINES_SCHEMA, [{"file_name": file_name, "line": l} for l in lines])


def test_parse_and_rejects_partition_the_input(spark):
    lines = _lines(spark)
    parsed, rejected = L.log_parse(lines), L.log_rejects(lines)
    assert parsed.count() == 6 and rejected.count() == 6
    row = parsed.filter("host = 'h1'").first()
    assert str(row.date_time) == "1995-08-01 00:00:01" and row.path == "/a" and row.bytes == 100


def test_correlation_hand_case(spark):
    row = L.log_correlation(_lines(spark)).first()
    assert abs(row.r - 0.5) < 1e-12 and abs(row.r2 - 0.25) < 1e-12
    text = [r.line for r in L.format_correlation(L.log_correlation(_lines(spark))).collect()]
    assert text == ["r = 0.500000", "r^2 = 0.250000"]


def test_correlation_null_when_counts_constant(spark):
    row = L.log_correlation(_lines(spark, [_line("a", 1), _line("b", 2)])).first()
    assert row.r is None and row.r2 is None


def test_log_table_ids_and_total(spark, tmp_out):
    L.store_log_table(L.log_load(_lines(spark)), f"{tmp_out}/t")
    table = L.read_log_table(spark, f"{tmp_out}/t")
    assert table.count() == 6 and table.select("id").distinct().count() == 6
    assert L.log_total_bytes(table).first().total_bytes == 600
    L.store_log_table(L.log_load(_lines(spark)), f"{tmp_out}/t", mode="append")
    assert L.read_log_table(spark, f"{tmp_out}/t").count() == 12
    assert L.correlation(L.read_log_table(spark, f"{tmp_out}/t")).first().r is not None


def test_total_bytes_of_empty_table_is_zero(spark):
    empty = L.log_parse(_lines(spark, ["nothing here"]))
    assert L.log_total_bytes(empty).first().total_bytes == 0


def test_only_gzip_file_names_are_loaded(spark, tmp_out):
    folder = os.path.join(tmp_out, "logs")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "web-1.log.gz"), "wt") as fh:
        fh.write(_line("h1", 10) + "\n" + _line("h2", 20) + "\n")
    with open(os.path.join(folder, "web-2.log"), "w") as fh:
        fh.write(_line("h3", 30) + "\n")
    table = L.run_log_load_files(spark, folder, f"{tmp_out}/t")
    assert sorted(r.host for r in table.collect()) == ["h1", "h2"]


def test_top_paths_ties_by_path(spark):
    lines = _lines(spark, [_line("h", 1).replace("/a", p) for p in ["/b", "/a", "/c", "/c"]])
    got = [tuple(r) for r in L.log_top_paths(lines, k=2).collect()]
    assert got == [(1, "/c", 2, 2), (2, "/a", 1, 1)]


def _rows_scanned(df):
    """Rows that the Parquet scan of ``df`` has passed on."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numOutputRows").get().value()


def test_host_lookup_returns_all_and_only_the_hosts_rows(spark, tmp_out):
    L.store_log_table(L.log_load(_lines(spark)), f"{tmp_out}/t")
    L.store_log_table(L.log_load(_lines(spark, [_line("h2", 7), _line("H2", 1)])), f"{tmp_out}/t/arrived-1")
    table = L.read_log_table(spark, f"{tmp_out}/t")
    found = L.log_host_lookup(table, ["h2", "h2", "h1", "unknown", "h%"])
    assert sorted((r.host, r.bytes) for r in found.collect()) == [("h1", 100), ("h2", 7), ("h2", 150), ("h2", 150)]
    assert L.log_host_lookup(table, []).count() == 0
    everything = sorted(map(tuple, table.collect()))
    assert sorted(map(tuple, L.log_host_lookup(table, table).collect())) == everything
    assert sorted(map(tuple, L.log_host_lookup(table, [r.host for r in table.collect()]).collect())) == everything


def test_host_lookup_skips_most_row_groups(spark, tmp_out):
    """Both in sorted files and in ones whose host ranges overlap, which only Bloom filters tell apart."""
    rows = spark.range(200_000).selectExpr("uuid() AS id", "concat('host-', sha1(string(id))) AS host",
                                           "timestamp_ntz'2025-06-01 00:00:00' AS date_time", "'/a' AS path", "id AS bytes")
    hosts = [r.host for r in rows.filter("bytes % 50000 = 1").select("host").collect()] + ["host-z"]
    L.store_log_table(rows, f"{tmp_out}/sorted")
    rows.repartition(16).write.options(**L.HOST_FILTER).parquet(f"{tmp_out}/mixed")
    for name, most in (("sorted", 100_000), ("mixed", 60_000)):
        found = L.log_host_lookup(L.read_log_table(spark, f"{tmp_out}/{name}"), hosts)
        assert found.count() == 4
        assert _rows_scanned(found) <= most
