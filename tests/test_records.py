"""Text records load with their types, and malformed ones are kept as they were written."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

from pyspark.sql import DataFrameWriter

from quarry.plans import colours, comments, temperature
from quarry.sources.records import read_malformed


def _files(folder, **texts):
    os.makedirs(folder)
    for name, text in texts.items():
        with (gzip.open if name.endswith("_gz") else open)(f"{folder}/{name.replace('_', '.')}", "wt", newline="", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_comment_dump(spark, tmp_out):
    """Made-up comments; the second file is compressed."""
    first = {"id": "a", "score": 5, "body": 'two\nlines "é" 🙂 ', "archived": True, "unknown": [1]}
    bad = ["", "[1]", "null", '{"id": "b"', '{"id": "b"} {"id": "c"}', '{"id": "b"}]', "{'id': 'b'}", " x "]
    folder = _files(f"{tmp_out}/in", a_json="\n".join([json.dumps(first), *bad, '{"score": "x", "id": "d", "author": null}']), b_json_gz=' {"id": "e"}\n{}\n')
    rows = {r.id: r for r in comments.load_json_dump(spark, folder, f"{tmp_out}/table").collect()}
    assert rows.keys() == {"a", "d", "e", None} and len(rows["a"]) == 21
    assert (rows["a"].body, rows["a"].score, rows["a"].archived) == (first["body"], 5, True)
    assert rows["d"].score is None
    assert sorted(r.record for r in read_malformed(spark, f"{tmp_out}/table").collect()) == sorted(bad)


def test_records_are_stored_unsorted(spark, tmp_out, monkeypatch):
    """Good and malformed records go to their folders as they come, in one pass."""
    writers, write = [], DataFrameWriter.parquet

    def watched(writer, path, *args, **kwargs):
        writers.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    folder = _files(f"{tmp_out}/in", a_json="\n".join(['{"id": "a"}', "x", '{"id": "b"}', "y"]))
    assert {r.id for r in comments.load_json_dump(spark, folder, f"{tmp_out}/table").collect()} == {"a", "b"}
    assert {r.record for r in read_malformed(spark, f"{tmp_out}/table").collect()} == {"x", "y"}
    assert writers == ["2"] and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_colours(spark, tmp_out):
    bad = ["1,2,red", "1,2,3,red,x", "1,b,3,red", ",2,3,red", "1.5,2,3,r"]
    folder = _files(f"{tmp_out}/in", a_csv="\n".join(["1,2,3,Red ", "1,2,3,", '1,2,3,""', '1,2,3,"a ""b"",\nc"', *bad]))
    rows = colours.load_csv(spark, folder, f"{tmp_out}/table").collect()
    assert {tuple(r)[:3] for r in rows} == {(1, 2, 3)}
    assert sorted(str(r.word) for r in rows) == ["", "None", "Red ", 'a "b",\nc']
    assert sorted(r.record for r in read_malformed(spark, f"{tmp_out}/table").collect()) == sorted(bad)


def test_temperatures(spark, tmp_out):
    bad = ["s,2024-02-30,1,2,3,4", "s,2024-01-02,1,x,3,4", "s,2024-01-02,1,2,3", "s,2024-01-02,1,2,3,4,"]
    folder = _files(f"{tmp_out}/in", a_csv="\n".join(["s,2024-01-02,1.5,-0.1,,", *bad]))
    row, = temperature.load_csv(spark, folder, f"{tmp_out}/table").collect()
    assert (row.station, row.date, row.latitude, row.elevation, row.tmax) == ("s", dt.date(2024, 1, 2), 1.5, None, None)
    assert abs(row.longitude + 0.1) < 1e-8
    assert sorted(r.record for r in read_malformed(spark, f"{tmp_out}/table").collect()) == sorted(bad)
