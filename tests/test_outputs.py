"""Every job that must write its result does so in the required format, read back here."""

from __future__ import annotations

import glob
import json

import pytest

from quarry.plans import comments, graph, logs, orders, pageviews, text, weather


def _lines(spark, folder):
    return [r.value for r in spark.read.option("lineSep", "\n").text(folder).collect()]


CASES = {
    "csv": [(comments.run_average_score, lambda r: f"{r.subreddit},{r.avg_score!r}"),
            (weather.run_temp_range, lambda r: f"{r.date},{r.station},{r.range!r}"),
            (weather.run_temp_range_sql, lambda r: f"{r.date},{r.station},{r.range!r}")],
    "tsv": [(pageviews.run_hourly_max_views, lambda r: f"{r.hour}\t{r.max_views}")],
    "text": [(text.run_word_count, lambda r: f"{r.word} {r[1]}"),
             (pageviews.run_hourly_top_page, lambda r: f"{r.hour}\t({r.views} , '{r.title}')"),
             (orders.run_order_parts, lambda r: f"Order #{r.orderkey} ${r.totalprice:.2f}: {', '.join(r.part_names)}"),
             (orders.run_order_parts_denorm, lambda r: f"Order #{r.orderkey} ${r.totalprice:.2f}: {', '.join(r.part_names)}"),
             (graph.run_shortest_path, lambda r: str(r.node))],
}


@pytest.mark.parametrize("run,line", [case for cases in CASES.values() for case in cases], ids=lambda x: getattr(x, "__name__", ""))
def test_lines(spark, tiny_dir, tmp_out, run, line):
    result = run(spark, tiny_dir, out=f"{tmp_out}/out").collect()
    assert result and sorted(_lines(spark, f"{tmp_out}/out")) == sorted(map(line, result))


@pytest.mark.parametrize("run", [pageviews.run_hourly_top_pages, weather.run_weather_etl, comments.run_comment_split], ids=lambda x: x.__name__)
def test_json_objects(spark, small_dir, tmp_out, run):
    result = run(spark, small_dir, out=f"{tmp_out}/out").drop("polarity").collect()
    want = [{k: v for k, v in r.asDict().items() if v is not None} for r in result]
    got = [json.loads(line) for line in _lines(spark, f"{tmp_out}/out")]
    order = lambda rows: sorted(json.dumps(r, sort_keys=True) for r in rows)
    assert result and order(got) == order(want)


def test_json_arrays(spark, tiny_dir, tmp_out):
    result = comments.run_relative_score(spark, tiny_dir, out=f"{tmp_out}/out").collect()
    assert result and sorted(map(tuple, result)) == sorted(tuple(json.loads(line)) for line in _lines(spark, f"{tmp_out}/out"))


def test_one_file_and_folders(spark, tiny_dir, tmp_out):
    pageviews.run_hourly_top_page(spark, tiny_dir, out=f"{tmp_out}/page")
    assert len(glob.glob(f"{tmp_out}/page/part-*")) == 1
    comments.run_comment_split(spark, tiny_dir, out=f"{tmp_out}/split")
    assert {p.rsplit("/", 1)[1] for p in glob.glob(f"{tmp_out}/split/polarity=*")} == {"polarity=positive", "polarity=negative"}
    weather.run_weather_etl(spark, tiny_dir, out=f"{tmp_out}/weather")
    assert glob.glob(f"{tmp_out}/weather/*.json.gz")


def test_mean_and_correlation_are_reported(spark, tiny_dir, tmp_out, capsys):
    counts = [r.n_rows for r in comments.run_rows_to_threshold(spark, tiny_dir, out=f"{tmp_out}/rows").collect() if r.n_rows is not None]
    mean = spark.read.json(f"{tmp_out}/rows/mean").first()[0]
    assert abs(mean - sum(counts) / len(counts)) < 1e-9
    row = logs.run_log_correlation(spark, tiny_dir).first()
    assert capsys.readouterr().out.splitlines()[-2:] == [f"r = {row.r:.6f}", f"r^2 = {row.r2:.6f}"]
