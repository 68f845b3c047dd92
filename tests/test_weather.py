"""Hand-worked weather cases and a CSV to gzip JSON round trip."""

from __future__ import annotations

from quarry.plans import weather as W
from quarry.sources.schemas import OBSERVATION_SCHEMA
from tests.rows import frame


def _day(spark):
    rows = [("CA1", "TMAX", 125, None), ("CA1", "TMIN", 25, None), ("US1", "TMAX", 0, None),
            ("US1", "TMIN", 100, None), ("US2", "TMAX", 400, None), ("CA2", "TMAX", 900, "X"),
            ("CA2", "TMIN", 0, None), ("CA1", "TMAX", 125, None)]
    return frame(spark, OBSERVATION_SCHEMA, [
        {"station": s, "date": "20240101", "observation": o, "value": v, "qflag": q} for s, o, v, q in rows])


def test_weather_etl(spark):
    assert sorted(tuple(r) for r in W.weather_etl(_day(spark)).collect()) == [
        ("CA1", "20240101", 12.5), ("CA1", "20240101", 12.5)]


def test_temp_range_keeps_ties_and_abs(spark):
    expected = [("20240101", "CA1", 10.0), ("20240101", "US1", 10.0)]
    assert [tuple(r) for r in W.temp_range(_day(spark)).collect()] == expected
    assert [tuple(r) for r in W.temp_range_sql(_day(spark)).collect()] == expected


def test_weather_daily_wide(spark):
    got = {r.station: (r.tmax, r.tmin, r.prcp) for r in W.weather_daily_wide(_day(spark)).collect()}
    assert got["CA1"] == (12.5, 2.5, None) and got["US2"] == (40.0, None, None) and got["CA2"] == (None, 0.0, None)


def test_quality_report_counts_repeats(spark):
    got = {(r.station, r.observation): (r.n_rows, r.n_flagged, r.n_repeated)
           for r in W.weather_quality_report(_day(spark)).collect()}
    assert got[("CA1", "TMAX")] == (2, 0, 1) and got[("CA2", "TMAX")] == (1, 1, 0)


def test_csv_round_trip(spark, tmp_out, small_dir):
    obs = W.load(spark, small_dir)
    obs.write.csv(f"{tmp_out}/csv", header=False)
    W.run_weather_etl_csv(spark, f"{tmp_out}/csv", f"{tmp_out}/json")
    import glob
    assert glob.glob(f"{tmp_out}/json/*.json.gz")
    back = spark.read.json(f"{tmp_out}/json")
    want = W.weather_etl(obs)
    assert back.count() == want.count()
    assert sorted((r.station, r.date, r.tmax) for r in back.collect()) == \
        sorted((r.station, r.date, r.tmax) for r in want.collect())
