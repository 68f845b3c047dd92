"""Colour conversion, classifiers and temperature models: hand-worked features,
baselines to beat, reproducibility and save/load."""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.plans import colours as K
from quarry.plans import temperature as T
from quarry.sources.schemas import COLOUR_SCHEMA, TMAX_SCHEMA
from tests.rows import frame


def test_lab_known_colours(spark):
    rows = frame(spark, COLOUR_SCHEMA, [{"R": 255, "G": 255, "B": 255, "word": "white"},
                                        {"R": 0, "G": 0, "B": 0, "word": "black"},
                                        {"R": 255, "G": 0, "B": 0, "word": "red"},
                                        {"R": None, "G": 0, "B": 0, "word": None}])
    got = {r.word: (r.labL, r.labA, r.labB) for r in K.colour_to_lab(rows).collect()}
    for word, want in {"white": (100, 0, 0), "black": (0, 0, 0), "red": (53.24, 80.09, 67.20)}.items():
        assert all(abs(g - w) < 0.01 for g, w in zip(got[word], want))
    assert got[None] == (None, None, None)


def test_lab_sql_stage_matches_columns(spark, small_dir):
    colours = K.load(spark, small_dir)
    from pyspark.ml.feature import SQLTransformer
    from quarry.functions.colour import lab_select_sql
    via_sql = SQLTransformer(statement=lab_select_sql()).transform(colours)
    a = sorted((r.R, r.G, r.B, round(r.labL, 9), round(r.labA, 9)) for r in via_sql.collect())
    b = sorted((r.R, r.G, r.B, round(r.labL, 9), round(r.labA, 9)) for r in K.colour_to_lab(colours).collect())
    assert a == b


def _majority_f1(spark, colours, seed):
    rows = colours.filter(F.col("word").isNotNull() & F.col("R").isNotNull())
    train, valid = K.hash_split(rows, ["R", "G", "B", "word"], seed)
    top = train.groupBy("word").count().orderBy(F.desc("count"), "word").first().word
    n = valid.count()
    share = valid.filter(F.col("word") == top).count() / n
    return share * (2 * share / (share + 1))


def test_rgb_classifier_beats_majority_and_repeats(spark, small_dir):
    colours = K.load(spark, small_dir)
    first = K.colour_classify_rgb(colours, seed=7).first()
    assert first.n_labels == colours.filter(F.col("word").isNotNull()).select("word").distinct().count()
    assert first.f1 > _majority_f1(spark, colours, 7)
    assert K.colour_classify_rgb(colours, seed=7).first().f1 == first.f1


def test_lab_classifier_beats_majority(spark, small_dir):
    colours = K.load(spark, small_dir)
    assert K.colour_classify_lab(colours, seed=7).first().f1 > _majority_f1(spark, colours, 7)


def _station(spark, days):
    return frame(spark, TMAX_SCHEMA, [{"station": "S1", "date": d, "latitude": 49.0, "longitude": -123.0,
                                       "elevation": 300.0, "tmax": t} for d, t in days])


def test_features_previous_calendar_day(spark):
    days = [(dt.date(2023, 12, 31), 5.0), (dt.date(2024, 1, 1), 6.0), (dt.date(2024, 1, 3), 7.0),
            (dt.date(2024, 1, 3), 7.0)]
    got = [(r.date, r.day_of_year, r.yesterday_tmax) for r in T.tmax_features(_station(spark, days)).collect()]
    assert got == [(dt.date(2024, 1, 1), 1, 5.0)]


def test_models_train_save_forecast_and_score(spark, small_dir, tmp_out):
    tmax = T.load(spark, small_dir)
    base = T.tmax_train(tmax, seed=3, rounds=10).first()
    _, valid = K.hash_split(T.model_rows(tmax), ["station", "date"], 3)
    spread = statistics.pstdev([r.tmax for r in valid.select("tmax").collect()])
    assert base.r2 > 0 and base.rmse < spread
    path = f"{tmp_out}/model"
    lagged = T.tmax_train_lagged(tmax, path, seed=3, rounds=10).first()
    assert lagged.r2 > 0 and len(lagged.importances) == 5
    assert abs(sum(lagged.importances) - 1) < 1e-9 and min(lagged.importances) >= 0
    again = T.tmax_train_lagged(tmax, f"{tmp_out}/model2", seed=3, rounds=10).first()
    assert again.r2 == lagged.r2
    model = PipelineModel.load(path)
    rows = T.model_rows(tmax)
    a = sorted(r.prediction for r in model.transform(rows).collect())
    b = sorted(r.prediction for r in PipelineModel.load(f"{tmp_out}/model2").transform(rows).collect())
    assert a == b
    scored = T.tmax_test(path, tmax).first()
    assert scored.n == rows.count() and scored.r2 > 0
    days = [(dt.date(2023, 12, 31), 5.0), (dt.date(2024, 1, 1), 6.0), (dt.date(2024, 1, 3), 7.0)]
    forecast = T.tmax_forecast(path, _station(spark, days)).collect()
    assert [(r.station, r.date) for r in forecast] == [("S1", dt.date(2024, 1, 4))]
