"""Daily maximum temperature models: features with yesterday's value, gradient-boosted
tree training, saved models, next-day forecasts and scoring on held-out data."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.topk import first_per_group
from quarry.plans.colours import hash_split
from quarry.session import new_work_path
from quarry.sources.readers import read_tmax, table_path
from quarry.sources.records import load_csv as load_csv_records
from quarry.sources.schemas import TMAX_SCHEMA

TABLE = "tmax_daily"
BASE_FEATURES = ["latitude", "longitude", "elevation", "day_of_year"]
LAGGED_FEATURES = BASE_FEATURES + ["yesterday_tmax"]


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tmax(spark, table_path(data_dir, TABLE))


def load_csv(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load CSV files of daily station temperatures into a typed table; returns its rows.
    Malformed records are set aside in the same table."""
    return load_csv_records(spark, folder, table or new_work_path(spark, "temperatures"), TMAX_SCHEMA)


def tmax_features(tmax: DataFrame) -> DataFrame:
    """Daily rows with ``day_of_year`` and ``yesterday_tmax``, the same station's value
    on the previous calendar day; rows without such a day are dropped (gaps are not
    bridged).

    One shuffle by station serves the de-duplication and the window: the previous row
    in date order is yesterday exactly when its date is one day earlier.
    """
    rows = (tmax.repartition("station").dropDuplicates(["station", "date"])
                .filter(F.col("tmax").isNotNull()))
    w = Window.partitionBy("station").orderBy("date")
    return (rows.withColumn("__prev_date", F.lag("date").over(w))
                .withColumn("yesterday_tmax", F.lag("tmax").over(w))
                .filter(F.col("__prev_date") == F.date_sub(F.col("date"), 1))
                .select("station", "date", "latitude", "longitude", "elevation", "tmax",
                        F.dayofyear("date").alias("day_of_year"), "yesterday_tmax"))


def run_tmax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tmax_features(load(spark, data_dir))


TMAX_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT * FROM tmax_daily WHERE tmax IS NOT NULL)
SELECT t.station, t.date, t.latitude, t.longitude, t.elevation, t.tmax,
       CAST(dayofyear(t.date) AS INTEGER) AS day_of_year, y.tmax AS yesterday_tmax
FROM d t JOIN d y ON y.station = t.station AND y.date = t.date - INTERVAL 1 DAY
"""


def model_rows(tmax: DataFrame) -> DataFrame:
    """Feature rows usable by the models (elevation present)."""
    return tmax_features(tmax).filter(F.col("elevation").isNotNull())


def _regressor(seed: int, rounds: int) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="tmax", maxIter=rounds, maxDepth=5,
                        stepSize=0.1, lossType="squared", seed=seed)


def _fit(rows: DataFrame, features: list[str], seed: int, rounds: int) -> tuple[PipelineModel, DataFrame]:
    train, valid = hash_split(rows, ["station", "date"], seed)
    train = train.persist()
    try:
        pipeline = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                                    _regressor(seed, rounds)])
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    return model, valid


def scores(model: PipelineModel, rows: DataFrame) -> tuple[float, float, int]:
    """(r2, rmse, n) of the model's predictions of ``tmax`` on ``rows``."""
    predicted = model.transform(rows).select(F.col("tmax").cast("double").alias("tmax"), "prediction")
    predicted = predicted.persist()
    try:
        n = predicted.count()
        r2 = RegressionEvaluator(labelCol="tmax", metricName="r2").evaluate(predicted)
        rmse = RegressionEvaluator(labelCol="tmax", metricName="rmse").evaluate(predicted)
    finally:
        predicted.unpersist()
    return float(r2), float(rmse), n


def tmax_train(tmax: DataFrame, seed: int = 42, rounds: int = 100) -> DataFrame:
    """Gradient-boosted trees on latitude, longitude, elevation and day of year, trained
    on a 75% hash split of (station, date); one row of validation r2 and rmse."""
    model, valid = _fit(model_rows(tmax), BASE_FEATURES, seed, rounds)
    r2, rmse, _ = scores(model, valid)
    return tmax.sparkSession.createDataFrame([(r2, rmse)], "r2 double, rmse double")


def run_tmax_train(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return tmax_train(load(spark, data_dir), seed)


def feature_importances(model: PipelineModel, features: list[str] = LAGGED_FEATURES) -> list[tuple[str, float]]:
    """The fitted trees' feature importances (summing to 1) with the feature names."""
    values = model.stages[-1].featureImportances.toArray()
    return list(zip(features, [float(v) for v in values]))


def tmax_train_lagged(tmax: DataFrame, model_path: str, seed: int = 42, rounds: int = 100) -> DataFrame:
    """The model with yesterday's maximum as a fifth feature. Features are derived
    before the split; the fitted model is saved to ``model_path`` (overwriting). One
    row: validation r2, rmse and the importances in feature order."""
    model, valid = _fit(model_rows(tmax), LAGGED_FEATURES, seed, rounds)
    model.write().overwrite().save(model_path)
    r2, rmse, _ = scores(model, valid)
    importances = [v for _, v in feature_importances(model)]
    return tmax.sparkSession.createDataFrame([(r2, rmse, importances)],
                                             "r2 double, rmse double, importances array<double>")


def run_tmax_train_lagged(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          seed: int = 42) -> DataFrame:
    return tmax_train_lagged(load(spark, data_dir), model_path or new_work_path(spark, "tmax-model"), seed)


def tmax_forecast(model_path: str, tmax: DataFrame) -> DataFrame:
    """The next day's predicted maximum for every station, from its latest row with a
    value (stations whose latest row lacks an elevation are left out)."""
    model = PipelineModel.load(model_path)
    latest = first_per_group(tmax.filter(F.col("tmax").isNotNull()), ["station"], [F.col("date").desc()])
    rows = (latest.filter(F.col("elevation").isNotNull())
                  .select("station", F.date_add("date", 1).alias("date"), "latitude", "longitude",
                          "elevation", F.col("tmax").alias("yesterday_tmax"))
                  .withColumn("day_of_year", F.dayofyear("date")))
    return model.transform(rows).select("station", "date", F.col("prediction").cast("double"))


def tmax_test(model_path: str, tmax: DataFrame) -> DataFrame:
    """Score a saved model on every feature row of ``tmax`` (no split): n, r2, rmse."""
    model = PipelineModel.load(model_path)
    r2, rmse, n = scores(model, model_rows(tmax))
    return tmax.sparkSession.createDataFrame([(n, r2, rmse)], "n bigint, r2 double, rmse double")


def _trained_model(spark: SparkSession, data_dir: str, seed: int) -> str:
    path = new_work_path(spark, "tmax-model")
    tmax_train_lagged(load(spark, data_dir), path, seed)
    return path


def run_tmax_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      seed: int = 42) -> DataFrame:
    """Forecast with ``model_path``, or with a model trained on the same table first."""
    return tmax_forecast(model_path or _trained_model(spark, data_dir, seed), load(spark, data_dir))


def run_tmax_test(spark: SparkSession, data_dir: str, model_path: str | None = None,
                  seed: int = 42) -> DataFrame:
    return tmax_test(model_path or _trained_model(spark, data_dir, seed), load(spark, data_dir))
