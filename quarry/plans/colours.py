"""Colour words: CIELAB conversion, label counts and colour-naming classifiers."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.colour import lab_select_sql, rgb_to_lab
from quarry.session import new_work_path
from quarry.sources.readers import read_colours, table_path
from quarry.sources.records import load_csv as load_csv_records
from quarry.sources.schemas import COLOUR_SCHEMA

TABLE = "colour_words"
HIDDEN_UNITS = 250


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_colours(spark, table_path(data_dir, TABLE))


def load_csv(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load CSV files of named colours, ``R,G,B,word``, into a typed table; returns its rows.
    Malformed records, which include those without a channel, are set aside in the same table."""
    return load_csv_records(spark, folder, table or new_work_path(spark, "colours"), COLOUR_SCHEMA, required=("R", "G", "B"))


def colour_to_lab(colours: DataFrame) -> DataFrame:
    """Every row with its CIELAB coordinates (null when a channel is null)."""
    lab_l, lab_a, lab_b = rgb_to_lab(F.col("R"), F.col("G"), F.col("B"))
    return colours.select("R", "G", "B", "word", lab_l.alias("labL"), lab_a.alias("labA"), lab_b.alias("labB"))


def run_colour_to_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return colour_to_lab(load(spark, data_dir))


def _sql_lin(c: str) -> str:
    v = f"({c} / 255.0)"
    return f"(CASE WHEN {v} <= 0.04045 THEN {v} / 12.92 ELSE pow(({v} + 0.055) / 1.055, 2.4) END)"


def _sql_f(t: str) -> str:
    return f"(CASE WHEN {t} > 216.0 / 24389.0 THEN cbrt({t}) ELSE {t} / (3 * 36.0 / 841.0) + 4.0 / 29.0 END)"


_X = f"((0.4124564 * {_sql_lin('R')} + 0.3575761 * {_sql_lin('G')} + 0.1804375 * {_sql_lin('B')}) / 0.95047)"
_Y = f"((0.2126729 * {_sql_lin('R')} + 0.7151522 * {_sql_lin('G')} + 0.0721750 * {_sql_lin('B')}) / 1.0)"
_Z = f"((0.0193339 * {_sql_lin('R')} + 0.1191920 * {_sql_lin('G')} + 0.9503041 * {_sql_lin('B')}) / 1.08883)"

COLOUR_TO_LAB_SQL = f"""
SELECT R, G, B, word, 116 * {_sql_f(_Y)} - 16 AS labL, 500 * ({_sql_f(_X)} - {_sql_f(_Y)}) AS labA,
       200 * ({_sql_f(_Y)} - {_sql_f(_Z)}) AS labB
FROM colour_words
"""


def colour_label_counts(colours: DataFrame) -> DataFrame:
    """Rows per distinct colour word."""
    return (colours.filter(F.col("word").isNotNull())
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_rows")))


def run_colour_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return colour_label_counts(load(spark, data_dir))


COLOUR_LABEL_COUNTS_SQL = """
SELECT word, count(*) AS n_rows FROM colour_words WHERE word IS NOT NULL GROUP BY word
"""


def hash_split(df: DataFrame, columns: list[str], seed: int, train_percent: int = 75) -> tuple[DataFrame, DataFrame]:
    """(training, validation) by a seeded hash of ``columns``: the same rows always land
    on the same side, whatever the partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(100))
    return df.filter(bucket < train_percent), df.filter(bucket >= train_percent)


def _classify(colours: DataFrame, features: list[str], extra_stages: list, seed: int,
              max_iter: int) -> tuple[object, DataFrame]:
    spark = colours.sparkSession
    rows = colours.filter(F.col("R").isNotNull() & F.col("G").isNotNull() & F.col("B").isNotNull()
                          & F.col("word").isNotNull()).select("R", "G", "B", "word")
    # The label index is fitted on every row, so a rare word seen only in validation
    # still has an index.
    indexer = StringIndexer(inputCol="word", outputCol="label").fit(rows)
    n_labels = len(indexer.labels)
    train, valid = hash_split(rows, ["R", "G", "B", "word"], seed)
    train = train.persist()
    try:
        # Features are standardized inside the model: sigmoid units fed raw 0-255
        # channels saturate and the optimizer stalls.
        stages = [indexer, *extra_stages,
                  VectorAssembler(inputCols=features, outputCol="raw_features"),
                  StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
                  MultilayerPerceptronClassifier(layers=[len(features), HIDDEN_UNITS, n_labels],
                                                 maxIter=max_iter, seed=seed)]
        model = Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(model.transform(valid))
    result = spark.createDataFrame([(n_labels, float(f1))], "n_labels int, f1 double")
    return model, result


def colour_classify_rgb(colours: DataFrame, seed: int = 42, max_iter: int = 100) -> DataFrame:
    """Train a [3, 250, n_labels] perceptron naming colours from R, G, B on a 75% hash
    split; one row with the number of labels and the weighted F1 on the other 25%."""
    return _classify(colours, ["R", "G", "B"], [], seed, max_iter)[1]


def colour_classify_lab(colours: DataFrame, seed: int = 42, max_iter: int = 100) -> DataFrame:
    """The same classifier on CIELAB coordinates, derived inside the model by a SQL
    stage; same split as :func:`colour_classify_rgb` for the same seed."""
    stage = SQLTransformer(statement=lab_select_sql())
    return _classify(colours, ["labL", "labA", "labB"], [stage], seed, max_iter)[1]


def run_colour_classify_rgb(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return colour_classify_rgb(load(spark, data_dir), seed)


def run_colour_classify_lab(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return colour_classify_lab(load(spark, data_dir), seed)
