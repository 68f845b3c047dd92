"""Streaming jobs and their batch counterparts.

Each running aggregate is one streaming query whose state is checkpointed; the batch
functions compute the same answer over the whole input at once and serve as checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.logs import parse_log_lines
from quarry.plans import logs as log_jobs
from quarry.session import new_work_path, path_join
from quarry.sources import schemas
from quarry.sources.buckets import BucketedTable
from quarry.sources.readers import table_path
from quarry.streaming.runner import run_to_completion, write_changed_results, write_running_result
from quarry.streaming.sources import read_messages, read_table_stream

#: A decimal number, which may have an exponent.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


# --- points on a message stream ------------------------------------------------------

def parse_points(messages: DataFrame) -> DataFrame:
    """``(x, y)`` from message values 'x y': the first two single-space-separated fields
    as decimal numbers. Messages where either does not parse are dropped; fields after
    the second are ignored."""
    f = F.split(F.col("value").cast("string"), " ")
    x, y = F.get(f, 0), F.get(f, 1)
    return (messages.select(x.alias("xs"), y.alias("ys"))
                    .filter(F.col("xs").rlike(DECIMAL) & F.col("ys").rlike(DECIMAL))
                    .select(F.col("xs").cast("double").alias("x"), F.col("ys").cast("double").alias("y")))


def regression(points: DataFrame) -> DataFrame:
    """Least-squares line through the points: ``n``, ``intercept`` and ``slope``
    (null with fewer than two distinct x). Works on batch and streaming input alike."""
    return points.agg(F.count(F.lit(1)).alias("n"),
                      F.regr_intercept("y", "x").alias("intercept"),
                      F.regr_slope("y", "x").alias("slope"))


def point_regression(messages: DataFrame) -> DataFrame:
    return regression(parse_points(messages))


def run_point_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_regression(spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(table_path(data_dir, "point_messages")))


POINT_REGRESSION_SQL = """
WITH f AS (SELECT string_split(decode(value), ' ') AS f FROM point_messages),
p AS (SELECT CAST(f[1] AS DOUBLE) AS x, CAST(f[2] AS DOUBLE) AS y FROM f
      WHERE regexp_full_match(f[1], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND regexp_full_match(f[2], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT count(*) AS n, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope FROM p
"""

STREAM_REGRESSION_SQL = """
WITH f AS (SELECT string_split(decode(value), ' ') AS f FROM point_messages),
p AS (SELECT CAST(f[1] AS DOUBLE) AS x, CAST(f[2] AS DOUBLE) AS y FROM f
      WHERE regexp_full_match(f[1], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND regexp_full_match(f[2], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope FROM p
"""


def stream_regression(messages: DataFrame, result_path: str, checkpoint: str, available_now: bool = True):
    """Start the running least-squares fit over a message stream; the current
    ``(intercept, slope)`` is republished after every micro-batch. Returns the query."""
    fit = regression(parse_points(messages)).select("intercept", "slope")
    return write_running_result(fit, result_path, checkpoint, available_now=available_now)


def run_stream_regression(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The running fit over the point messages of ``data_dir`` streamed as files, run
    until they are consumed; returns the published result."""
    work = work or new_work_path(spark, "stream-regression")
    messages = read_messages(spark, fmt="parquet", path=table_path(data_dir, "point_messages"))
    result = path_join(work, "result")
    run_to_completion(stream_regression(messages, result, path_join(work, "checkpoint")))
    return spark.read.parquet(result)


# --- comments ------------------------------------------------------------------------

def running_average_score(comments: DataFrame) -> DataFrame:
    """Mean score per forum over every comment received so far."""
    return (comments.filter(F.col("subreddit").isNotNull() & F.col("score").isNotNull())
            .groupBy("subreddit").agg(F.avg("score").alias("avg_score")))


def average_score_table(spark: SparkSession, path: str) -> BucketedTable:
    """The running means at ``path``, by forum."""
    return BucketedTable(spark, path, T.StructType.fromDDL("subreddit string, avg_score double"), ["subreddit"], buckets=16)


def stream_average_score(comments: DataFrame, result_path: str, checkpoint: str, available_now: bool = True):
    """Start the running means; read them with :func:`average_score_table`."""
    table = average_score_table(comments.sparkSession, result_path)
    return write_changed_results(running_average_score(comments), table, checkpoint, available_now=available_now)


def run_stream_average_score(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_path(spark, "stream-average-score")
    comments = read_table_stream(spark, table_path(data_dir, "forum_comments"), schemas.COMMENT_SCHEMA)
    result = path_join(work, "result")
    run_to_completion(stream_average_score(comments, result, path_join(work, "checkpoint")))
    return average_score_table(spark, result).read()


# --- logs ----------------------------------------------------------------------------

def running_host_bytes(lines: DataFrame) -> DataFrame:
    """Requests and bytes per host over every matching log line received so far."""
    return (parse_log_lines(lines).groupBy("host")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")))


def host_bytes_table(spark: SparkSession, path: str) -> BucketedTable:
    """The running totals at ``path``, by host."""
    return BucketedTable(spark, path, T.StructType.fromDDL("host string, requests long, bytes long"), ["host"], buckets=64)


def stream_log_bytes(lines: DataFrame, result_path: str, checkpoint: str, available_now: bool = True):
    """Start the running totals; read them with :func:`host_bytes_table`."""
    table = host_bytes_table(lines.sparkSession, result_path)
    return write_changed_results(running_host_bytes(lines), table, checkpoint, available_now=available_now)


def run_stream_log_bytes(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_path(spark, "stream-log-bytes")
    lines = read_table_stream(spark, table_path(data_dir, "access_lines"), schemas.LINES_SCHEMA)
    result = path_join(work, "result")
    run_to_completion(stream_log_bytes(lines, result, path_join(work, "checkpoint")))
    return host_bytes_table(spark, result).read()


STREAM_LOG_BYTES_SQL = "WITH " + log_jobs._PARSED_SQL + """
SELECT host, count(*) AS requests, sum(bytes)::BIGINT AS bytes FROM parsed GROUP BY host
"""


STREAM_AVERAGE_SCORE_SQL = """
SELECT subreddit, avg(score)::DOUBLE AS avg_score FROM forum_comments
WHERE subreddit IS NOT NULL AND score IS NOT NULL GROUP BY subreddit
"""
