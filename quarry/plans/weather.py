"""Jobs over daily station observations (value in tenths of a degree or millimetre)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.materialize import publish
from quarry.operators.topk import top_per_group
from quarry.session import new_work_path
from quarry.sources import sinks
from quarry.sources.readers import read_observations, table_path

TABLE = "weather_obs"


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of ``data_dir`` with the declared 8-column schema."""
    return read_observations(spark, table_path(data_dir, TABLE))


def usable(obs: DataFrame) -> DataFrame:
    """Rows that passed the quality check (null ``qflag``) and carry a value."""
    return obs.filter(F.col("qflag").isNull() & F.col("value").isNotNull())


def _when_kind(kind: str, value: Column) -> Column:
    return F.when(F.col("observation") == kind, value)


def weather_etl(obs: DataFrame, prefix: str = "CA") -> DataFrame:
    """Unflagged daily maxima of stations whose id starts with ``prefix``, in °C; every
    kept row, repeats included."""
    kept = obs.filter((F.col("observation") == "TMAX") & F.col("qflag").isNull()
                      & F.col("station").startswith(prefix))
    return kept.select("station", "date", (F.col("value") / F.lit(10.0)).alias("tmax"))


def run_weather_etl(spark: SparkSession, data_dir: str, out: str | None = None,
                    prefix: str = "CA") -> DataFrame:
    """Written as gzip JSON lines, and read back."""
    return _written_json(weather_etl(load(spark, data_dir), prefix), out)


def run_weather_etl_csv(spark: SparkSession, path: str, out: str, prefix: str = "CA") -> DataFrame:
    """The same job over header-less CSV files, written as gzip JSON lines."""
    return _written_json(weather_etl(read_observations(spark, path, fmt="csv"), prefix), out)


def _written_json(result: DataFrame, out: str | None) -> DataFrame:
    out = out or new_work_path(result.sparkSession, "weather-etl")
    sinks.write_json(result, out, compression="gzip")
    return result.sparkSession.read.schema(result.schema).json(out)


WEATHER_ETL_SQL = """
SELECT station, date, value / 10.0 AS tmax FROM weather_obs
WHERE observation = 'TMAX' AND qflag IS NULL AND starts_with(station, 'CA')
"""


def daily_spread(obs: DataFrame) -> DataFrame:
    """Per station and date, |max TMAX − min TMIN| in tenths, when both kinds exist;
    one conditional aggregation instead of a join of maxima with minima."""
    extremes = (usable(obs).groupBy("date", "station")
                .agg(F.max(_when_kind("TMAX", F.col("value"))).alias("tmax"),
                     F.min(_when_kind("TMIN", F.col("value"))).alias("tmin")))
    return (extremes.filter(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
                    .select("date", "station",
                            F.abs(F.col("tmax").cast("bigint") - F.col("tmin")).alias("spread")))


def temp_range(obs: DataFrame) -> DataFrame:
    """Per date, every station whose max-min range is that date's widest, in °C.
    Ranking is done on whole tenths so ties are exact."""
    widest = top_per_group(daily_spread(obs), ["date"], [F.col("spread").desc()])
    return (widest.select("date", "station", (F.col("spread") / F.lit(10.0)).alias("range"))
                  .orderBy("date", "station"))


def run_temp_range(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Also written as CSV without a header line."""
    return publish(temp_range(load(spark, data_dir)), "temp-range", out, sinks.write_csv, order=("date", "station"))


# The same job stated in Spark SQL over a registered view of the observations.
TEMP_RANGE_STATEMENT = """
WITH usable AS (
  SELECT station, date, observation, value FROM {view}
  WHERE qflag IS NULL AND value IS NOT NULL),
extremes AS (
  SELECT date, station,
         max(CASE WHEN observation = 'TMAX' THEN value END) AS tmax,
         min(CASE WHEN observation = 'TMIN' THEN value END) AS tmin
  FROM usable GROUP BY date, station),
spreads AS (
  SELECT date, station, abs(CAST(tmax AS BIGINT) - tmin) AS spread
  FROM extremes WHERE tmax IS NOT NULL AND tmin IS NOT NULL),
ranked AS (
  SELECT date, station, spread, rank() OVER (PARTITION BY date ORDER BY spread DESC) AS r
  FROM spreads)
SELECT date, station, CAST(spread AS DOUBLE) / 10 AS range
FROM ranked WHERE r = 1
ORDER BY date, station
"""


def temp_range_sql(obs: DataFrame, view: str = "weather_observations") -> DataFrame:
    """:func:`temp_range` through the SQL interface: the observations are registered as
    a temporary view and the job is one statement of named steps."""
    obs.createOrReplaceTempView(view)
    return obs.sparkSession.sql(TEMP_RANGE_STATEMENT.format(view=view))


def run_temp_range_sql(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return publish(temp_range_sql(load(spark, data_dir)), "temp-range", out, sinks.write_csv, order=("date", "station"))


TEMP_RANGE_SQL = """
WITH u AS (SELECT * FROM weather_obs WHERE qflag IS NULL AND value IS NOT NULL),
e AS (SELECT date, station, max(CASE WHEN observation = 'TMAX' THEN value END) AS tmax,
             min(CASE WHEN observation = 'TMIN' THEN value END) AS tmin
      FROM u GROUP BY date, station),
s AS (SELECT date, station, abs(tmax::BIGINT - tmin) AS spread FROM e
      WHERE tmax IS NOT NULL AND tmin IS NOT NULL)
SELECT date, station, spread / 10.0 AS range FROM s
QUALIFY rank() OVER (PARTITION BY date ORDER BY spread DESC) = 1
"""


def weather_daily_wide(obs: DataFrame) -> DataFrame:
    """One row per station and day with TMAX, TMIN (°C) and PRCP (mm) side by side.
    Repeated rows are identical, so max per kind needs no separate de-duplication."""
    tenths = F.col("value") / F.lit(10.0)
    kinds = usable(obs).filter(F.col("observation").isin("TMAX", "TMIN", "PRCP"))
    return (kinds.groupBy("station", F.try_to_date(F.col("date"), "yyyyMMdd").alias("date"))
                 .agg(F.max(_when_kind("TMAX", tenths)).alias("tmax"),
                      F.max(_when_kind("TMIN", tenths)).alias("tmin"),
                      F.max(_when_kind("PRCP", tenths)).alias("prcp")))


def run_weather_daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_daily_wide(load(spark, data_dir))


WEATHER_DAILY_WIDE_SQL = """
SELECT station, CAST(strptime(date, '%Y%m%d') AS DATE) AS date,
       max(CASE WHEN observation = 'TMAX' THEN value / 10.0 END) AS tmax,
       max(CASE WHEN observation = 'TMIN' THEN value / 10.0 END) AS tmin,
       max(CASE WHEN observation = 'PRCP' THEN value / 10.0 END) AS prcp
FROM weather_obs
WHERE qflag IS NULL AND value IS NOT NULL AND observation IN ('TMAX', 'TMIN', 'PRCP')
GROUP BY 1, 2
"""


def station_monthly_tmax(obs: DataFrame) -> DataFrame:
    """Per station and month 'YYYYMM': days with a usable TMAX and their mean, least
    and greatest value in °C; a repeated day counts once."""
    days = (usable(obs).filter(F.col("observation") == "TMAX")
            .groupBy("station", "date").agg(F.max("value").alias("value")))
    return (days.groupBy("station", F.substring("date", 1, 6).alias("month"))
                .agg(F.count(F.lit(1)).alias("n_days"),
                     (F.avg("value") / 10.0).alias("mean_tmax"),
                     (F.min("value") / 10.0).alias("min_tmax"),
                     (F.max("value") / 10.0).alias("max_tmax")))


def run_station_monthly_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_monthly_tmax(load(spark, data_dir))


STATION_MONTHLY_TMAX_SQL = """
WITH d AS (SELECT DISTINCT station, date, value FROM weather_obs
           WHERE qflag IS NULL AND value IS NOT NULL AND observation = 'TMAX')
SELECT station, substr(date, 1, 6) AS month, count(*) AS n_days,
       avg(value) / 10.0 AS mean_tmax, min(value) / 10.0 AS min_tmax, max(value) / 10.0 AS max_tmax
FROM d GROUP BY 1, 2
"""


def station_anomalies(obs: DataFrame, threshold: int = 10) -> DataFrame:
    """Days whose maximum temperature lies more than ``threshold`` °C above or below the
    station's mean of that month. Departures are compared as whole numbers, so rounding
    never decides; a window holds the days of one month of one station."""
    month = Window.partitionBy("station", F.substring("date", 1, 6))
    days = (usable(obs).filter(F.col("observation") == "TMAX")
            .groupBy("station", "date").agg(F.max("value").cast("bigint").alias("value"))
            .withColumns({"n": F.count(F.lit(1)).over(month), "total": F.sum("value").over(month)}))
    apart = F.col("value") * F.col("n") - F.col("total")
    return (days.filter(F.abs(apart) > F.lit(threshold * 10) * F.col("n"))
                .select("station", "date", (F.col("value") / 10.0).alias("tmax"),
                        (F.col("total") / F.col("n") / 10.0).alias("mean_tmax"),
                        (apart / F.col("n") / 10.0).alias("departure")))


def run_station_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_anomalies(load(spark, data_dir))


STATION_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT station, date, value::BIGINT AS value FROM weather_obs
           WHERE qflag IS NULL AND value IS NOT NULL AND observation = 'TMAX'),
m AS (SELECT station, substr(date, 1, 6) AS month, count(*) AS n, sum(value)::BIGINT AS total
      FROM d GROUP BY 1, 2)
SELECT d.station, d.date, value / 10.0 AS tmax, total / n / 10.0 AS mean_tmax,
       (value * n - total) / n / 10.0 AS departure
FROM d JOIN m ON m.station = d.station AND m.month = substr(d.date, 1, 6)
WHERE abs(value * n - total) > 100 * n
"""


def weather_quality_report(obs: DataFrame) -> DataFrame:
    """Per station and kind: all rows, flagged rows, rows without a value and repeated
    rows (rows equal in all eight columns to an earlier one; nulls compare equal).

    Identical rows are first counted together (grouping treats nulls as equal), so the
    second aggregation sees one row per distinct record.
    """
    distinct_rows = obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("copies"))
    copies = F.col("copies")
    return (distinct_rows.groupBy("station", "observation")
            .agg(F.sum(copies).alias("n_rows"),
                 F.sum(F.when(F.col("qflag").isNotNull(), copies).otherwise(0)).alias("n_flagged"),
                 F.sum(F.when(F.col("value").isNull(), copies).otherwise(0)).alias("n_null_value"),
                 (F.sum(copies) - F.count(F.lit(1))).alias("n_repeated")))


def run_weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_quality_report(load(spark, data_dir))


WEATHER_QUALITY_REPORT_SQL = """
WITH d AS (SELECT station, date, observation, value, mflag, qflag, sflag, obstime,
                  count(*) AS copies
           FROM weather_obs GROUP BY ALL)
SELECT station, observation, sum(copies)::BIGINT AS n_rows,
       sum(CASE WHEN qflag IS NOT NULL THEN copies ELSE 0 END)::BIGINT AS n_flagged,
       sum(CASE WHEN value IS NULL THEN copies ELSE 0 END)::BIGINT AS n_null_value,
       (sum(copies) - count(*))::BIGINT AS n_repeated
FROM d GROUP BY station, observation
"""
