"""Jobs over hourly page-view dumps: loading, hourly and daily rankings, per-language
totals and the pages with the largest share of all views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.pageviews import DIGITS, day_of_hour, fields, hour_of_file, hour_start, hour_text, is_ordinary_english
from quarry.operators.heavy_hitters import frequent_items
from quarry.operators.materialize import materialize, publish
from quarry.operators.topk import first_per_group, top_n_per_group, top_per_group
from quarry.session import new_work_path
from quarry.sources import sinks
from quarry.sources.readers import read_lines_table, read_text_files

TABLE = "pagecounts"


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines ``(file_name, line)`` from the table of ``data_dir``."""
    return read_lines_table(spark, data_dir, TABLE)


def load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines read straight from a folder of (gzip) dump files; the hour comes from
    each line's file name."""
    return read_text_files(spark, folder)


def page_views(lines: DataFrame) -> DataFrame:
    """Usable lines as ``(hour, language, title, views)``: at least four space-separated
    fields whose third is all digits (and fits 64 bits); later fields are ignored."""
    f = fields(F.col("line"))
    views = F.get(f, 2)
    return (lines.select(hour_of_file(F.col("file_name")).alias("hour"), f.alias("f"))
                 .filter((F.size("f") >= 4) & F.get("f", 2).rlike(DIGITS))
                 .select("hour", F.get("f", 0).alias("language"), F.get("f", 1).alias("title"),
                         F.get("f", 2).try_cast("bigint").alias("views"))
                 .filter(F.col("views").isNotNull()))


def ordinary_english(views: DataFrame) -> DataFrame:
    return views.filter(is_ordinary_english(F.col("language"), F.col("title")))


_USABLE_SQL = """
usable AS (
  SELECT substr(file_name, 12, 11) AS hour, f[1] AS language, f[2] AS title,
         TRY_CAST(f[3] AS BIGINT) AS views
  FROM (SELECT file_name, string_split(line, ' ') AS f FROM pagecounts)
  WHERE len(f) >= 4 AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL),
english AS (
  SELECT * FROM usable
  WHERE language = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:'))
"""


# --- loading -------------------------------------------------------------------------

def parse_pagecounts(lines: DataFrame) -> DataFrame:
    """Every line with its parse: ``ok`` is true when the line has exactly four fields
    and views and bytes are digits that fit 64 bits."""
    f = fields(F.col("line"))
    parsed = lines.select("file_name", "line", f.alias("f"))
    views = F.get("f", 2).try_cast("bigint")
    size = F.get("f", 3).try_cast("bigint")
    ok = ((F.size("f") == 4) & F.get("f", 2).rlike(DIGITS) & F.get("f", 3).rlike(DIGITS)
          & views.isNotNull() & size.isNotNull())
    return parsed.select("file_name", "line", hour_of_file(F.col("file_name")).alias("hour"),
                         F.get("f", 0).alias("language"), F.get("f", 1).alias("title"),
                         views.alias("views"), size.alias("bytes"), ok.alias("ok"))


def pagecount_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("ok").select("hour", "language", "title", "views", "bytes")


def pagecount_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("ok")).select("file_name", "line")


def store_pagecounts(lines: DataFrame, table: str, quarantine: str) -> None:
    """Typed rows to ``table`` and unusable lines, with their file name, to
    ``quarantine``; each output re-reads the lines rather than caching them."""
    parsed = parse_pagecounts(lines)
    pagecount_rows(parsed).write.mode("overwrite").parquet(table)
    pagecount_rejects(parsed).write.mode("overwrite").parquet(quarantine)


def run_pagecount_load(spark: SparkSession, data_dir: str, table: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    table = table or new_work_path(spark, "pagecounts")
    quarantine = quarantine or new_work_path(spark, "pagecounts-quarantine")
    store_pagecounts(load(spark, data_dir), table, quarantine)
    return spark.read.parquet(table)


PAGECOUNT_LOAD_SQL = """
SELECT substr(file_name, 12, 11) AS hour, f[1] AS language, f[2] AS title,
       TRY_CAST(f[3] AS BIGINT) AS views, TRY_CAST(f[4] AS BIGINT) AS bytes
FROM (SELECT file_name, string_split(line, ' ') AS f FROM pagecounts)
WHERE len(f) = 4 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
  AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""


# --- hourly --------------------------------------------------------------------------

def hourly_max_views(lines: DataFrame) -> DataFrame:
    """Highest view count of an ordinary English page per hour."""
    return (ordinary_english(page_views(lines))
            .groupBy("hour").agg(F.max("views").alias("max_views")))


def run_hourly_max_views(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Also written as tab-separated lines."""
    return publish(hourly_max_views(load(spark, data_dir)), "hourly-max-views", out, sinks.write_tsv)


HOURLY_MAX_VIEWS_SQL = "WITH " + _USABLE_SQL + """
SELECT hour, max(views) AS max_views FROM english GROUP BY hour
"""


def hourly_top_page(lines: DataFrame) -> DataFrame:
    """The single most viewed line of each hour over every language and title; among
    tied views the greatest title wins."""
    best = first_per_group(page_views(lines), ["hour"],
                           [F.col("views").desc(), F.col("title").desc()])
    return best.select("hour", "views", "title")


def run_hourly_top_page(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Written as one text file of ``hour<TAB>(views , 'title')`` lines sorted by hour;
    the result has one row per hour, so one file is small."""
    line = F.format_string("%s\t(%d , '%s')", "hour", "views", "title")
    write = lambda rows, path: sinks.write_lines(rows, path, line, single_file=True)
    return publish(hourly_top_page(load(spark, data_dir)), "hourly-top-page", out, write, order=("hour",))


HOURLY_TOP_PAGE_SQL = "WITH " + _USABLE_SQL + """
SELECT hour, views, title FROM usable
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY views DESC, title DESC) = 1
"""


def hourly_top_pages(lines: DataFrame) -> DataFrame:
    """Every ordinary English title tied for the most views in its hour, once per
    (hour, title), sorted by hour and title."""
    best = top_per_group(ordinary_english(page_views(lines)), ["hour"], [F.col("views").desc()])
    return best.select("hour", "title", "views").distinct().orderBy("hour", "title")


def run_hourly_top_pages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Also written as JSON objects."""
    return publish(hourly_top_pages(load(spark, data_dir)), "hourly-top-pages", out, sinks.write_json, order=("hour", "title"))


HOURLY_TOP_PAGES_SQL = "WITH " + _USABLE_SQL + """
SELECT DISTINCT hour, title, views FROM english
QUALIFY rank() OVER (PARTITION BY hour ORDER BY views DESC) = 1
"""


def hourly_tied_titles(lines: DataFrame) -> DataFrame:
    """Per hour, the top view count over every line and all titles tied at it, distinct,
    sorted and joined by ' , '."""
    best = top_per_group(page_views(lines), ["hour"], [F.col("views").desc()])
    return (best.groupBy("hour", "views")
                .agg(F.array_join(F.sort_array(F.collect_set("title")), " , ").alias("titles")))


def run_hourly_tied_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_tied_titles(load(spark, data_dir))


HOURLY_TIED_TITLES_SQL = "WITH " + _USABLE_SQL + """,
best AS (SELECT hour, views, title FROM usable
         QUALIFY rank() OVER (PARTITION BY hour ORDER BY views DESC) = 1)
SELECT hour, views, array_to_string(list_sort(list_distinct(list(title))), ' , ') AS titles
FROM best GROUP BY hour, views
"""


def language_hourly_views(lines: DataFrame) -> DataFrame:
    """Views and distinct titles per hour and language (exact strings)."""
    return (page_views(lines).groupBy("hour", "language")
            .agg(F.sum("views").alias("views"), F.count_distinct("title").alias("n_titles")))


def run_language_hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_hourly_views(load(spark, data_dir))


LANGUAGE_HOURLY_VIEWS_SQL = "WITH " + _USABLE_SQL + """
SELECT hour, language, sum(views)::BIGINT AS views, count(DISTINCT title) AS n_titles
FROM usable GROUP BY hour, language
"""


# --- daily ---------------------------------------------------------------------------

def daily_page_views(lines: DataFrame) -> DataFrame:
    """Total views per day, language and title."""
    return (page_views(lines).withColumn("day", day_of_hour(F.col("hour")))
            .groupBy("day", "language", "title").agg(F.sum("views").alias("views")))


def run_daily_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_page_views(load(spark, data_dir))


DAILY_PAGE_VIEWS_SQL = "WITH " + _USABLE_SQL + """
SELECT CAST(strptime(substr(hour, 1, 8), '%Y%m%d') AS DATE) AS day, language, title,
       sum(views)::BIGINT AS views
FROM usable GROUP BY 1, 2, 3
"""


def daily_top_pages(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed ordinary English titles of each day, ranked 1..k (ties by
    title). Views are summed per (day, title) first; the per-day ranking then keeps
    only k rows per day in every task before the shuffle."""
    totals = (ordinary_english(page_views(lines)).withColumn("day", day_of_hour(F.col("hour")))
              .groupBy("day", "title").agg(F.sum("views").alias("views")))
    ranked = top_n_per_group(totals, ["day"], [F.col("views").desc(), F.col("title").asc()], k)
    return ranked.select("day", F.col("rank").cast("int"), "title", "views")


def run_daily_top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return daily_top_pages(load(spark, data_dir), k)


DAILY_TOP_PAGES_SQL = "WITH " + _USABLE_SQL + """,
totals AS (SELECT CAST(strptime(substr(hour, 1, 8), '%Y%m%d') AS DATE) AS day, title,
                  sum(views)::BIGINT AS views FROM english GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, title ASC) AS INTEGER) AS rank,
       title, views
FROM totals QUALIFY rank <= 10
"""


def approx_top_pages(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Ordinary English titles holding at least a ``support`` share of all their views,
    with estimated totals, from one pass of bounded-memory summaries."""
    found = frequent_items(ordinary_english(page_views(lines)), "title", support, weight_col="views")
    return found.select(F.col("item").alias("title"), F.col("weight").alias("views"))


def run_approx_top_pages(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    return approx_top_pages(load(spark, data_dir), support)


# --- change from hour to hour ----------------------------------------------------------

def page_hourly_trend(lines: DataFrame) -> DataFrame:
    """How the views of each ordinary English title changed from one clock hour to the next:
    ``hour`` (the later one), ``title``, ``previous_views``, ``views``, ``change`` and
    ``rank`` within the hour, greatest change first; ties share a rank.

    Hours are compared when both have a usable line of any language. A title without views
    in one of them counts 0 there.

    An hour's titles are never put in order. Each change is ranked once, with the number of
    titles that share it, and all changes that occur are far fewer than titles: k different
    ones take about k * k / 4 views.
    """
    views = page_views(lines).withColumn("start", hour_start(F.col("hour"))).filter("start IS NOT NULL")
    hours = materialize(views.select("start").distinct(), "hours")
    later = F.expr("start + INTERVAL 1 HOUR")
    compared = hours.join(hours.select(later.alias("start")), "start", "left_semi")
    per_title = ordinary_english(views).groupBy("start", "title").agg(F.sum("views").alias("seen"))
    sides = F.array(F.struct("start", F.lit(0).cast("bigint").alias("previous"), F.col("seen").alias("views")),
                    F.struct(later.alias("start"), F.col("seen").alias("previous"), F.lit(0).cast("bigint").alias("views")))
    trend = (per_title.select("title", F.explode(sides).alias("side")).select("title", "side.*")
             .groupBy("start", "title").agg(F.sum("previous").alias("previous_views"), F.sum("views").alias("views"))
             .join(compared, "start", "left_semi").withColumn("change", F.col("views") - F.col("previous_views")))
    trend = materialize(trend, "hourly-changes")
    greater = Window.partitionBy("start").orderBy(F.desc("change")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (trend.groupBy("start", "change").agg(F.count("*").alias("titles"))
             .select("start", "change", (F.coalesce(F.sum("titles").over(greater), F.lit(0)) + 1).alias("rank")))
    return (trend.join(ranks, ["start", "change"])
            .select(hour_text(F.col("start")).alias("hour"), "title", "previous_views", "views", "change", "rank"))


def run_page_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_hourly_trend(load(spark, data_dir))


PAGE_HOURLY_TREND_SQL = "WITH " + _USABLE_SQL + """,
hours AS (SELECT DISTINCT hour, try_strptime(hour, '%Y%m%d-%H') AS t FROM usable WHERE try_strptime(hour, '%Y%m%d-%H') IS NOT NULL),
pairs AS (SELECT b.hour, a.hour AS before FROM hours a JOIN hours b ON b.t = a.t + INTERVAL 1 HOUR),
v AS (SELECT hour, title, sum(views) AS n FROM english GROUP BY hour, title),
c AS (
  SELECT p.hour, v.title, CASE WHEN v.hour = p.before THEN n ELSE 0 END AS previous, CASE WHEN v.hour = p.hour THEN n ELSE 0 END AS now
  FROM pairs p JOIN v ON v.hour IN (p.hour, p.before)),
t AS (SELECT hour, title, sum(previous)::BIGINT AS previous_views, sum(now)::BIGINT AS views FROM c GROUP BY hour, title)
SELECT hour, title, previous_views, views, views - previous_views AS change,
       rank() OVER (PARTITION BY hour ORDER BY views - previous_views DESC) AS rank
FROM t
"""
