"""Jobs over web server log lines that also name the referrer and the browser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.logs import VISIT_LINE, parse_log_lines
from quarry.operators.sessions import sessions
from quarry.sources.readers import read_lines_table

TABLE = "visit_lines"


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines_table(spark, data_dir, TABLE)


def visit_requests(lines: DataFrame) -> DataFrame:
    """The requests of lines that match, with their visitor and referrer."""
    return parse_log_lines(lines, pattern=VISIT_LINE,
                           fields=("host", "user_agent", "date_time", "path", "bytes", "referrer"))


def visitor_sessions(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The visits of each visitor, a host with a user agent: requests with at most
    ``gap_seconds`` between them, also across midnight and files.

    ``entry_path`` and ``referrer`` are those of the first request; of several in the same
    second, the smallest path counts, then the smallest referrer.
    """
    first = F.min(F.struct("date_time", "path", "referrer"))
    measures = {"requests": F.count(F.lit(1)), "bytes": F.sum("bytes"), "entry": first}
    merges = {"requests": F.sum("requests"), "bytes": F.sum("bytes"), "entry": F.min("entry")}
    visits = sessions(visit_requests(lines), ["host", "user_agent"], "date_time", gap_seconds, measures, merges)
    return visits.select("host", "user_agent", "started", "ended", "requests", "bytes",
                         F.col("entry.path").alias("entry_path"), F.col("entry.referrer").alias("referrer"))


def run_visitor_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    return visitor_sessions(load(spark, data_dir), gap_seconds)


_VISIT_RE = ('^([^ ]+) - - \\[([^ ]+) [+-][0-9]+\\] "[A-Z]+ ([^ ]+) HTTP/[0-9]\\.[0-9]" [0-9]+ ([0-9]+|-) '
             '"([^"]*)" "(.*)"\\z')
_TIME_RE = ('^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:'
            '[0-9]{2}:[0-9]{2}:[0-9]{2}\\z')

VISITOR_SESSIONS_SQL = f"""
WITH m AS (
  SELECT regexp_extract(line, '{_VISIT_RE}', ['host', 'time', 'path', 'bytes', 'referrer', 'agent'], 's') AS g
  FROM visit_lines WHERE regexp_matches(line, '{_VISIT_RE}', 's')),
r AS (
  SELECT g.host AS host, g.agent AS user_agent, try_strptime(g.time, '%d/%b/%Y:%H:%M:%S') AS t, g.path AS path,
         CASE WHEN g.bytes = '-' THEN 0 ELSE CAST(g.bytes AS BIGINT) END AS bytes, g.referrer AS referrer
  FROM m WHERE regexp_matches(g.time, '{_TIME_RE}') AND try_strptime(g.time, '%d/%b/%Y:%H:%M:%S') IS NOT NULL),
n AS (
  SELECT *, coalesce(t - lag(t) OVER v > INTERVAL 30 MINUTE, FALSE)::INT AS fresh
  FROM r WINDOW v AS (PARTITION BY host, user_agent ORDER BY t)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY host, user_agent ORDER BY t) AS visit FROM n)
SELECT host, user_agent, min(t) AS started, max(t) AS ended, count(*) AS requests, sum(bytes)::BIGINT AS bytes,
       first(path ORDER BY t, path, referrer) AS entry_path, first(referrer ORDER BY t, path, referrer) AS referrer
FROM s GROUP BY host, user_agent, visit
"""
