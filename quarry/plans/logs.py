"""Jobs over web server access logs: parsing, quarantine of unparsable lines, a keyed
log table, host-level correlation, hourly traffic and popular paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.logs import ANSWER_LINE, parse_log_lines
from quarry.functions.stats import pearson
from quarry.operators.materialize import materialize
from quarry.operators.topk import top_k
from quarry.session import new_work_path, path_join
from quarry.sources import sinks
from quarry.sources.readers import read_lines_table, read_store, read_text_files
from quarry.sources.schemas import LOG_TABLE_SCHEMA
from quarry.streaming.runner import run_to_completion

TABLE = "access_lines"
LOG_COLUMNS = ["host", "date_time", "path", "bytes"]

#: Row groups are small and each has a Bloom filter of its hosts, sized by how many it holds,
#: so that a lookup reads little more than the rows it returns.
HOST_FILTER = {"parquet.bloom.filter.enabled#host": "true", "parquet.bloom.filter.adaptive.enabled": "true",
               "parquet.block.size": str(32 << 20)}


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines ``(file_name, line)`` from the table of ``data_dir``."""
    return read_lines_table(spark, data_dir, TABLE)


def load_files(spark: SparkSession, folder: str, gzip_only: bool = False) -> DataFrame:
    """Log lines read from a folder of plain or gzip files; with ``gzip_only`` only file
    names containing '.gz' are read (the filter is applied while listing files)."""
    return read_text_files(spark, folder, glob="*.gz*" if gzip_only else None)


def gzip_files_only(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_name").contains(".gz"))


def log_parse(lines: DataFrame) -> DataFrame:
    """Typed rows ``(host, date_time, path, bytes)`` of the lines that match the common
    log format; other lines are dropped. Identical lines give identical rows."""
    return parse_log_lines(lines)


def log_rejects(lines: DataFrame) -> DataFrame:
    """The lines that do not match, unchanged, with their file name."""
    return parse_log_lines(lines, keep=("file_name",), matched=False)


def run_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_parse(load(spark, data_dir))


def run_log_rejects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rejected lines are written to their own folder and read back."""
    out = out or new_work_path(spark, "log-rejects")
    log_rejects(load(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


_LOG_LINE_RE = ('^([^ ]+) - - \\[([^ ]+) [+-][0-9]+\\] "([A-Z]+) ([^ ]+) HTTP/[0-9]\\.[0-9]" '
                '[0-9]+ ([0-9]+)\\z')
_LOG_TIME_RE = ('^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:'
                '[0-9]{2}:[0-9]{2}:[0-9]{2}\\z')

_PARSED_SQL = f"""
m AS (
  SELECT file_name, line,
         regexp_extract(line, '{_LOG_LINE_RE}', ['host', 'time', 'method', 'path', 'bytes']) AS g
  FROM access_lines),
p AS (
  SELECT file_name, line, g.host AS host,
         CASE WHEN regexp_matches(g.time, '{_LOG_TIME_RE}')
              THEN try_strptime(g.time, '%d/%b/%Y:%H:%M:%S') END AS date_time,
         g.path AS path, TRY_CAST(g.bytes AS BIGINT) AS bytes,
         regexp_matches(line, '{_LOG_LINE_RE}') AS matched
  FROM m),
parsed AS (
  SELECT * FROM p WHERE matched AND date_time IS NOT NULL AND bytes IS NOT NULL)
"""

LOG_PARSE_SQL = "WITH " + _PARSED_SQL + "SELECT host, date_time, path, bytes FROM parsed"

LOG_REJECTS_SQL = "WITH " + _PARSED_SQL + """
SELECT file_name, line FROM p WHERE NOT (matched AND date_time IS NOT NULL AND bytes IS NOT NULL)
"""


# --- the keyed log table -------------------------------------------------------------

def with_row_ids(rows: DataFrame) -> DataFrame:
    """Adds a unique text id per row, so identical lines stay distinct rows.

    ``uuid()`` draws from a generator seeded per partition, so a retried task
    regenerates the same ids.
    """
    return rows.select(F.expr("uuid()").alias("id"), *LOG_COLUMNS)


def log_load(lines: DataFrame) -> DataFrame:
    """Rows for the log table: the matching lines of '.gz' files with a unique id."""
    return with_row_ids(log_parse(gzip_files_only(lines)))


def store_log_table(rows: DataFrame, table: str, mode: str = "overwrite", fmt: str = "parquet",
                    options: dict | None = None) -> None:
    """Write the log table keyed by (host, id): files are range-partitioned and sorted
    on the key. ``mode='overwrite'`` replaces earlier contents, ``'append'`` adds.
    Parquet files also hold a Bloom filter of their hosts, for :func:`log_host_lookup`."""
    if fmt == "parquet":
        options = HOST_FILTER | (options or {})
    sinks.write_table(rows, table, keys=["host", "id"], mode=mode, fmt=fmt, options=options)


def read_log_table(spark: SparkSession, table: str, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """All rows of the log table, those of files that arrived later included."""
    if options is None and fmt == "parquet":
        options = {"recursiveFileLookup": "true"}
    return read_store(spark, table, fmt, options)


def run_log_load(spark: SparkSession, data_dir: str, table: str | None = None,
                 mode: str = "overwrite") -> DataFrame:
    table = table or new_work_path(spark, "log-table")
    store_log_table(log_load(load(spark, data_dir)), table, mode=mode)
    return read_log_table(spark, table)


def run_log_load_files(spark: SparkSession, folder: str, table: str, mode: str = "overwrite") -> DataFrame:
    """Load a folder of log files, reading only names that contain '.gz'.

    ``mode='overwrite'`` replaces earlier contents; ``'append'`` adds the files that the
    table does not hold yet, as :func:`load_logs_incrementally` does. Either way the table
    remembers which files it holds.
    """
    if mode == "overwrite":
        spark.createDataFrame([], LOG_TABLE_SCHEMA).write.mode("overwrite").parquet(table)
    return load_logs_incrementally(spark, folder, table)


def load_logs_incrementally(spark: SparkSession, landing: str, table: str,
                            timeout_seconds: float | None = None) -> DataFrame:
    """Add every '.gz' log file that has arrived in ``landing`` (and was not loaded
    before) to the log table at ``table``; returns the table.

    The file stream source records which files each batch has taken in the query's
    checkpoint, kept with the table in ``_checkpoint``. Each batch has a folder of its own in the
    table. If a run is stopped after it has written a whole batch, but before that is
    recorded, the next run takes the same files again and keeps what is there; an unfinished
    folder is written anew. So no file is lost or repeated and stored rows keep their ids.
    """
    lines = (spark.readStream.format("text").option("pathGlobFilter", "*.gz*")
             .option("recursiveFileLookup", "true").option("lineSep", "\n").load(landing)
             .select(F.col("value").alias("line")))

    def store(rows: DataFrame, batch: int) -> None:
        folder = path_join(table, f"arrived-{batch:09d}")
        if not _complete(spark, folder):
            store_log_table(with_row_ids(log_parse(rows)), folder)

    query = (lines.writeStream.foreachBatch(store).option("checkpointLocation", path_join(table, "_checkpoint"))
             .trigger(availableNow=True).start())
    run_to_completion(query, timeout_seconds)
    return read_log_table(spark, table)


def _complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has run to its end."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(path_join(folder, "_SUCCESS"))
    return mark.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(mark)


LOG_LOAD_SQL = "WITH " + _PARSED_SQL + """
SELECT host, date_time, path, bytes FROM parsed WHERE contains(file_name, '.gz')
"""


def host_totals(rows: DataFrame) -> DataFrame:
    """Requests and bytes per host, summed inside each task before the shuffle."""
    return rows.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b"))


def correlation(rows: DataFrame) -> DataFrame:
    """Pearson r, across hosts, of request count and total bytes, and r²; both null when
    undefined (no hosts, or a constant count or byte total)."""
    totals = host_totals(rows)
    r = pearson(F.col("n").cast("double"), F.col("b").cast("double"))
    return totals.agg(r.alias("r")).select("r", (F.col("r") * F.col("r")).alias("r2"))


def format_correlation(result: DataFrame) -> DataFrame:
    """The two report lines, such as 'r = 0.123456' and 'r^2 = 0.015241'."""
    return result.select(F.explode(F.array(
        F.format_string("r = %.6f", "r"), F.format_string("r^2 = %.6f", "r2"))).alias("line"))


def log_correlation(lines: DataFrame) -> DataFrame:
    return correlation(log_parse(lines))


def run_log_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also prints both figures."""
    result = materialize(log_correlation(load(spark, data_dir)), "log-correlation")
    for row in format_correlation(result).collect():
        print(row.line)
    return result


def run_log_correlation_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The correlation from the stored log table (loaded first when no table is given)."""
    stored = read_log_table(spark, table) if table else run_log_load(spark, data_dir)
    return correlation(stored)


_CORRELATION_SQL = """,
h AS (SELECT host, count(*)::DOUBLE AS n, sum(bytes)::DOUBLE AS b FROM rows GROUP BY host),
s AS (SELECT count(*)::DOUBLE AS k, sum(n) AS sn, sum(b) AS sb, sum(n * n) AS snn,
             sum(b * b) AS sbb, sum(n * b) AS snb FROM h),
c AS (SELECT CASE WHEN (k * snn - sn * sn) > 0 AND (k * sbb - sb * sb) > 0
                  THEN (k * snb - sn * sb) / (sqrt(k * snn - sn * sn) * sqrt(k * sbb - sb * sb)) END AS r
      FROM s)
SELECT r, r * r AS r2 FROM c
"""

LOG_CORRELATION_SQL = "WITH " + _PARSED_SQL + ", rows AS (SELECT * FROM parsed)" + _CORRELATION_SQL

LOG_CORRELATION_TABLE_SQL = ("WITH " + _PARSED_SQL
                             + ", rows AS (SELECT * FROM parsed WHERE contains(file_name, '.gz'))"
                             + _CORRELATION_SQL)


def log_total_bytes(table: DataFrame) -> DataFrame:
    """Total bytes over every stored row; 0 for an empty table."""
    return table.agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))


def run_log_total_bytes(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    stored = read_log_table(spark, table) if table else run_log_load(spark, data_dir)
    return log_total_bytes(stored)


LOG_TOTAL_BYTES_SQL = "WITH " + _PARSED_SQL + """
SELECT coalesce(sum(bytes), 0)::BIGINT AS total_bytes FROM parsed WHERE contains(file_name, '.gz')
"""


def log_host_lookup(table: DataFrame, hosts: Sequence[str] | DataFrame) -> DataFrame:
    """Every stored request of the given client hosts, matched exactly.

    A list becomes a filter in the Parquet scan. The table is sorted by host, so key ranges
    and Bloom filters rule out most row groups, also in files that arrived later, whose
    ranges overlap. For more hosts than fit a filter, give a DataFrame with a column ``host``.
    """
    if isinstance(hosts, DataFrame):
        return table.join(hosts.select("host").distinct(), "host", "left_semi").select(table.columns)
    return table.filter(F.col("host").isin(sorted(set(hosts))))


def run_log_host_lookup(spark: SparkSession, data_dir: str, table: str | None = None,
                        hosts: Sequence[str] | DataFrame = ("proxy-gw1.netlink.example", "192.0.2.1")) -> DataFrame:
    """Looks in the stored log table (loaded first when no table is given)."""
    stored = read_log_table(spark, table) if table else run_log_load(spark, data_dir)
    return log_host_lookup(stored, hosts)


# --- traffic summaries ---------------------------------------------------------------

def log_hourly_traffic(lines: DataFrame) -> DataFrame:
    """Requests, bytes and distinct hosts per hour (time as written, zone ignored)."""
    rows = log_parse(lines)
    dt = F.col("date_time")
    hour = F.make_timestamp_ntz(F.year(dt), F.month(dt), F.dayofmonth(dt), F.hour(dt), F.lit(0), F.lit(0))
    return (rows.groupBy(hour.alias("hour"))
                .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"),
                     F.count_distinct("host").alias("n_hosts")))


def run_log_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_hourly_traffic(load(spark, data_dir))


LOG_HOURLY_TRAFFIC_SQL = "WITH " + _PARSED_SQL + """
SELECT date_trunc('hour', date_time) AS hour, count(*) AS requests, sum(bytes)::BIGINT AS bytes,
       count(DISTINCT host) AS n_hosts
FROM parsed GROUP BY 1
"""


def log_top_paths(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested paths (ties by path) with their bytes, ranked 1..k."""
    per_path = (log_parse(lines).groupBy("path")
                .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")))
    best = top_k(per_path, [F.col("requests").desc(), F.col("path").asc()], k)
    return best.select(F.col("rank").cast("int"), "path", "requests", "bytes")


def run_log_top_paths(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return log_top_paths(load(spark, data_dir), k)


LOG_TOP_PATHS_SQL = "WITH " + _PARSED_SQL + """,
pp AS (SELECT path, count(*) AS requests, sum(bytes)::BIGINT AS bytes FROM parsed GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path ASC) AS INTEGER) AS rank, path, requests, bytes
FROM pp QUALIFY rank <= 20
"""


def log_approx_distinct_hosts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hosts per day (HyperLogLog++ with relative error ``rsd``)."""
    return (log_parse(lines).groupBy(F.to_date("date_time").alias("day"))
            .agg(F.approx_count_distinct("host", rsd).alias("n_hosts")))


def run_log_approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_approx_distinct_hosts(load(spark, data_dir))


def log_status_summary(lines: DataFrame) -> DataFrame:
    """Requests and bytes per day (as written, zone ignored) and class of HTTP status, such
    as ``4xx``. Answers whose size is written as ``-`` count too, with 0 bytes."""
    rows = parse_log_lines(lines, pattern=ANSWER_LINE, fields=("date_time", "status", "bytes"))
    status_class = F.concat(F.substring("status", 1, 1), F.lit("xx"))
    return (rows.groupBy(F.to_date("date_time").alias("day"), status_class.alias("status_class"))
                .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")))


def run_log_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_status_summary(load(spark, data_dir))


_ANSWER_LINE_RE = _LOG_LINE_RE.replace("[0-9]+ ([0-9]+)\\z", "([0-9]+) ([0-9]+|-)\\z")

LOG_STATUS_SUMMARY_SQL = f"""
WITH m AS (
  SELECT regexp_extract(line, '{_ANSWER_LINE_RE}', ['host', 'time', 'method', 'path', 'status', 'bytes']) AS g
  FROM access_lines WHERE regexp_matches(line, '{_ANSWER_LINE_RE}')),
p AS (
  SELECT CASE WHEN regexp_matches(g.time, '{_LOG_TIME_RE}') THEN try_strptime(g.time, '%d/%b/%Y:%H:%M:%S') END AS date_time,
         g.status[1] || 'xx' AS status_class, CASE WHEN g.bytes = '-' THEN 0 ELSE TRY_CAST(g.bytes AS BIGINT) END AS bytes
  FROM m)
SELECT CAST(date_time AS DATE) AS day, status_class, count(*) AS requests, sum(bytes)::BIGINT AS bytes
FROM p WHERE date_time IS NOT NULL AND bytes IS NOT NULL GROUP BY 1, 2
"""
