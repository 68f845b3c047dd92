"""Parsing of web server access log lines (common log format)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The parts of a line. What they capture holds no spaces, up to the visitor's part.
HOST = r"([^ ]+)"
STAMP = r"\[([^ ]+) [+-][0-9]+\]"
REQUEST = r'"[A-Z]+ ([^ ]+) HTTP/[0-9]\.[0-9]"'
STATUS = r"([0-9]+)"
SIZE = r"([0-9]+)"
SIZE_OR_DASH = r"([0-9]+|-)"
VISITOR = r'"([^"]*)" "(.*)"'

# Whole lines: of the common log format, the same with "-" for no bytes, and with the
# referrer and the user agent.
LOG_LINE = rf"(?s)^{HOST} - - {STAMP} {REQUEST} {STATUS} {SIZE}\z"
ANSWER_LINE = rf"(?s)^{HOST} - - {STAMP} {REQUEST} {STATUS} {SIZE_OR_DASH}\z"
VISIT_LINE = rf"(?s)^{HOST} - - {STAMP} {REQUEST} {STATUS} {SIZE_OR_DASH} {VISITOR}\z"

# The time field: day/Mon/year:HH:MM:SS with English month abbreviations.
LOG_TIME = r"^([0-9]{1,2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"

# English month abbreviations in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _month_number(abbrev: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), abbrev).cast("int")


def _time_parts(text: Column) -> Column:
    return F.split(F.regexp_replace(text, LOG_TIME, "$1 $2 $3 $4 $5 $6"), " ")


def _stamp(part: Column) -> Column:
    number = lambda i: F.get(part, i).try_cast("int")
    return F.try_make_timestamp_ntz(number(2), _month_number(F.get(part, 1)), number(0),
                                    number(3), number(4), number(5))


def parse_log_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (), matched: bool = True,
                    pattern: str = LOG_LINE, fields: tuple[str, ...] = ("host", "date_time", "path", "bytes")) -> DataFrame:
    """Parse access log lines.

    With ``matched`` (the default) returns ``keep`` columns plus ``fields`` for every line
    that matches ``pattern`` (one of the whole-line patterns above) and has a real time;
    otherwise returns the ``keep`` columns and the line of every line that does not. Besides
    the usual fields there is ``status``, and for VISIT_LINE ``referrer`` and
    ``user_agent``. Bytes written as ``-`` count as 0.

    The parse is staged so that each pattern is evaluated once per line: the line
    pattern is matched and rewritten into its fields separated by single spaces (the
    visitor's part comes last, and only it can contain a space), then the time field is
    checked and split the same way. Matching lines are emitted by exploding a one-element
    array, which keeps the optimizer from copying the parse into a filter of its own below a
    preceding repartition.
    """
    line = F.col(line_col)
    order = "$1 $2 $3 $4 $5" + (' $6"$7' if pattern == VISIT_LINE else "")
    stage1 = lines.select(*keep, line.alias("__line"), line.rlike(pattern).alias("__ok"),
                          F.split(F.regexp_replace(line, pattern, order), " ", 6).alias("__f"))
    stage2 = stage1.select(*keep, "__line", "__ok", "__f",
                           F.get("__f", 1).rlike(LOG_TIME).alias("__tok"),
                           _time_parts(F.get("__f", 1)).alias("__t"))
    size = F.get("__f", 4)
    visitor = F.split(F.get("__f", 5), '"', 2)
    parsed = {"host": F.get("__f", 0), "date_time": _stamp(F.col("__t")), "path": F.get("__f", 2), "status": F.get("__f", 3),
              "bytes": F.when(size == "-", 0).otherwise(size.try_cast("bigint")),
              "referrer": F.get(visitor, 0), "user_agent": F.get(visitor, 1)}
    stage3 = stage2.select(*keep, "__line", "__ok", "__tok", *(parsed[c].alias(c) for c in dict.fromkeys((*fields, "date_time", "bytes"))))
    ok = (F.col("__ok") & F.col("__tok") & F.col("date_time").isNotNull() & F.col("bytes").isNotNull())
    if not matched:
        return stage3.filter(~ok).select(*keep, F.col("__line").alias(line_col))
    return stage3.select(*keep, F.explode(F.when(ok, F.array(F.struct(*fields)))).alias("__p")).select(*keep, "__p.*")
