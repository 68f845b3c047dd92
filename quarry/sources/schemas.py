"""Declared schemas of the raw inputs. Files are never read with schema inference."""

from pyspark.sql import types as T

# The 21 fields of a forum comment record, in dump order. All are nullable so that
# broken records can be read and set aside instead of failing the scan.
COMMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("ups", T.LongType()),
    T.StructField("downs", T.LongType()),
    T.StructField("controversiality", T.LongType()),
    T.StructField("gilded", T.LongType()),
    T.StructField("created_utc", T.StringType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("edited", T.StringType()),
    T.StructField("distinguished", T.StringType()),
    T.StructField("author_flair_css_class", T.StringType()),
    T.StructField("author_flair_text", T.StringType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("score_hidden", T.BooleanType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Daily station observations (CSV without header). value is in tenths of a unit.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("observation", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("mflag", T.StringType()),
    T.StructField("qflag", T.StringType()),
    T.StructField("sflag", T.StringType()),
    T.StructField("obstime", T.StringType()),
])

# Daily maximum temperature per station, the input of the temperature models.
TMAX_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("elevation", T.FloatType()),
    T.StructField("tmax", T.FloatType()),
])

# Colours named by people: channels 0-255 and the word used for them.
COLOUR_SCHEMA = T.StructType([
    T.StructField("R", T.IntegerType()),
    T.StructField("G", T.IntegerType()),
    T.StructField("B", T.IntegerType()),
    T.StructField("word", T.StringType()),
])

# Lines of text files together with the base name of the file they came from.
LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

# The stored web log table, keyed by (host, id).
LOG_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("bytes", T.LongType()),
])

# Messages of a stream topic; value holds UTF-8 text.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("part_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampNTZType()),
    T.StructField("value", T.BinaryType()),
])
