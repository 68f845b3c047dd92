"""Loading text records with declared types, and setting malformed ones aside unchanged.

Each loader parses its files once and stores every record in one table with the folders
``malformed=false`` (the typed columns) and ``malformed=true`` (``record``, its text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import path_join

#: Read for a field that is empty in the file. Fields of two quotes are empty text instead.
_NO_VALUE = "\u0000no value\u0000"

_RECORD = "__record"

#: Files that a task may write to at once. With one for each folder, records needn't be sorted.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _store(parsed: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Write parsed records, whose text is kept where they are malformed; returns the good ones."""
    rows = parsed.select(*schema.fieldNames(), F.col(_RECORD).alias("record"), F.col(_RECORD).isNotNull().alias("malformed"))
    conf = parsed.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, "2")
    try:
        rows.write.mode("overwrite").partitionBy("malformed").parquet(table)
    finally:
        conf.set(_OPEN_FILES, before)
    return read_loaded(parsed.sparkSession, table, schema)


def read_loaded(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The well-formed records of a table that a loader has stored."""
    whole = T.StructType([*schema, T.StructField("malformed", T.BooleanType())])
    return spark.read.schema(whole).parquet(table).filter(~F.col("malformed")).drop("malformed")


def read_malformed(spark: SparkSession, table: str) -> DataFrame:
    """``record``: the text of each record that a loader has set aside, as it was read."""
    return spark.read.schema("record string, malformed boolean").parquet(table).filter("malformed").select("record")


def load_json_lines(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    """Load plain or gzip files that hold a JSON object per line.

    A field that is absent, null or not of its declared type gives null, and fields that
    ``schema`` lacks are ignored. Lines that are anything but one JSON object are malformed,
    empty lines too. Text is kept exactly.
    """
    lines = spark.read.option("lineSep", "\n").text(folder)
    # As an array, a line with anything before or after its object can't pass for one.
    objects = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    parsed = lines.select("value", objects.alias("objects"))
    # Few lines have white space around their object, and only those are searched.
    value = F.col("value")
    whole = (value.startswith("{") | value.rlike(r"^\s*\{")) & (value.endswith("}") | value.rlike(r"\}\s*\z"))
    good = (F.size("objects") == 1) & F.get("objects", 0).isNotNull() & whole
    row = F.when(F.coalesce(good, F.lit(False)), F.get("objects", 0))
    return _store(parsed.select(row.alias("row"), F.when(row.isNull(), F.col("value")).alias(_RECORD)).select("row.*", _RECORD), table, schema)


def load_csv(spark: SparkSession, folder: str, table: str, schema: T.StructType,
             required: tuple[str, ...] = ()) -> DataFrame:
    """Load CSV files without a header line, with the columns of ``schema`` in order.

    A record is malformed if it has more or fewer fields, if a field that isn't empty does
    not read as its type, or if a ``required`` one is empty. Empty fields are null, two quotes are
    empty text, and quotes inside quoted text are doubled. Text is kept exactly, line breaks
    included, which is why each file is read by one task. Empty lines are no records. Malformed
    records are kept as written; where only a required field is empty, quotes that the text
    doesn't need are left out.
    """
    fields = T.StructType([*schema, T.StructField(_RECORD, T.StringType())])
    parsed = spark.read.csv(folder, schema=fields, header=False, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord=_RECORD,
                            escape='"', nullValue=_NO_VALUE, emptyValue="", dateFormat="yyyy-MM-dd")
    lacking = F.lit(False)
    for column in required:
        lacking = lacking | F.col(column).isNull()
    text = F.to_csv(F.struct(*schema.fieldNames()), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return _store(parsed.withColumn(_RECORD, F.coalesce(_RECORD, F.when(lacking, text))), table, schema)
