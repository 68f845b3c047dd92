"""Readers for the raw inputs: Parquet tables, text folders, JSON lines and CSV.

Each reader declares its schema, so nothing is inferred and column pruning and filter
pushdown reach the file scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import path_join
from quarry.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet file or folder per table."""
    return path_join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of ``data_dir``, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_comments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Comment records with the fixed 21-field schema, from Parquet or JSON lines."""
    reader = spark.read.schema(schemas.COMMENT_SCHEMA)
    if fmt == "json":
        return reader.json(path, mode="PERMISSIVE")
    return reader.format(fmt).load(path)


def read_observations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Weather observations with the 8-column schema; CSV has no header, empty is null."""
    if fmt == "csv":
        return spark.read.csv(path, schema=schemas.OBSERVATION_SCHEMA, header=False,
                              mode="PERMISSIVE")
    return spark.read.schema(schemas.OBSERVATION_SCHEMA).format(fmt).load(path)


def read_tmax(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Daily maximum temperatures, from Parquet or header-less CSV."""
    if fmt == "csv":
        return spark.read.csv(path, schema=schemas.TMAX_SCHEMA, header=False)
    return spark.read.schema(schemas.TMAX_SCHEMA).format(fmt).load(path)


def read_colours(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Colour words, from Parquet or header-less CSV ``R,G,B,word``."""
    if fmt == "csv":
        return spark.read.csv(path, schema=schemas.COLOUR_SCHEMA, header=False)
    return spark.read.schema(schemas.COLOUR_SCHEMA).format(fmt).load(path)


def read_text_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Lines of every plain or gzip text file in ``folder`` as ``(file_name, line)``.

    ``file_name`` is the base name of the file, read from the scan's hidden metadata
    column, so it costs nothing per row. ``glob`` keeps only matching file names.
    Gzip files cannot be split, so one task reads each; see ``rebalance_files``.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.text(folder)
    return lines.select(F.col("_metadata.file_name").alias("file_name"),
                        F.col("value").alias("line"))


def read_lines_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of text lines ``(file_name, line)`` stored as Parquet."""
    return read_table(spark, data_dir, name, schemas.LINES_SCHEMA)


def read_store(spark: SparkSession, path: str | None, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """A stored table. Parquet by default; another format (for example a key-value
    store connector whose jar is on the classpath) is chosen by ``fmt`` and ``options``."""
    reader = spark.read.format(fmt).options(**(options or {}))
    return reader.load(path) if path else reader.load()
