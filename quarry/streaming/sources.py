"""Streaming sources: a message topic, and tables or folders read as they grow."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import is_local_path
from quarry.sources import schemas


def read_messages(spark: SparkSession, topic: str | None = None, servers: str | None = None,
                  fmt: str = "kafka", path: str | None = None, options: dict | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of one topic as a stream with a binary ``value`` column.

    ``fmt='kafka'`` subscribes to ``topic`` on ``servers`` (the connector jar must be
    on the classpath). Any file format instead streams the files of ``path`` with
    the message schema (part_no, msg_offset, msg_ts, value), for example a folder to
    which message files are added.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic))
        return reader.options(**(options or {})).load()
    return read_table_stream(spark, path, schemas.MESSAGE_SCHEMA, fmt, options, max_files_per_trigger)


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                      options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of a table read as a stream; files added later are picked up by later
    micro-batches, each exactly once. ``path`` is normally a folder; a table stored as
    one local file is streamed from its folder with a file-name filter."""
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_local_path(path) and os.path.isfile(path.replace("file:", "")):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
