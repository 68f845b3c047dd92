"""Cutting event streams into sessions at long gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, keys: list[str], time: str, gap_seconds: int, measures: dict[str, Column],
             merges: dict[str, Column]) -> DataFrame:
    """One row per session: ``keys``, ``started``, ``ended`` and the measures.

    Two events of a key that follow each other belong to the same session if at most
    ``gap_seconds`` lie between them. ``measures`` are aggregates over events; ``merges``
    has, for each of them, the aggregate that puts the measures of parts together.

    Time is cut into buckets as long as the gap, so all events of a key in one bucket belong
    together whatever lies between them. They are reduced to a row inside each task, and
    only those rows are put in order. A key with a third of all events thus costs its one
    task a row per bucket.
    """
    epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))
    parts = events.groupBy(*keys, F.floor(epoch / gap_seconds).alias("__bucket")).agg(
        F.min(time).alias("started"), F.max(time).alias("ended"), *(c.alias(name) for name, c in measures.items()))
    in_order = Window.partitionBy(*keys).orderBy("__bucket")
    apart = F.col("started") > F.lag("ended").over(in_order) + F.make_dt_interval(secs=F.lit(gap_seconds))
    numbered = (parts.withColumn("__new", F.coalesce(apart, F.lit(False)).cast("int"))
                .withColumn("__session", F.sum("__new").over(in_order)))
    return (numbered.groupBy(*keys, "__session")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), *(c.alias(name) for name, c in merges.items()))
            .drop("__session"))
