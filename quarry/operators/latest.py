"""Keeping the latest version of each key, and keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row that is greatest in ``order_by``.

    Planned as ``row_number() = 1`` over a window partitioned by the key. Spark puts a
    partial ``WindowGroupLimit`` before the shuffle, so every map task keeps only its
    own latest row per key and a key with very many versions cannot overload one task.
    Rows tied in ``order_by`` must be interchangeable (for example exact copies).
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by])
    return (df.withColumn("__rn", F.row_number().over(w))
              .filter(F.col("__rn") == 1)
              .drop("__rn"))


def upsert(base: DataFrame, updates: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Apply ``updates`` to ``base``: for every key the row greatest in ``order_by`` wins,
    whether it comes from the base or from the updates; keys only in one side are kept.

    The result is a new DataFrame to be written to a new location: a table cannot be
    overwritten while it is being read.
    """
    return latest_per_key(base.unionByName(updates), keys, order_by)
