"""Top rows per group and overall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """Every row that ranks first in its group under ``order`` (ties all kept).

    ``rank() = 1`` lets Spark insert a partial ``WindowGroupLimit`` before the shuffle:
    each map task forwards only its best rows per group, so groups that hold a large
    share of the data (one hour, one day) do not end up whole in one task. Rows whose
    ordering value is null should be removed first, since they would otherwise win
    a group that has nothing else.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("__rank", F.rank().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def first_per_group(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """Exactly one row per group, the first under ``order`` (which should break ties)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of at most
    k rows per partition, so no task sorts the whole input. Only the k survivors are
    numbered, in one small partition.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
