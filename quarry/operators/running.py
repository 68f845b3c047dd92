"""Running sums that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_to_threshold(df: DataFrame, key: str, order: list[str], value: str, threshold: float,
                      bucket: Column) -> DataFrame:
    """Per key, the 1-based position (in ``order``) at which the running sum of ``value``
    first reaches ``threshold``; null when it never does. One row per key, columns
    ``(key, n_rows)``.

    A plain window partitioned by the key would put every row of a heavy key into one
    task. Instead the rows of a key are cut into ``bucket`` ranges (``bucket`` must grow
    with ``order``, e.g. an hour of the timestamp):

    1. within each (key, bucket) a window gives every row its position and running sum;
    2. per (key, bucket) the row count, the sum and the highest running sum are kept;
    3. a window over the few buckets of each key turns those into offsets, which shows
       the first bucket whose running sum reaches the threshold;
    4. the rows of that bucket alone give the exact position.

    Only steps 1 and 4 touch the rows, and both are partitioned by (key, bucket).
    """
    rows = df.select(F.col(key), bucket.alias("__b"), *[F.col(c) for c in order],
                     F.col(value).alias("__v"))
    inside = Window.partitionBy(key, "__b").orderBy(*order)
    rows = (rows.withColumn("__pos", F.row_number().over(inside))
                .withColumn("__run", F.sum("__v").over(
                    inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    buckets = rows.groupBy(key, "__b").agg(F.count(F.lit(1)).alias("__n"),
                                           F.sum("__v").alias("__s"),
                                           F.max("__run").alias("__m"))
    earlier = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets.withColumn("__off_n", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
                      .withColumn("__off_s", F.coalesce(F.sum("__s").over(earlier), F.lit(0))))
    crossing = (buckets.filter(F.col("__off_s") + F.col("__m") >= threshold)
                       .groupBy(key)
                       .agg(F.min(F.struct("__b", "__off_n", "__off_s")).alias("__c"))
                       .select(key, "__c.*"))
    hits = (rows.join(crossing, [key, "__b"])
                .filter(F.col("__off_s") + F.col("__run") >= threshold)
                .groupBy(key)
                .agg(F.min(F.col("__off_n") + F.col("__pos")).cast("bigint").alias("n_rows")))
    keys = buckets.select(key).distinct()
    return keys.join(hits, key, "left")


def mean_of_non_null(df: DataFrame, column: str) -> DataFrame:
    """One row: the mean of the non-null values of ``column`` (null if there are none)."""
    return df.agg(F.avg(column).alias(f"mean_{column}"))
