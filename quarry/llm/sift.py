"""Setting rows aside before a shuffle, by a broadcast of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20


def sift(df: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be among the wanted keys, and rows whose key
    surely is not.

    Keys are hashed to SLOTS slots and the slots in use are broadcast, so at most SLOTS
    integers are sent however many keys there are. Wide rows that an exact join would
    turn away then never enter its shuffle.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    used = F.broadcast(wanted.select(F.pmod(F.xxhash64(wanted_key), F.lit(SLOTS)).alias("_used")).distinct())
    on = slot == F.col("_used")
    return df.join(used, on, "left_semi"), df.join(used, on, "left_anti")


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not among those of ``gone``, with all their
    columns. Rows with a null id stay, and most rows that stay are not shuffled."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"))
    suspect, clear = sift(rows, F.col("doc_id").cast("long"), gone, F.col("doc_id").cast("long"))
    return clear.select("row.*").unionByName(suspect.join(gone, "doc_id", "left_anti").select("row.*"))
