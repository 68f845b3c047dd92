"""Exact duplicates: documents grouped by a 128-bit hash of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sift import sift
from quarry.operators.materialize import materialize
from quarry.sources.readers import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalized(text: Column) -> Column:
    """The text as it is compared: A-Z in lower case, null as empty, all else untouched."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def content_hash(text: Column) -> Column:
    """128 bits, as 16 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def duplicate_groups(docs: DataFrame, keep: str = "smallest", hash_of=content_hash) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``keep_id`` (the id that stays of its group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalized text.

    Documents are grouped by ``hash_of`` their text. Only hashes that occur more than
    once are looked at again: the bytes of each group's texts are compared, and where any
    differ, which means that the hash collided, the group is split by the texts' SHA-256.
    Texts never pass through an aggregate or a shuffle unless their hash is shared.

    ``keep`` is ``smallest`` or ``largest``. Null texts count as empty ones. Null ids rank
    below all others; a group that has only null ids keeps its null rows. Rows repeated
    with the kept id are all marked as kept; :func:`drop_duplicates` leaves one of them.
    An empty table gives an empty result; other columns play no part.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    text = normalized(F.col("text"))
    hashed = materialize(docs.select("doc_id", hash_of(text).alias("hash"), F.sha2(text.cast("binary"), 256).alias("text_sha256")),
                         "content-hashes")
    shared = hashed.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    collided = _collided(docs, shared, hash_of)
    marked = hashed.join(collided, "hash", "left")
    own_class = F.when(F.col("collided"), F.col("text_sha256")).otherwise(F.lit(""))
    classed = marked.select("doc_id", "hash", "text_sha256", own_class.alias("part"))
    pick = F.min("doc_id") if keep == "smallest" else F.max("doc_id")
    groups = classed.groupBy("hash", "part").agg(pick.alias("keep_id"), F.count("*").alias("group_size"))
    return (classed.join(groups, ["hash", "part"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def _collided(docs: DataFrame, shared: DataFrame, hash_of) -> DataFrame:
    """Hashes of ``shared`` under which texts with different bytes were found.

    The least and the greatest text of a hash differ exactly when any two do. Both are
    found inside each task first, so a text's million copies cost one of them per task.
    """
    texts = docs.select(normalized(F.col("text")).alias("text")).withColumn("hash", hash_of(F.col("text")))
    texts, _ = sift(texts, F.col("hash"), shared, F.col("hash"))
    return (texts.groupBy("hash").agg(F.min("text").alias("least"), F.max("text").alias("greatest")).filter("least != greatest")
            .select("hash", F.lit(True).alias("collided")))


def drop_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, one for each different text, with all their columns.

    Rows of a text that occurs once are passed on without a shuffle. Of rows repeated
    with the kept id, one stays.
    """
    groups = duplicate_groups(docs, keep).filter("group_size > 1")
    repeated = materialize(groups.groupBy("text_sha256").agg(F.first("keep_id").alias("keep_id")), "repeated-texts")
    rows = docs.select(F.struct("*").alias("row"), F.sha2(normalized(F.col("text")).cast("binary"), 256).alias("text_sha256"))
    suspect, clear = sift(rows, F.col("text_sha256"), repeated, F.col("text_sha256"))
    staying = (suspect.join(repeated.withColumn("found", F.lit(True)), "text_sha256", "left")
               .filter(F.col("found").isNull() | F.col("row.doc_id").eqNullSafe(F.col("keep_id")))
               .dropDuplicates(["text_sha256"]))
    return clear.select("row.*").unionByName(staying.select("row.*"))


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups of ``documents``; the row with the largest id of each group stays."""
    return duplicate_groups(read_table(spark, data_dir, "documents"), keep="largest")
