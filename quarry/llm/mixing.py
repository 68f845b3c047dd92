"""Interleaving sources to target weights by Pfair scheduling.

Each source's documents are cut into blocks. With a share w of all output, block k of a
source may not start before slot floor(k / w) and must be done by slot ceil((k + 1) / w).
Filling each slot with the released block that has the earliest deadline keeps every
source within less than one block of its share, at every point of the output.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.materialize import materialize
from quarry.session import new_work_path
from quarry.sources.readers import read_table

#: Documents in a block.
BLOCK_DOCS = 64

#: Documents, about, that are numbered together.
BUCKET_DOCS = 256

#: Buckets whose counts are added up together.
SPAN_BUCKETS = 4096

#: Blocks that are scheduled before they are written out.
PIECE_BLOCKS = 1 << 20

#: Slots are not counted beyond this one, which only vanishing weights reach.
LAST_SLOT = 1 << 62


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """``source`` and ``weight``: its number of documents to the given power, which lets
    small sources have more than their natural share."""
    return docs.groupBy("source").agg(F.pow(F.count("*").cast("double"), F.lit(power)).alias("weight"))


def schedule(weights: list[float], blocks: list[int], piece: int = PIECE_BLOCKS) -> Iterator[pa.Table]:
    """``lane``, ``block``, ``release``, ``deadline`` and ``slot`` of every block of the lanes
    with a weight, by earliest deadline first.

    Shares are exact fractions, so no error adds up. A slot stays empty if no block is
    released. Each slot depends on those before it, so this runs in one process; it hands out
    ``piece`` blocks at a time and remembers only where each lane is.
    """
    exact = [Fraction(w) for w in weights]
    unit = lcm(*(w.denominator for w in exact))
    share = [int(w * unit) for w in exact]
    total = sum(share)
    names = ["lane", "block", "release", "deadline", "slot"]
    out = [array("q") for _ in names]
    waiting = [(0, lane, 0) for lane, w in enumerate(share) if w and blocks[lane]]
    ready: list[tuple[int, int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, lane, block = heapq.heappop(waiting)
            heapq.heappush(ready, (min(-(-(block + 1) * total // share[lane]), LAST_SLOT), lane, block, release))
        deadline, lane, block, release = heapq.heappop(ready)
        for column, value in zip(out, (lane, block, release, deadline, slot)):
            column.append(value)
        slot += 1
        if block + 1 < blocks[lane]:
            heapq.heappush(waiting, (min((block + 1) * total // share[lane], LAST_SLOT), lane, block + 1))
        if len(out[0]) == piece:
            yield pa.table([pa.array(memoryview(c), pa.int64()) for c in out], names)
            out = [array("q") for _ in names]
    yield pa.table([pa.array(memoryview(c) if len(c) else [], pa.int64()) for c in out], names)


def _stored_schedule(spark: SparkSession, weights: list[float], blocks: list[int]) -> DataFrame:
    """The schedule as a table, written piece by piece."""
    path = new_work_path(spark, "mixing-slots")
    for piece in schedule(weights, blocks):
        spark.createDataFrame(piece).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _with_ahead(counts: DataFrame) -> DataFrame:
    """``counts`` (``lane``, ``bucket``, ``held``) with ``ahead``, the documents in the lane's
    buckets before. Spans of buckets are added up first, so no task holds all buckets of a lane."""
    counts = materialize(counts.withColumn("span", F.floor(F.col("bucket") / SPAN_BUCKETS)), "mixing-counts")
    earlier = Window.partitionBy("lane").orderBy("span")
    spans = (counts.groupBy("lane", "span").agg(F.sum("held").alias("in_span"))
             .select("lane", "span", (F.sum("in_span").over(earlier) - F.col("in_span")).alias("before")))
    within = F.sum("held").over(Window.partitionBy("lane", "span").orderBy("bucket")) - F.col("held")
    return counts.withColumn("within", within).join(spans, ["lane", "span"]).select("lane", "bucket", "held", (F.col("before") + F.col("within")).alias("ahead"))


def _sources(docs: DataFrame, weights: DataFrame) -> pa.Table:
    """``source``, ``docs`` and ``weight`` of every source, heaviest first; 0 for no weight."""
    weight = F.when((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight").cast("double")).otherwise(0.0)
    both = (docs.select("source", F.lit(1).alias("docs"), F.lit(0.0).alias("weight"))
            .union(weights.select("source", F.lit(0), weight)))
    return both.groupBy("source").agg(F.sum("docs").alias("docs"), F.sum("weight").alias("weight")).orderBy(F.desc("weight"), "source").toArrow()


def mix_sources(docs: DataFrame, weights: DataFrame, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` with ``mix``: its ``block`` (a number within the source), the block's
    ``release`` and ``deadline``, and the ``slot`` of the output that it fills.

    ``weights`` has ``source`` and ``weight``. Sorted by slot, any first part of the output
    has each source within less than one block of its share, as long as all sources have
    blocks left; the others then go on at their own pace. No document is left out or
    repeated: those of sources without a positive, finite weight have a null slot, to come last.

    Each source's documents are numbered by a hash of their id, and every ``block_docs`` of
    them are a block; only the last one may hold fewer. They are numbered within small
    buckets of hashes, so no source is sorted or counted in one task, and the result does not
    depend on partitions, except for which of the rows with equal ids comes first. A null
    source is a source. An empty table gives an empty result. A column named ``mix`` is
    replaced.
    """
    spark = docs.sparkSession
    sources = _sources(docs, weights)
    size = sources["docs"].to_pylist()
    blocks = [-(-n // block_docs) for n in size]
    lanes = materialize(spark.createDataFrame(pa.table({"source": sources["source"], "lane": pa.array(range(len(size)), pa.int64()),
                                                        "buckets": pa.array([-(-n // BUCKET_DOCS) for n in size], pa.int64())})), "mixing-lanes")
    slots = _stored_schedule(spark, sources["weight"].to_pylist(), blocks)

    def placed(rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("row.doc_id"), F.col("buckets")).alias("bucket")
        return rows.join(lanes, F.col("row.source").eqNullSafe(F.col("source")), "left").select("row", "lane", bucket)

    # The blocks that each bucket's documents fall into, and the documents before it.
    counts = placed(docs.select(F.struct("doc_id", "source").alias("row"))).groupBy("lane", "bucket").agg(F.count("*").alias("held"))
    reach = F.sequence(F.floor(F.col("ahead") / block_docs), F.floor((F.col("ahead") + F.col("held") - 1) / block_docs))
    buckets = materialize(_with_ahead(counts).withColumn("block", F.explode(reach)).join(slots, ["lane", "block"], "left")
                          .groupBy("lane", "bucket", "ahead")
                          .agg(F.array_sort(F.collect_list(F.struct("block", "release", "deadline", "slot"))).alias("blocks")), "mixing-buckets")

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "mix"]).alias("row"))
    turn = F.row_number().over(Window.partitionBy("lane", "bucket").orderBy(F.xxhash64("row.doc_id", F.lit(1)), "row.doc_id"))
    place = F.floor((F.col("ahead") + F.col("turn") - 1) / block_docs) - F.floor(F.col("ahead") / block_docs)
    return (placed(rows).withColumn("turn", turn).join(buckets, ["lane", "bucket"], "left")
            .select("row.*", F.get("blocks", place.cast("int")).alias("mix")))


def in_mixed_order(docs: DataFrame, weights: DataFrame, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` with their own columns, in the order of their slots; within a block the
    order is that of a hash of the id."""
    mixed = mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "source"), weights, block_docs)
    return mixed.orderBy(F.col("mix.slot").asc_nulls_last(), F.xxhash64("doc_id", F.lit(1)), "doc_id").select("row.*")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each of the ``documents`` goes when sources are mixed by the square root of their size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs)).select("doc_id", "source", "mix.*")
