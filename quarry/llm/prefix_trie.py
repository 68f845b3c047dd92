"""The trie of conversation beginnings, from collapsed whole conversations.

Equal conversations are grouped into one weighted sequence with a list of those that end
there. Sequences that only begin another one are set aside by an anti-join, which leaves the
trie's leaves, and the weights of all sequences add up at each of their beginnings.

A beginning is known by two 64-bit hashes, so texts are hashed once and never shuffled with
the trie. Sums over a subtree need no walk through it: a conversation below a node adds all
its turns from there on, and every node is counted once by the conversation it is named after.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.materialize import materialize
from quarry.sources.readers import read_table

#: Conversation numbers that are written as one piece of a list.
LIST_PIECE = 4096

#: A beginning: two hashes and its number of turns.
NODE = ["a", "b", "depth"]


def turns_in_order(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0), two hashes ``a`` and ``b`` of role and text, and the
    text's length ``size`` in code points.

    Turns are ordered by ``turn``, null first; those that tie by role, then text.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    ordered = turns.select("conv_id", "turn", role, text).withColumn(
        "place", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")) - 1)
    return ordered.select("conv_id", "place", F.xxhash64("role", "text").alias("a"),
                          F.xxhash64(F.lit("second"), "text", "role").alias("b"), F.length("text").cast("long").alias("size"))


def share_openings(turns: DataFrame, family: int = 100, variants: int = 6) -> DataFrame:
    """Rebuild each conversation as a continuation of the first of its ``family``.

    Conversation c takes the first h turns of conversation c - c % ``family`` in place of its
    own first h, where h is the CRC-32 of its decimal number modulo ``variants``. ``turns``
    and the result have the columns of :func:`turns_in_order`; conversations that are left
    without turns have one row with a null ``place``.
    """
    conversations = turns.select("conv_id").distinct().select(
        "conv_id", (F.col("conv_id") - F.pmod("conv_id", F.lit(family))).alias("root"),
        F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(variants)).cast("int").alias("h"))
    h = F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(variants))
    own = turns.filter(F.col("place") >= h)
    opening = turns.filter((F.pmod("conv_id", F.lit(family)) == 0) & (F.col("place") < variants - 1))
    borrowed = (conversations.join(opening.withColumnRenamed("conv_id", "root"), "root").filter("place < h")
                .select("conv_id", "place", "a", "b", "size"))
    none = conversations.select("conv_id", *(F.lit(None).cast(kind).alias(c) for c, kind in turns.dtypes if c != "conv_id"))
    rows = own.unionByName(borrowed).unionByName(none)
    in_order = Window.partitionBy("conv_id").orderBy(F.col("place").asc_nulls_last())
    last = F.lead("conv_id").over(in_order).isNull()
    # The null row only stands for conversations that nothing else is left of.
    return (rows.withColumn("n", F.row_number().over(in_order)).withColumn("last", last)
            .filter("place IS NOT NULL OR n = 1")
            .select("conv_id", F.when(F.col("place").isNotNull(), F.col("n") - 1).alias("place"), "a", "b", "size"))


def _beginnings(turns: DataFrame) -> DataFrame:
    """Each conversation's nodes, the root included, with the length ``size`` of the last
    text, that of all texts up to it (``read``), and the node before."""
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mixed = lambda c: F.bit_xor(F.xxhash64("place", c)).over(so_far).alias(c)
    nodes = turns.filter("place IS NOT NULL").select(
        "conv_id", (F.col("place") + 1).alias("depth"), mixed("a"), mixed("b"), "size", F.sum("size").over(so_far).alias("read"))
    zero = F.lit(0).cast("long")
    roots = turns.select("conv_id").distinct().select("conv_id", F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("size"), zero.alias("read"))
    return nodes.unionByName(roots)


def _digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each sequence: the digest of its conversations' decimal numbers,
    ascending and joined by commas.

    Numbers are sorted and joined into pieces over many tasks, so that the one task which
    must read a long list in order only has its pieces to digest.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, numbers = None, []
        pack = lambda: pa.RecordBatch.from_pylist([dict(zip(NODE, key), first=numbers[0], part=",".join(map(str, numbers)))], pieces)
        for batch in batches:
            done = []
            for *node, number in zip(*(c.to_pylist() for c in batch.columns)):
                if node != key or len(numbers) == LIST_PIECE:
                    done += [pack()] if numbers else []
                    key, numbers = node, []
                numbers.append(number)
            yield from done
        if numbers:
            yield pack()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for *node, part in zip(*(batch.column(c).to_pylist() for c in (*NODE, "part"))):
                if node != key:
                    done += [(*key, state.hexdigest())] if key else []
                    key, state = node, hashlib.sha256(part.encode())
                else:
                    state.update(b"," + part.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, state.hexdigest())], [*NODE, "ends_sha256"])

    pieces = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("depth", pa.int64()), ("first", pa.int64()), ("part", pa.string())])
    columns = [F.col(c).cast("long") for c in (*NODE, "conv_id")]
    listed = (ends.select(*columns).repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
              .mapInArrow(join, "a long, b long, depth long, first long, part string"))
    return (listed.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(digest, "a long, b long, depth long, ends_sha256 string"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of conversation beginnings, the root without turns included.

    ``turns`` has the columns of :func:`turns_in_order`. A node stands for the same first
    ``depth`` turns (role and text) of ``n_convs`` conversations and is named after the smallest
    of them, ``conv_id``; ``parent_conv_id`` names the node before it. ``n_children`` and
    ``n_leaves`` count the nodes right after it and the ends of its subtree, itself included.
    ``saved_tokens`` is what its subtree saves if every text is read once: the code points of
    each node's last text, once for every conversation but the first. ``ends_sha256`` is the
    digest of the numbers of those conversations that end at the node.

    An empty table gives an empty result.
    """
    nodes = materialize(_beginnings(turns), "beginnings")
    longest = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    ends = materialize(nodes.withColumn("turn", F.row_number().over(longest)).filter("turn = 1").drop("turn", "size"), "conversation-ends")

    # Equal conversations become one sequence, carried on by the smallest of them.
    sequences = materialize(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("read").alias("total")), "sequences")
    steps = nodes.join(sequences.select("conv_id", "weight", "total"), "conv_id")
    before = [F.lag(c).over(Window.partitionBy("conv_id").orderBy("depth")).alias(f"{c}_before") for c in ("a", "b")]
    steps = materialize(steps.select("*", *before), "sequence-steps")
    inner = steps.filter("depth > 0").select(F.col("a_before").alias("a"), F.col("b_before").alias("b"), (F.col("depth") - 1).alias("depth")).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    weighted = (steps.join(leaves, "conv_id", "left").groupBy(*NODE)
                .agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
                     F.sum(F.col("weight") * F.col("total")).alias("texts"), F.max("read").alias("read"), F.max("size").alias("size"),
                     F.max("a_before").alias("a_before"), F.max("b_before").alias("b_before")))
    trie = materialize(weighted, "trie")
    above = trie.select(F.col("a").alias("a_before"), F.col("b").alias("b_before"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    named = materialize(trie.join(above, ["a_before", "b_before", "depth"], "left"), "trie-with-parents")
    children = (named.filter("depth > 0").groupBy(F.col("a_before").alias("a"), F.col("b_before").alias("b"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))

    # The code points of the nodes named after a conversation: all of its own from the first such node on.
    heads = named.filter("parent_conv_id IS NULL OR parent_conv_id != conv_id").select("conv_id", (F.col("read") - F.col("size")).alias("skipped"))
    owned = sequences.join(heads, "conv_id").select("conv_id", "total", (F.col("total") - F.col("skipped")).alias("owned"))
    below = steps.select("conv_id", *NODE).join(owned, "conv_id").groupBy(*NODE).agg(F.sum("owned").alias("owned_below"))
    own = owned.select("conv_id", "total", "owned")

    start = F.col("read") - F.col("size")
    once = F.col("owned_below") - F.col("owned") + F.col("total") - start
    digests = _digests(ends.select(*NODE, "conv_id"))
    return (named.join(below, NODE).join(own, "conv_id").join(children, NODE, "left").join(digests, NODE, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("texts") - F.col("n_convs") * start - once).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))


def run_prefix_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of ``conversations`` that continue the first one of their hundred."""
    turns = materialize(turns_in_order(read_table(spark, data_dir, "conversations")), "turns")
    return prefix_trie(share_openings(turns))
