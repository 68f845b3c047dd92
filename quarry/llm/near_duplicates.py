"""Exact n-gram Jaccard join: documents linked when their shingle sets overlap enough.

The join is the product of the document by n-gram incidence matrix with its transpose,
worked out in blocks. Columns are cut into more groups than a linked pair can have
differences, a bound that follows from the set sizes, so such a pair agrees on a whole group
of columns. Documents that agree on one form a block; all other pairs are discarded unseen.

A block of bounded size goes to one task, which multiplies its incidence rows with each
other, adds up the overlaps, discards pairs that share too little for their sizes, and
passes on one link for each document that is left.

A larger block is first cut into smaller ones, since a page copied a million times with
small edits would have a trillion pairs. Its rows are multiplied with one *core* row, the
n-grams that most of a few of its members have, which leaves each member ``i`` a short list
of differences ``d(i)``. For two members whose differences have nothing in common,
``|i ^ j| = |d(i)| + |d(j)|``, so the sizes alone tell whether they are linked, and if
they are, both are linked to the member with the least difference for its size. One link
to that member replaces all of theirs. Members that share a difference meet in a smaller
block, in a column of that difference, and are decided there from their differences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from quarry.llm.sift import sift, without
from quarry.llm.words import mix, shingles, words_of
from quarry.operators.components import connected_components
from quarry.operators.materialize import WorkTables, materialize
from quarry.sources.readers import read_table

#: How many times a size may grow by the similarity within one class of sizes.
CLASS_STEPS = 3

#: Members of a block whose common n-grams make its core.
CORE_MEMBERS = 9

#: The most members, and n-grams of all members together, of a block that one task multiplies.
BLOCK_MEMBERS = 512
BLOCK_GRAMS = 1 << 21

#: Columns of the incidence matrix that are multiplied at a time.
COLUMNS = 1 << 12

#: Meeting keys that are compared in one pass, until there are as many passes as allowed.
PASS_KEYS = 1 << 24
MOST_PASSES = 8


def _sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending."""
    for words in words_of(column):
        made, first = shingles(words, n)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(made[a:b])


def _most_apart(size: int, percent: int) -> int:
    """The most differences that a set can have with one it is linked with."""
    return size * (100 - percent) // percent


def meeting_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set of ascending hashes; two different sets that are linked have one in common.

    Sizes are divided into classes. For a class with sizes below ``top`` the hash range is
    cut into more parts than two linked sets can have differences, and a key is a hash of
    what a set has in one part. A set has keys for its own class, and for the next if it can
    be linked with a set there. The parts in which it has least are left out, as many as
    leave one in which it agrees with any set linked to it; the fullest part on which two
    sets agree is then left out by neither.
    """
    size, apart = len(grams), _most_apart(len(grams), percent)
    if not apart:
        return np.zeros(0, np.int64)
    step = CLASS_STEPS * np.log(100 / percent)
    keys = []
    for c in {int(np.log(size) / step), int(np.log(size * 100 // percent) / step)}:
        top = np.exp((c + 1) * step)
        parts = int(2.1 * top * (100 - percent) / (100 + percent)) + 2
        place = (((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
        held = np.bincount(place, minlength=parts)
        content = np.zeros(parts, np.uint64)
        content[held > 0] = np.add.reduceat(mix(grams), (np.cumsum(held) - held)[held > 0])
        fullest = np.argsort(held, kind="stable")[max(0, parts - apart - 1):]
        keys.append(mix(content[fullest] + mix(fullest.astype(np.uint64) + np.uint64(c << 40))))
    return np.concatenate(keys).view(np.int64)


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the set, and its meeting keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for grams in _sets(batch.column(1), n):
                sizes.append(len(grams))
                prints.append((grams.sum().view(np.int64), mix(grams).sum().view(np.int64)))
                keys.append(meeting_keys(grams, percent))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *(pa.array([p[k] for p in prints], pa.int64()) for k in (0, 1)),
                                              pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "size", "print_a", "print_b", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, size long, print_a long, print_b long, keys array<long>")


def _with_sets(rows: DataFrame, n: int) -> DataFrame:
    """``rows`` with ``grams``, the shingles of ``text``, and their number in its place.

    A text takes less room than its shingles, so it is what gets stored and shuffled.
    """
    kept = rows.drop("text").schema
    others = kept.names

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [g.view(np.int64) for g in _sets(batch.column("text"), n)]
            made = [pa.array(sets, pa.list_(pa.int64())), pa.array([len(g) for g in sets], pa.int32())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *made], [*others, "grams", "size"])

    return rows.mapInArrow(make, StructType([*kept, *StructType.fromDDL("grams array<long>, size int")]))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of ``sets`` share: incidence rows times their transpose."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        some = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        tile = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - first)), np.float32)
        tile[row[some], column[some] - first] = 1
        total += tile @ tile.T
    total[np.diag_indices(len(sets))] = [len(s) for s in sets]
    return total.astype(np.int64)


def first_linked(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each member of a block, the first one that a chain of links reaches.

    ``sets`` are whole sets or their differences from one core; ``sizes`` are those of the
    whole sets.
    """
    lengths = np.array([len(s) for s in sets])
    apart = lengths[:, None] + lengths - 2 * overlaps(sets)
    linked = apart * (100 + percent) <= (sizes[:, None] + sizes) * (100 - percent)
    first = np.full(len(sets), -1)
    for i in range(len(sets)):
        reached = np.array([i]) if first[i] < 0 else np.zeros(0, np.int64)
        while len(reached):
            first[reached] = i
            reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
    return first


def _block_links(members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` within blocks of bounded size, at most one for each member.

    ``members`` has ``block`` and ``doc`` with either ``text`` or ``size`` and ``grams``.
    """

    def links(docs: list[int], sizes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.array(docs, np.int64)
        first = first_linked(sets, np.array(sizes), percent) if docs else np.zeros(0, np.int64)
        joined = first != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[first[joined]])], ["a", "b"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, docs, sizes, sets = None, [], [], []
        for batch in batches:
            if "text" in batch.schema.names:
                own = list(_sets(batch.column("text"), n))
                size = [len(grams) for grams in own]
            else:
                own = [grams.values.to_numpy() for grams in batch.column("grams")]
                size = batch.column("size").to_pylist()
            for k, (at, doc) in enumerate(zip(batch.column("block").to_pylist(), batch.column("doc").to_pylist())):
                if at != block:
                    yield links(docs, sizes, sets)
                    block, docs, sizes, sets = at, [], [], []
                docs.append(doc)
                sizes.append(size[k])
                sets.append(own[k])
        yield links(docs, sizes, sets)

    return members.repartition("block").sortWithinPartitions("block").mapInArrow(multiply, "a long, b long")


def _fits(grams: str) -> Column:
    """Whether a group of members, with ``grams`` n-grams each, is small enough for one task."""
    return (F.count("*") <= BLOCK_MEMBERS) & (F.sum(grams) <= BLOCK_GRAMS)


def _cores(members: DataFrame, opened: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``block`` and ``core``: the n-grams that more than half of a few members have."""
    few = opened(members.withColumn("turn", F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64("doc"), "doc")))
           .filter(F.col("turn") <= CORE_MEMBERS))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cores = []
            for sets in batch.column(1):
                grams, votes = np.unique(sets.values.flatten().to_numpy(), return_counts=True)
                cores.append(grams[votes * 2 > len(sets)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cores, pa.list_(pa.int64()))], ["block", "core"])

    return (few.groupBy("block").agg(F.collect_list("grams").alias("sets"))
            .mapInArrow(vote, "block long, core array<long>"))


def _inner_blocks(met: DataFrame) -> DataFrame:
    """``block``, ``within``, ``doc`` and ``fits`` from members of a block ``within`` that share
    a difference ``gram``, unless they are alone or all ``tied``. Differences that the same
    members share make one block."""
    shared = (met.groupBy("within", "gram").agg(F.count("*").alias("n"), F.sum(F.shiftright(F.xxhash64("doc"), 24)).alias("who"),
                                                F.min("doc").alias("least"), F.min("tied").alias("all_tied"), _fits("differences").alias("fits"))
              .filter("n > 1 AND NOT all_tied").groupBy(F.xxhash64("n", "who", "least").alias("block"))
              .agg(F.min(F.struct("within", "gram", "fits")).alias("of")).select("block", "of.*"))
    return met.select("within", "gram", "doc").join(shared, ["within", "gram"]).select("block", "within", "doc", "fits")


def _keys_of_first(signed: DataFrame, first: DataFrame, sizes: DataFrame, same: list[str], tables: WorkTables) -> DataFrame:
    """``doc`` and ``keys`` of the documents that are the first of their set.

    Keys are wide, so the few columns that tell sets apart find the later copies, and only
    documents that may be among these are shuffled with their keys.
    """
    own = [*same, "doc_id"]
    later = tables.store(sizes.join(first.withColumnRenamed("first_id", "doc_id"), own, "left_anti"), "later-copies")
    suspect, clear = sift(signed.filter("doc_id IS NOT NULL"), F.xxhash64(*own), later, F.xxhash64(*own))
    chosen = tables.store(clear.unionByName(suspect.join(later, own, "left_anti")).select(F.col("doc_id").alias("doc"), "keys"), "keys")
    tables.drop("signatures", "later-copies")
    return chosen


def _meetings(chosen: DataFrame, tables: WorkTables) -> DataFrame:
    """``key``, ``doc`` and ``least``, the smallest such ``doc``, where documents have a meeting
    key in common.

    Keys take more room than texts and most occur once. They are compared in passes, each with
    the keys of one remainder, so that only a part of them is shuffled at a time.
    """
    keys = chosen.agg(F.sum(F.size("keys"))).first()[0] or 0
    passes = min(MOST_PASSES, keys // PASS_KEYS + 1)
    found = []
    for turn in range(passes):
        some = F.filter("keys", lambda key: F.pmod(key, F.lit(passes)) == turn)
        met = chosen.select(F.explode(some).alias("key"), "doc")
        groups = tables.store(met.groupBy("key").agg(F.count("*").alias("n"), F.min("doc").alias("least")).filter("n > 1"), f"groups-{turn}")
        found.append(tables.store(met.join(groups.select("key", "least"), "key"), f"meetings-{turn}"))
        tables.drop(f"groups-{turn}")
    tables.drop("keys")
    rows = tables.store(reduce(DataFrame.unionByName, found), "meetings")
    tables.drop(*(f"meetings-{turn}" for turn in range(passes)))
    return rows


def _families(rows: DataFrame, tables: WorkTables) -> DataFrame:
    """``block`` and ``doc`` for documents that meet under a ``key``.

    Edited copies of a page meet under many keys, each time with a few missing. Documents
    that meet the first of a group twice are therefore gathered into families, and a group
    that lies within a family is covered by that family's one block.
    """
    often = rows.filter("doc != least").groupBy(F.col("least").alias("a"), F.col("doc").alias("b")).agg(F.count("*").alias("n")).filter("n > 1")
    family = connected_components(often.select("a", "b")).select(F.col("node").alias("doc"), F.col("component").alias("family"))
    rows = rows.join(family, "doc", "left").select("key", "doc", F.coalesce("family", "doc").alias("family"))
    held = rows.groupBy("key").agg(F.min("family").alias("low"), F.max("family").alias("high"), F.count("*").alias("n"),
                                   F.sum(F.shiftright(F.xxhash64("doc"), 24)).alias("who"))
    block = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.xxhash64("n", "who", "low"))
    blocks = tables.store(rows.join(held.select("key", block.alias("block")), "key").select("block", "doc").distinct(), "blocks")
    tables.drop("meetings")
    return blocks


def _links(docs: DataFrame, met: DataFrame, sizes: DataFrame, n: int, percent: int, tables: WorkTables) -> DataFrame:
    """Links ``a``, ``b`` that connect the same documents as all linked pairs do."""
    blocks = _families(met, tables)
    # Stored by itself, so that Spark can split the rows of a large block in the join.
    fits = tables.store(blocks.join(sizes, "doc").groupBy("block").agg(_fits("size").alias("fits")), "fits")
    blocks = tables.store(blocks.join(fits, "block"), "weighed-blocks")
    tables.drop("blocks", "fits")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")

    def with_texts(some: DataFrame) -> DataFrame:
        return some.join(sift(texts, F.col("doc"), some, F.col("doc"))[0], "doc").select("block", "doc", "text")

    links, turn = tables.store(_block_links(with_texts(blocks.filter("fits")), n, percent), "links"), 0
    members = tables.store(with_texts(blocks.filter("NOT fits")), "members-0")
    tables.drop("weighed-blocks")
    while not members.isEmpty():
        # The first members come with their texts, later ones with differences.
        opened = (lambda rows: rows) if turn else (lambda rows: _with_sets(rows, n))
        apart = F.concat(F.array_except("grams", "core"), F.array_except("core", "grams"))
        # A link needs |i ^ j| * (100 + percent) <= (|i| + |j|) * (100 - percent).
        excess = F.size("apart") * (100 + percent) - F.col("size") * (100 - percent)
        cores = tables.store(_cores(members, opened), "cores")
        known = tables.store(opened(members.join(cores, "block")).withColumn("apart", F.sort_array(apart))
                             .select("block", "doc", "size", excess.alias("excess"), "apart"), "differences")
        tables.drop("cores", f"members-{turn}")
        nearest = known.groupBy("block").agg(F.min(F.struct("excess", "doc")).alias("best"), F.max("excess").alias("most"), F.count("*").alias("n"))
        tied = F.col("excess") + F.col("best.excess") <= 0
        found = known.drop("apart").join(nearest, "block").filter(tied & (F.col("doc") != F.col("best.doc")))
        links = links.unionByName(tables.store(found.select(F.col("doc").alias("a"), F.col("best.doc").alias("b")).distinct(), f"core-links-{turn}"))
        # Tied members are connected by now, and two members have no difference in common
        # (their core is what both have), so only other blocks can hold more links.
        unsure = nearest.filter("n > 2 AND most + best.excess > 0").select("block", "best")
        reach = F.floor(F.col("size") * (100 - percent) / percent).cast("int") + 1
        inner = tables.store(_inner_blocks(known.join(unsure, "block").select(
            F.col("block").alias("within"), "doc", tied.alias("tied"), F.size("apart").alias("differences"),
            F.explode(F.slice("apart", F.lit(1), reach)).alias("gram"))), "inner-blocks")
        # i ^ j is also what their differences don't share, so these stand for the whole sets.
        rows = known.select(F.col("block").alias("within"), "doc", "size", F.col("apart").alias("grams"))
        smaller, larger = (inner.filter(which).join(rows, ["within", "doc"]).select("block", "doc", "size", "grams") for which in ("fits", "NOT fits"))
        turn += 1
        links = links.unionByName(tables.store(_block_links(smaller, n, percent), f"links-{turn}"))
        members = tables.store(larger, f"members-{turn}")
        tables.drop("inner-blocks", "differences")
    return links


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    A document's set holds its distinct runs of ``words`` words (ASCII white space apart,
    A-Z in lower case); a shorter text has one, all its words. Two documents are linked
    when ``100 * |intersection| >= percent * |union|``, and ``component_id`` is the
    smallest id that a chain of links reaches. N-grams are compared by 64-bit hashes.

    Documents without words are linked with nothing. Rows that share an id count as one
    document; a null id takes no part and has a null component. An empty table gives an
    empty result; other columns play no part.
    """
    tables = WorkTables(docs.sparkSession, "near-duplicates")
    signed = tables.store(_signatures(docs, words, percent), "signatures")
    same = ["size", "print_a", "print_b"]
    first = tables.store(signed.filter("size > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "first-of-set")
    sizes = tables.store(signed.drop("keys"), "sizes")
    met, signed = _meetings(_keys_of_first(signed, first, sizes, same, tables), tables), sizes
    placed = signed.join(first, same, "left").withColumn("first_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")))
    links = _links(docs, met, signed.select(F.col("doc_id").alias("doc"), "size"), words, percent, tables)
    own = signed.join(first, same).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")).filter("a != b")
    repeated = signed.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1")
    again = own.join(repeated.select(F.col("doc_id").alias("a")), "a", "left_semi")
    components = connected_components(links.unionByName(again)).withColumnRenamed("node", "first_id")
    return (placed.join(components, "first_id", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest id of its group, with all their
    columns. Rows with a null id stay. Rows that surely stay are passed on without a shuffle."""
    gone = materialize(near_duplicate_groups(docs, words, percent).filter("doc_id != component_id").select("doc_id").distinct(),
                       "near-duplicates")
    return without(docs, gone)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)
