"""Approximate nearest neighbours by cosine, over balanced posting lists.

Centroids are fitted on a bounded sample. Every vector is stored in the list of its nearest
centroid and, near a boundary, also in the lists of others that are almost as near. The
nearest centroids are found with a neighbour graph that each task holds in memory. A query
reads the lists of its nearest centroids. How many it takes to find most neighbours depends
on the vectors and grows with the table, so it is measured on some of the queries, whose
neighbours are looked for among all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.materialize import materialize
from quarry.sources.readers import read_table

SAMPLE_ROWS = 40_000  # vectors that centroids are fitted on
LIST_ROWS = 200       # vectors in a list, about, before copies
MOST_LISTS = 8_000
COPIES = 6            # lists that hold a vector, at most
COPY_RATIO = 1.15     # how much farther than the nearest centroid the others may be
LEAST_LISTS = 12      # lists that a query reads, at least
TRIAL_QUERIES = 256   # queries that the number of lists is measured on
TRIAL_RECALL = 0.96   # share of their neighbours that must be in the lists read
PART_ROWS = 4_000     # a longer list is searched in parts


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Centroids:
    """Unit centroids, and for each of them its nearest others."""

    at: np.ndarray
    near: np.ndarray

    def search(self, queries: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``n`` nearest centroids of each query, nearest first, and 1 - cosine:
        all queries walk the graph together, from one set of entry points, until none of
        them finds a nearer centroid."""
        n = min(n, len(self.at))
        entries = np.unique(np.linspace(0, len(self.at) - 1, max(64, n)).astype(int))
        beam = np.broadcast_to(entries, (len(queries), len(entries)))
        score = queries @ self.at[entries].T
        best = np.full(len(queries), -2.0)
        while True:
            top = np.argsort(-score, axis=1, kind="stable")[:, :n]
            beam, score = np.take_along_axis(beam, top, 1), np.take_along_axis(score, top, 1)
            total = score.sum(axis=1)
            if not (total > best + 1e-12).any():
                return beam, 1 - score
            best = total
            wider = np.sort(np.concatenate([beam, self.near[beam[:, :16]].reshape(len(queries), -1)], axis=1), axis=1)
            score = np.einsum("qd,qcd->qc", queries, self.at[wider])
            score[:, 1:][wider[:, 1:] == wider[:, :-1]] = -3
            beam = wider

    def order(self, queries: np.ndarray) -> np.ndarray:
        """All centroids for each query, nearest first."""
        return np.argsort(-(queries @ self.at.T), axis=1, kind="stable")


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> Centroids:
    """Spherical k-means; after each round the emptiest lists are moved into the fullest,
    which keeps lists balanced."""
    rng = np.random.default_rng(0)
    at = sample[rng.permutation(len(sample))[:lists]]
    for left in reversed(range(rounds)):
        of = np.concatenate([(sample[i:i + 4096] @ at.T).argmax(axis=1) for i in range(0, len(sample), 4096)])
        held = np.bincount(of, minlength=len(at))
        sums = np.zeros_like(at)
        np.add.at(sums, of, sample)
        at = np.where(held[:, None] > 0, sums, at)
        if left:
            full = np.flatnonzero(held > 2 * len(sample) / len(at))
            empty = np.argsort(held)[:len(full)]
            for a, b in zip(full, empty):
                if held[b] < held[a] / 2:
                    at[b] = sample[rng.choice(np.flatnonzero(of == a))]
        at = unit(at + 1e-300)
    near = np.concatenate([np.argsort(-(at[i:i + 1024] @ at.T), axis=1)[:, 1:17] for i in range(0, len(at), 1024)])
    return Centroids(at, near if near.shape[1] else np.zeros((len(at), 1), int))


def _stack(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _true_neighbours(points: DataFrame, ids: np.ndarray, trial: np.ndarray, k: int) -> DataFrame:
    """``query`` (its place in ``trial``) and ``point``: the ``k`` nearest others of each
    trial query among all ``points``, which are compared in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, point = np.zeros((len(trial), 0)), np.zeros((len(trial), 0), np.int64)
        for whole in batches:
            for i in range(0, len(whole), 4096):
                block = whole.slice(i, 4096)
                theirs = block.column(0).to_numpy()
                score = np.concatenate([score, np.where(ids[:, None] == theirs, -2, trial @ unit(_stack(block.column(1))).T)], axis=1)
                point = np.concatenate([point, np.broadcast_to(theirs, (len(trial), len(theirs)))], axis=1)
                top = np.argsort(-score, axis=1)[:, :k]
                score, point = np.take_along_axis(score, top, 1), np.take_along_axis(point, top, 1)
        query, place = np.nonzero(score > -2)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(point[query, place]), pa.array(score[query, place])], ["query", "point", "score"])

    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "point"))
    found = points.select("point", "embedding").mapInArrow(run, "query long, point long, score double")
    return found.withColumn("turn", best).filter(F.col("turn") <= k).select("query", "point")


def lists_to_read(centroids: Centroids, points: DataFrame, postings: DataFrame, asked: DataFrame, k: int) -> int:
    """How many lists a query must read for ``TRIAL_RECALL``, measured on some of ``asked``."""
    some = asked.orderBy(F.xxhash64("point", F.lit(1))).limit(TRIAL_QUERIES).toArrow()
    if not len(some):
        return 1
    trial = unit(_stack(some.column("embedding")))
    true = _true_neighbours(points, some.column("point").to_numpy(), trial, k)
    held = postings.select("list", "point").join(F.broadcast(true), "point").toPandas()
    turn = np.argsort(centroids.order(trial), axis=1)  # of each list, in the order in which a query reads them
    held["turn"] = turn[held["query"], held["list"]]
    first = np.sort(held.groupby(["query", "point"])["turn"].min())
    reach = int(first[int(np.ceil(TRIAL_RECALL * len(first))) - 1]) + 1 if len(first) else 1
    return min(max(reach, LEAST_LISTS), len(centroids.at))


def nearest(vectors: DataFrame, queries, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: for each row of ``vectors``
    (``vec_id``, ``embedding``) that the condition ``queries`` picks, its ``k`` nearest others
    found, by cosine in double precision, ties by smaller id.

    Equal vectors are indexed once, with the k + 1 smallest of their ids, which are all that
    can rank; so copies cost nothing however many there are. Vectors that are null, zero, or
    hold a null or non-finite component take no part, nor do rows with a null id or those
    whose length is not the most frequent one. Other columns play no part.
    """
    number = F.col("embedding")
    sound = (F.col("vec_id").isNotNull() & ~F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
             & F.exists(number, lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(sound)
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    ids = materialize(rows.filter(F.size("embedding") == (length["n"] if length else 0)).withColumns({
        "a": F.xxhash64("embedding"), "b": F.xxhash64("embedding", F.lit(1))}), "vectors")
    turn = F.row_number().over(Window.partitionBy("a", "b").orderBy("vec_id"))
    few = materialize(ids.withColumn("turn", turn).filter(F.col("turn") <= k + 1), "distinct-vectors")
    points = few.filter("turn = 1").select(F.col("vec_id").alias("point"), "a", "b", "embedding")
    own = ids.filter(queries).select("vec_id", "a", "b").join(points.select("point", "a", "b"), ["a", "b"]).select("vec_id", "point")

    total = points.count()
    sample = _stack(points.orderBy(F.xxhash64("point")).limit(SAMPLE_ROWS).select("embedding").toArrow().column(0))
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = int(min(max(1, total // LIST_ROWS), MOST_LISTS, max(1, len(sample) // 4)))
    centroids = fit_centroids(unit(sample), lists)

    def assign(choose, size: int):
        """Repeat each vector for the lists that ``choose`` gives, ``size`` vectors at a time."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for i in range(0, len(whole), size):
                    batch = whole.slice(i, size)
                    row, of = choose(unit(_stack(batch.column(1))))
                    yield pa.RecordBatch.from_arrays([pa.array(of.astype(np.int64)), *(c.take(pa.array(row)) for c in batch.columns)],
                                                     ["list", "point", "embedding"])
        return run

    def to_hold(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near, far = centroids.search(some, COPIES)
        row, place = np.nonzero((far <= COPY_RATIO * far[:, :1] + 1e-9) | (np.arange(near.shape[1]) < 1))
        return row, near[row, place]

    def to_read(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(some)), reach), centroids.order(some)[:, :reach].ravel()

    kind = f"list long, point long, embedding {dict(points.dtypes)['embedding']}"
    postings = materialize(points.select("point", "embedding").mapInArrow(assign(to_hold, 256), kind), "postings")
    parts = postings.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    asked = points.join(own.select("point").distinct(), "point", "left_semi").select("point", "embedding")
    reach = lists_to_read(centroids, points, postings, asked, k)
    asked = (asked.mapInArrow(assign(to_read, 32), kind)
             .join(F.broadcast(parts), "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("list", "part", "point", "embedding"))
    held = (postings.join(F.broadcast(parts), "list").withColumn("part", F.pmod(F.xxhash64("point"), F.col("parts")).cast("int"))
            .select("list", "part", "point", "embedding"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query": [], "point": [], "score": []})
        theirs = unit(np.stack(right["embedding"]))
        out = []
        for i in range(0, len(left), 512):
            some = left.iloc[i:i + 512]
            ours = unit(np.stack(some["embedding"]))
            top = np.argsort(-(ours @ theirs.T), axis=1)[:, :k + 1]
            row = np.repeat(np.arange(len(ours)), top.shape[1])
            score = np.einsum("nd,nd->n", ours[row], theirs[top.ravel()])
            out.append(pd.DataFrame({"query": some["point"].to_numpy()[row], "point": right["point"].to_numpy()[top.ravel()], "score": score}))
        return pd.concat(out)

    found = (asked.groupBy("list", "part").cogroup(held.groupBy("list", "part"))
             .applyInPandas(compare, "query long, point long, score double").groupBy("query", "point").agg(F.max("score").alias("score")))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "point"))
    found = materialize(found.withColumn("turn", best).filter(F.col("turn") <= k + 1).drop("turn"), "nearest-points")
    named = found.join(few.filter("turn = 1").select(F.col("vec_id").alias("point"), "a", "b"), "point").join(
        few.select("a", "b", "vec_id"), ["a", "b"]).select(F.col("query").alias("point"), "vec_id", "score")
    ranked = own.withColumnRenamed("vec_id", "query_id").join(named, "point").filter("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return ranked.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector of ``embeddings``."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
