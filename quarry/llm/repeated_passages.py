"""Passages that occur in several documents, found with a sparse suffix array.

Suffixes are kept only at minimisers: words whose following n-gram hashes lowest among
their neighbours, so that equal passages keep equal suffixes. Suffixes that agree on their
first words are neighbours in suffix order; hashing those words brings them together as
sorting would, but lets Spark combine a passage's million copies inside each task. Matches
are then extended to the left and right, word by word, to all that the documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.sift import sift
from quarry.llm.words import Words, mix, words_of
from quarry.operators.materialize import materialize
from quarry.sources.readers import read_table

#: Words of the n-gram by which minimisers are chosen.
SEED_WORDS = 8


def _runs(words: Words, n: int) -> np.ndarray:
    """A hash of the n words from each word on; not to be used past a text's last n words."""
    padded = np.concatenate([words.hash, np.zeros(n, np.uint64)])
    running = np.zeros(len(padded) + 1, np.uint64)
    base = np.uint64(0xD6E8FEB86659FD93)
    power = np.cumprod(np.full(len(padded) + 1, base, np.uint64), dtype=np.uint64)
    inverse = np.cumprod(np.full(len(padded) + 1, np.uint64(pow(int(base), -1, 1 << 64)), np.uint64), dtype=np.uint64)
    np.cumsum(padded * power[:-1], out=running[1:])
    return mix((running[n:n + len(words.hash)] - running[:len(words.hash)]) * inverse[:len(words.hash)])


def _minimisers(seeds: np.ndarray, window: int) -> np.ndarray:
    """Places that have the lowest hash of some ``window`` places in a row."""
    if len(seeds) < window:
        return np.zeros(0, np.int64)
    rows = np.lib.stride_tricks.sliding_window_view(seeds, window)
    return np.unique(rows.argmin(axis=1) + np.arange(len(rows)))


def _suffixes(docs: DataFrame, least: int) -> DataFrame:
    """``start`` (a hash of the suffix's first words), ``doc_id`` and ``place`` of each
    minimiser. Any ``least`` words have one early enough to leave that many words after it."""
    head = least * 2 // 5
    window = least - head + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in words_of(batch.column(1)):
                seeds, heads = _runs(words, SEED_WORDS), _runs(words, head)
                places, owners = [], []
                for t, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    if b - a >= least:
                        places.append(_minimisers(seeds[a:b - head + 1], window) + a)
                        owners.append(np.full(len(places[-1]), t))
                if places:
                    at, of = np.concatenate(places), np.concatenate(owners)
                    yield pa.RecordBatch.from_arrays([pa.array(heads[at].view(np.int64)), pa.array(ids[words.first_row + of].astype(np.int64)),
                                                      pa.array((at - words.first[of]).astype(np.int32))], ["start", "doc_id", "place"])

    return docs.mapInArrow(run, "start long, doc_id long, place int")


def repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """``doc_id``, ``first_word``, ``n_words``: the longest stretches of each document in
    which any ``least`` words in a row also occur in another document.

    Words are separated by ASCII white space and compared with A-Z in lower case, by 64-bit
    hashes; their numbers count from 0. A passage repeated only inside one document is not
    reported. Rows with a null id take no part, rows that share an id count as one document.
    Null and short texts and empty tables have no passages; other columns play no part.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    suffixes = materialize(_suffixes(docs, least), "suffixes")
    places = materialize(suffixes.join(_in_several(suffixes, "start"), "start").groupBy("doc_id")
                         .agg(F.sort_array(F.collect_set("place")).alias("places")), "neighbours")
    reach = least - least * 2 // 5

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(2)
            for words in words_of(batch.column(1)):
                runs = _runs(words, least)
                for t, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    row = words.first_row + t
                    near = np.zeros(max(b - a - least + 1, 0) + reach + 1, np.int32)
                    at = lists[row].values.to_numpy()
                    at = at[at < len(near) - 1 + reach]
                    np.add.at(near, np.maximum(at - reach, 0), 1)
                    np.add.at(near, np.minimum(at + 1, len(near) - 1), -1)
                    first = np.flatnonzero(np.cumsum(near)[:max(b - a - least + 1, 0)] > 0)
                    yield pa.RecordBatch.from_arrays([pa.array(runs[a + first].view(np.int64)), pa.array(np.full(len(first), ids[row])),
                                                      pa.array(first.astype(np.int32))], ["run", "doc_id", "first_word"])

    some, _ = sift(docs, F.col("doc_id"), places, F.col("doc_id"))
    runs = materialize(some.join(places, "doc_id").mapInArrow(extend, "run long, doc_id long, first_word int"), "passage-words")
    shared = runs.join(_in_several(runs, "run"), "run").select("doc_id", "first_word").distinct()
    in_order = Window.partitionBy("doc_id").orderBy("first_word")
    apart = F.col("first_word") > F.lag("first_word").over(in_order) + least
    return (shared.withColumn("passage", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(in_order))
            .groupBy("doc_id", "passage").agg(F.min("first_word").alias("first_word"), F.max("first_word").alias("last"))
            .select("doc_id", "first_word", (F.col("last") - F.col("first_word") + least).alias("n_words")))


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """Keys that rows of at least two documents have."""
    return rows.groupBy(key).agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a != b").select(key)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that occur in several of the ``documents``."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
