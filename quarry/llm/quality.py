"""Quality selection by importance resampling of hashed n-gram models.

Two generative models, of hashed words and word pairs, are estimated: one for target text
(documents labelled as good) and one for the raw corpus. A document's log importance is
the sum of its n-grams' log ratios. Gumbel noise on top of it and taking the k largest
draws k documents without replacement, in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sift import without
from quarry.llm.words import WHITE_SPACE, count_slots, mix, slot_of, words_of
from quarry.operators.materialize import materialize
from quarry.sources.readers import read_table

SLOTS = 1 << 14

#: Labelled documents, at most, from which the target model and the cut are estimated.
SAMPLE_ROWS = 20_000

#: Kinds of bytes: white space, letters and digits (all non-ASCII bytes too), punctuation.
KINDS = np.array([0 if WHITE_SPACE[b] else 1 if b >= 128 or chr(b).isalnum() or b == ord("_") else 2 for b in range(256)], np.uint8)


def _grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: how many, the hashes of their words and word pairs, and the text
    that each is from. A word followed by itself is one n-gram, whatever the word."""
    for words in words_of(column, kinds=KINDS):
        text, h = np.repeat(np.arange(len(words)), np.diff(words.first)), words.hash
        inside = text[1:] == text[:-1]
        pairs = np.where(h[1:] == h[:-1], np.uint64(1), mix(h[:-1] * np.uint64(3) + h[1:]))
        yield len(words), np.concatenate([h, pairs[inside]]), np.concatenate([text, text[1:][inside]])


def _slots(docs: DataFrame) -> np.ndarray:
    return count_slots(docs, lambda column: (grams for _, grams, _ in _grams(column)), SLOTS)


def _weigh(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.bincount(text, ratio[slot_of(grams, SLOTS)], n) for n, grams, text in _grams(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*sums, np.zeros(0)]))], ["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, log_weight double")


@dataclass
class QualityModel:
    """Log ratio of target to raw probability per slot, and the log weight from which a
    document more likely counts as good."""

    ratio: np.ndarray
    cut: float


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Estimate the raw model from all of ``docs`` and the target model from those that
    ``labels`` (``doc_id``, ``quality`` 1 or 0) calls good.

    Of the labelled documents ``sample_rows`` at most are used, picked by a hash of their
    id. Without good documents every log weight is 0; without bad ones no document is cut.
    """
    picked = (labels.select(F.col("doc_id").cast("long"), "quality").dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    known = materialize(docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(picked), "doc_id"), "labelled-documents")
    raw, target = _slots(docs), _slots(known.filter("quality = 1"))
    ratio = np.log((target + 1) / (target.sum() + SLOTS)) - np.log((raw + 1) / (raw.sum() + SLOTS)) if target.any() else np.zeros(SLOTS)
    scored = _weigh(known, ratio).join(F.broadcast(picked), "doc_id").select("log_weight", "quality").toArrow()
    return QualityModel(ratio, _best_cut(scored.column(0).to_numpy(), scored.column(1).to_numpy() == 1))


def _best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The middle of the widest gap among the cuts with the fewest wrong decisions."""
    if good.all():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    wrong = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    edges = np.concatenate([[weights[0] - 2], weights, [weights[-1] + 2]])
    gap = np.where(wrong == wrong.min(), np.diff(edges), -1)
    best = int(gap.argmax())
    return float(edges[best] + edges[best + 1]) / 2


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column of finite doubles, by counting in ever narrower
    bins, so that no task sorts the whole column. Infinite if k is 0."""
    if k <= 0:
        return np.inf
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 1000
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        bins = df.filter(F.col(column).between(low, high)).groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for b in bins:
            if k <= b["n"]:
                low, high = b["low"], b["high"]
                break
            k -= b["n"]
    return low


def resample(docs: DataFrame, model: QualityModel, k: int | None = None, seed: int = 0) -> DataFrame:
    """``doc_id``, ``log_weight``, ``sort_key`` and ``selected`` for each row of ``docs``.

    The ``k`` rows with the largest ``sort_key`` (log weight plus Gumbel noise drawn from
    ``seed`` and the id) are selected, and rows tied with the last of them. By default k is
    the number of documents that the model calls good. A text that is null or has no words
    weighs 0. Null ids share their noise. An empty table gives an empty result; other
    columns play no part.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    keyed = materialize(_weigh(docs, model.ratio).withColumn("sort_key", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    k = keyed.filter(F.col("log_weight") >= model.cut).count() if k is None else min(k, keyed.count())
    return keyed.withColumn("selected", F.col("sort_key") >= kth_largest(keyed, "sort_key", k))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the resampling selects, with all their columns."""
    decided = resample(docs, fit_quality(docs, labels))
    return without(docs, materialize(decided.filter("NOT selected AND doc_id IS NOT NULL").select("doc_id").distinct(), "rejected"))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh all ``documents`` against those that ``labels`` calls good, and select."""
    docs = read_table(spark, data_dir, "documents")
    return resample(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
