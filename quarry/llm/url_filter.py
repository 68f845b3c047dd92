"""Blocking and allowing URLs by host and path rules, with a cascade of Bloom filters.

Level 1 holds the listed rules. Every key that the corpus could ask about and that level 1
wrongly reports goes into level 2, the listed rules that level 2 reports go into level 3,
and so on until a level reports nothing wrongly. The first level that does not report a
key then tells exactly whether it is listed, for every key of the corpus, without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix
from quarry.operators.materialize import materialize
from quarry.sources.readers import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules of the registered job: (host, path, verdict).
DEFAULT_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, after the first ``://``, and the path up to a query or
    fragment. Both are empty for a null or a text without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


@dataclass
class BloomLevel:
    """A Bloom filter over pairs of 64-bit key hashes."""

    number: int
    bits: np.ndarray
    probes: int

    def positions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        step = mix(b + np.uint64(self.number)) | np.uint64(1)
        k = np.arange(self.probes, dtype=np.uint64)[:, None]
        return (mix(a ^ (np.uint64(self.number) * step)) + k * step) % np.uint64(len(self.bits) * 8)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        at = self.positions(a, b).ravel()
        np.bitwise_or.at(self.bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    def reports(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = self.positions(a, b)
        return ((self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def new_level(number: int, keys: int, wrong: float) -> BloomLevel:
    """A filter for ``keys`` keys that wrongly reports a share ``wrong`` of others."""
    bits = max(64.0, 1.45 * keys * np.log2(1 / wrong))
    return BloomLevel(number, np.zeros(int(bits // 8) + 1, np.uint8), max(1, round(np.log2(1 / wrong))))


def listed(levels: list[BloomLevel], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each key is listed: so when the first level that is silent has an even
    number, or when none is silent and the last level holds listed keys."""
    depth, live = np.full(len(a), len(levels) + 1), np.arange(len(a))
    for level in levels:
        on = level.reports(a[live], b[live]) if len(live) else np.zeros(0, bool)
        depth[live[~on]] = level.number
        live = live[on]
    return depth % 2 == 0


def _hashed(key: str | Column) -> list[Column]:
    key = F.col(key) if isinstance(key, str) else key
    return [F.xxhash64(key).alias("a"), F.xxhash64(key, F.lit(1)).alias("b")]


def _arrays(keys: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = keys.select(*_hashed("key")).toArrow()
    return tuple(table.column(c).to_numpy().view(np.uint64) for c in ("a", "b"))


def build_cascade(keys: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Filters that tell the listed ``keys`` from all others of ``universe`` (both: ``key``).

    Level 1 is sized so that it wrongly reports about as many keys as are listed, however
    large the universe is. So every level, and what passes through the driver to build
    it, is bounded by the length of the list, which the caller provides.
    """
    keys = keys.distinct()
    a, b = _arrays(keys)
    if not len(a):
        return []
    others = universe.count()
    first = new_level(1, len(a), min(0.5, len(a) / max(others, 1)))
    first.add(a, b)
    levels = [first]

    @F.pandas_udf("boolean")
    def reported(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(first.reports(x.to_numpy().view(np.uint64), y.to_numpy().view(np.uint64)))

    passed = universe.filter(reported(*_hashed("key"))).select("key", F.lit(0).alias("own"))
    wrong = _arrays(passed.unionByName(keys.select("key", F.lit(1).alias("own")))
                    .groupBy("key").agg(F.max("own").alias("own")).filter("own = 0"))
    inside, outside = wrong, (a, b)  # a level holds those inside and must be silent on those outside
    while len(inside[0]):
        level = new_level(len(levels) + 1, len(inside[0]), 0.5)
        level.add(*inside)
        levels.append(level)
        still = level.reports(*outside)
        inside, outside = (outside[0][still], outside[1][still]), inside
    return levels


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``rules`` has ``host`` (lower case), ``path`` (a prefix) and ``verdict`` (``allow`` or
    ``block``). A rule fits its host and all subdomains of it if the page's path starts
    with the rule's. Of fitting rules the longest (host and path together, then host)
    decides; without one the verdict is ``default`` and the rule null. A rule listed with
    both verdicts allows. Rules with a null are ignored. A null or malformed url has an
    empty host and path. Rows are kept one for one; other columns play no part.
    """
    rules = materialize(rules.dropna(subset=["host", "path", "verdict"]), "url-rules")
    key = F.concat("host", "path")
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths] or [F.lit(None).cast("string")]),
                      F.isnotnull)
    asked = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.struct(
        (-F.length(h) - F.length(p)).alias("size"), (-F.length(h)).alias("host_size"), F.concat(h, p).alias("key")))))
    urls = urls.withColumn("keys", F.transform(F.array_sort(asked), lambda k: k["key"]))
    universe = urls.select(F.explode("keys").alias("key"))
    every = build_cascade(rules.select(key.alias("key")), universe)
    allowing = build_cascade(rules.filter("verdict = 'allow'").select(key.alias("key")), rules.select(key.alias("key")))

    @F.pandas_udf("rule int, allows boolean")
    def decide(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        sizes = a.str.len().to_numpy()
        x, y = (np.concatenate([*s, np.zeros(0, np.int64)]).astype(np.int64).view(np.uint64) for s in (a, b))
        hit = np.flatnonzero(listed(every, x, y))
        first = np.cumsum(sizes) - sizes
        row, one = np.unique(np.searchsorted(first + sizes, hit, "right"), return_index=True)
        rule, allows = np.full(len(sizes), -1), np.zeros(len(sizes), bool)
        rule[row] = hit[one] - first[row]
        allows[row] = listed(allowing, x[hit[one]], y[hit[one]])
        return pd.DataFrame({"rule": rule, "allows": allows})

    judged = urls.withColumn("found", decide(F.transform("keys", lambda k: _hashed(k)[0]), F.transform("keys", lambda k: _hashed(k)[1])))
    return judged.select("page_id", "host", "path", F.when(F.col("found.rule") >= 0, F.get("keys", F.col("found.rule"))).alias("rule"),
                         F.when(F.col("found.rule") < 0, F.lit(default)).when(F.col("found.allows"), "allow").otherwise("block").alias("verdict"))


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every url of ``pages`` by the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
