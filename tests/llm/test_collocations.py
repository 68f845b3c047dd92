"""Phrases and their counts equal those of a plain count in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import collocations as co

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + longest, len(words)) + 1):
                    counts[lang or "und"][tuple(words[i:j])] += 1
    out = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]}
        scored = []
        for p in frequent:
            if p not in inside:
                a, n = f[p], totals[lang]
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("seed", range(3))
def test_random_texts(spark, seed, monkeypatch):
    monkeypatch.setattr(co, "SORTED_GRAMS", 500)
    rng = random.Random(seed)
    words = ["a", "A", "b", "é", "漢", "x y", "long-word", *(f"w{i}" for i in range(30))]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "! "]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words[:rng.choice([4, 37])]) + rng.choice(gaps) for _ in range(rng.choice([0, 1, 40, 400]))))
            for _ in range(80)]
    rows += [("en", None), ("fr", "one two three four five six " * 12), ("fr", "a" * 200_000), ("it", "...")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert found(co.collocations(docs, least=5, top=40)) == plain(rows, 5, 5, 40)


def test_products_beyond_64_bits(spark):
    big = 3 * 10 ** 12
    row = spark.range(1).select(*(co.F.expr(f"{x}L").alias(c) for c, x in zip("anlr", (big - 1, 9 * big, big, big + 1))))
    assert row.selectExpr(co._score("a", "n", "l", "r")).first()[0] == 1000 * (big - 1) * 9 * big // (big * (big + 1))


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_all_documents(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{data}/documents.parquet").select("lang", "text").collect()]
    assert found(co.run_collocations(spark, data)) == plain(rows, 100, 5, 2000)
