"""Repeated passages against brute force over all runs of words."""

import random

from quarry.llm.repeated_passages import repeated_passages


def brute_force(rows, least):
    seen, found = {}, []
    texts = [(i, (t or "").lower().split()) for i, t in rows]
    for i, words in texts:
        for a in range(len(words) - least + 1):
            seen.setdefault(tuple(words[a:a + least]), set()).add(i)
    for i, words in texts:
        spans = []
        for a in range(len(words) - least + 1):
            if len(seen[tuple(words[a:a + least])]) > 1:
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = a + least
                else:
                    spans.append([a, a + least])
        found += [(i, a, b - a) for a, b in spans]
    return sorted(found)


def test_equals_brute_force(spark):
    """Invented texts with planted passages of 45 to 120 words, some at the very ends."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    passages = [[word() for _ in range(n)] for n in (45, 49, 50, 51, 60, 120)]
    rows = []
    for i in range(120):
        words = [word() for _ in range(rng.randrange(0, 300))]
        for p in rng.sample(passages, rng.randrange(3)):
            cut = p[rng.randrange(10):] if rng.random() < 0.3 else p
            at = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[at:at] = cut
        rows.append((i, " ".join(words)))
    own = [word() for _ in range(60)]
    rows += [(500, " ".join(own + ["x"] + own)), (501, None), (502, ""), (503, rows[3][1].upper()), (504, "a " * 400), (505, "a " * 70)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows] + [(None, rows[3][1], 0)], "doc_id long, text string, place int").coalesce(3)
    assert sorted(map(tuple, repeated_passages(docs).collect())) == brute_force(rows, 50)
    assert repeated_passages(docs.limit(0)).count() == 0
