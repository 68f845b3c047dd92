"""BPE encoding against the tokenizers library, and round trips."""

import copy
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

# Invented texts with odd content.
TEXTS = ["", "a", "Hello world, it's we'll  they're", "  leading   and trailing  ", "\n\n\t x\r\n", "12345 67", "日本語 текст é",
         "a<|endoftext|>b <|endoftext|>", "\x1c\x1d\u0085  x​ y", "😀 👩‍👩‍👧 !!! ***", "x" * 3000, "ab " * 2000, "�﻿", "'S 'LL don'T",
         "͸ \U00031350 ⿿"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def merges():
    with open(FILE, encoding="utf-8") as f:
        return bpe.Merges(f.read())


def test_encoding_equals_the_library(library, merges):
    lexicon = bpe.compile_lexicon({w: merges.encode_word(w) for w in [b" the", b" a", b"Hello", b" world", b"ab", b" ab", b"a"]})
    codec = bpe.Codec(merges, bpe.Lexicon(lexicon))
    rng = random.Random(1)
    noise = ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xA0, 0x500), rng.randrange(0x2000, 0x3100), 9, 10, 32, 32]))
                     for _ in range(rng.randrange(80))) for _ in range(400)]
    for text, ids in zip(TEXTS + noise, codec.encode(TEXTS + noise)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, repr(text)
        assert codec.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_own_merges_equal_compiled_ones(merges):
    rng = random.Random(4)
    words = [bytes(rng.choices(b"aeinrst th", k=rng.choice([1, 5, 12, 400]))) for _ in range(300)] + ["é漢🙂".encode()]
    want = [merges.encode_word(w) for w in words]
    own = copy.copy(merges)
    own.merger = None
    assert [own.encode_word(w) for w in words] == want


def test_lexicon_finds_its_words_and_no_others():
    rng = random.Random(2)
    words = {bytes(rng.choices(b"abc", k=rng.randrange(1, 7))) for _ in range(300)}
    entries = {w: [i, i + 1][:1 + i % 2] for i, w in enumerate(sorted(words))}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(entries))
    others = [bytes(rng.choices(b"abcd", k=rng.randrange(0, 9))) for _ in range(500)]
    asked = [*words, *others]
    for word, place in zip(asked, lexicon.look_up(asked)):
        if word in entries:
            assert lexicon.ids[lexicon.first[place]:lexicon.first[place + 1]].tolist() == entries[word]
        else:
            assert place == -1
    assert len(lexicon.final) < sum(len(w) for w in words) / 3


def test_documents_with_nulls_repeats_and_an_empty_table(spark, library):
    rows = [*enumerate(TEXTS), (1, None), (None, "a b"), (None, None), (1, "a")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    coded = bpe.encode(docs, FILE, with_decoded=True)
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["decoded"], tuple(np.frombuffer(r["ids"], "<u4")), r["n_tokens"]) for r in coded.collect())
    ids = [tuple(library.encode(t or "", add_special_tokens=False).ids) for _, t in rows]
    assert got == sorted((i is None, i or 0, t or "", x, len(x)) for (i, t), x in zip(rows, ids))
    assert sorted(r["text"] for r in bpe.decode(coded, FILE).collect()) == sorted(t or "" for _, t in rows)
    assert bpe.encode(docs.limit(0), FILE).count() == 0
