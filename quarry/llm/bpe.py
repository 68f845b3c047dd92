"""Byte-level BPE encoding and decoding with a compiled lexicon.

Frequent words of the corpus are compiled, with their token ids, into a minimal acyclic
transducer: an automaton over bytes in which words share their beginnings and their
endings, and whose transitions add up to the word's place in a table of ids. The arrays
are shipped once per executor and mapped into memory, so all its Python workers share one
copy. Words outside the lexicon are merged exactly, by the tokenizer's merge ranks.
"""

from __future__ import annotations

import heapq
import io
import json
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import slices, string_bytes
from quarry.session import new_work_path, path_join
from quarry.sources.readers import read_table

#: How a byte-level tokenizer cuts text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: The same cut with the faster built-in matcher, for texts without the characters that the
#: two take for different kinds.
_FAST_WORD = re.compile(r" ?[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)| ?(?:\d+|(?:[^\s\w]|_)+)|\s+(?!\S)|\s+")

_HIGH = re.compile("[\U00010000-\U0010ffff]")

#: Most frequent words that the lexicon holds.
LEXICON_WORDS = 100_000

#: Most words that a task remembers before it starts afresh.
MEMORY_WORDS = 500_000

SLICE_BYTES = 1 << 20
COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])


def _byte_symbols() -> dict[str, int]:
    """The printable characters by which tokenizer files write the 256 bytes."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def _disputed() -> re.Pattern:
    """Finds a character below U+10000 that is a letter, a number or white space to only one
    of the matchers."""
    every = "".join(chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000)
    kinds = [(r"\p{L}", r"[^\W\d_]"), (r"\p{N}", r"\d"), (r"\s", r"\s")]
    disputed = set().union(*(set(regex.findall(ours, every)) ^ set(re.findall(fast, every)) for ours, fast in kinds))
    return re.compile("[" + "".join(map(re.escape, sorted(disputed))) + "]")


def cut_words(text: str) -> list[str]:
    """The words of a text, as WORD cuts them."""
    return (WORD if _disputed().search(text) or _HIGH.search(text) else _FAST_WORD).findall(text)


class Merges:
    """The vocabulary and merge ranks of a tokenizer file, with exact encoding of a word."""

    def __init__(self, model: str):
        spec = json.loads(model)
        symbols = _byte_symbols()
        to_bytes = lambda token: bytes(symbols[c] for c in token)
        self.ids = {to_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(to_bytes(a), to_bytes(b)): r for r, (a, b) in enumerate(pairs)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        made = [self.ids[a + b] for a, b in self.rank]
        self.in_order = made == sorted(made)
        # Where ids follow the order of merges, compiled code can merge by them.
        self.merger = self.library(r"(?s).+", {}) if self.in_order else None

    def library(self, pattern: str, added: dict[str, int]) -> tiktoken.Encoding:
        """The same merges in a compiled encoder that cuts text by ``pattern``."""
        ranks = {token: i for token, i in self.ids.items() if i not in self.added.values()}
        return tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens=added)

    def encode_word(self, word: bytes) -> list[int]:
        """Join the adjacent pair of lowest rank, leftmost first, until none is left."""
        if self.merger:
            return self.merger.encode_ordinary(word.decode())
        parts = [word[i:i + 1] for i in range(len(word))]
        if len(parts) > 256:
            return self._encode_long(parts)
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[p] for p in parts]

    def _encode_long(self, parts: list[bytes]) -> list[int]:
        """The same merges with a heap of pairs, for words of thousands of bytes."""
        n = len(parts)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(self.rank[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.rank]
        heapq.heapify(heap)

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (pair := (parts[i], parts[after[i]])) in self.rank:
                heapq.heappush(heap, (self.rank[pair], i, pair))

        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j] = parts[i] + parts[j], b""
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            after[j] = -1
            offer(before[i])
            offer(i)
        return [self.ids[p] for p in parts if p]


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """Compile words and their ids into a minimal acyclic transducer, as one array.

    Words are added in byte order; once no later word can pass a state, it is replaced by
    an equal one if there is any. A transition carries the number of words that come
    before those behind it, so the sum over a path is the word's place in the id table.
    """
    words = sorted(w for w in entries if w)
    states: list[tuple[bool, tuple]] = []
    known: dict[tuple, int] = {}
    path: list[tuple[bool, list]] = [(False, [])]

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth:
            final, arcs = path.pop()
            state = (final, tuple(arcs))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            if path:
                path[-1][1].append((word[len(path) - 1], known[state]))

    last = b""
    for word in words:
        common = len(os.path.commonprefix([last, word]))
        close(common + 1, last)
        path.extend((False, []) for _ in word[common:])
        path[-1] = (True, path[-1][1])
        last = word
    close(0, last)
    held, arcs = [], []
    for s, (final, out) in enumerate(states):  # a state comes after all that it leads to
        n = int(final)
        for byte, to in out:
            arcs.append((s * 256 + byte, to, n))
            n += held[to]
        held.append(n)
    ids = [entries[w] for w in words]
    parts = [np.array(arcs, np.int64).reshape(-1, 3).T.ravel(), [s[0] for s in states],
             np.cumsum([0, *map(len, ids)]), [i for x in ids for i in x]]
    return np.concatenate([[len(arcs), len(states), len(words)], *parts]).astype(np.int64)


class Lexicon:
    """A compiled lexicon; ``packed`` may be a memory-mapped file."""

    def __init__(self, packed: np.ndarray):
        arcs, states, words = packed[:3]
        self.arc, self.to, self.skip, self.final, self.first, self.ids = np.split(
            packed[3:], np.cumsum([arcs, arcs, arcs, states, words + 1]))
        self.start = states - 1

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the id table, or -1; all words take a step at a time."""
        data = np.frombuffer(b"".join(words), np.uint8)
        size = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(size) - size
        place, total = np.full(len(words), -1), np.zeros(len(words), np.int64)
        state, live, step = np.full(len(words), self.start), np.flatnonzero(size), 0
        while len(live) and len(self.arc):
            key = state[live] * 256 + data[begin[live] + step]
            at = np.minimum(np.searchsorted(self.arc, key), len(self.arc) - 1)
            on = self.arc[at] == key
            live, at, step = live[on], at[on], step + 1
            state[live] = self.to[at]
            total[live] += self.skip[at]
            ended = size[live] == step
            done = live[ended & (self.final[state[live]] > 0)]
            place[done] = total[done]
            live = live[~ended]
        return place


class Pool:
    """A growing array."""

    def __init__(self, kind: type):
        self.data, self.used = np.zeros(1 << 12, kind), 0

    def add(self, values: np.ndarray) -> None:
        if self.used + len(values) > len(self.data):
            self.data = np.concatenate([self.data, np.zeros(len(self.data) + len(values), self.data.dtype)])
        self.data[self.used:self.used + len(values)] = values
        self.used += len(values)


class Codec:
    """Encodes texts to ids and back, from a tokenizer file and a lexicon."""

    def __init__(self, merges: Merges, lexicon: Lexicon):
        self.merges, self.lexicon = merges, lexicon
        added = sorted(merges.added, key=len, reverse=True)
        self.added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        tokens = [merges.tokens.get(i, b"") for i in range(max(merges.tokens) + 1)]
        self.token_size = np.array([*map(len, tokens)])
        self.token_first = np.cumsum(self.token_size) - self.token_size
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        """Start with an empty memory of words, so that it can't outgrow the worker."""
        self.seen: dict[str, int] = {}
        self.ids, self.size = Pool(np.uint32), Pool(np.int64)
        self._keep(list(self.merges.added), [[i] for i in self.merges.added.values()])

    def _keep(self, words: list[str], ids: list) -> None:
        if words:
            self.seen.update(zip(words, range(len(self.seen), len(self.seen) + len(words))))
            self.size.add(np.fromiter(map(len, ids), np.int64, len(ids)))
            self.ids.add(np.concatenate(ids))

    def _learn(self, words: list[str]) -> None:
        raw, first, ids = [w.encode() for w in words], self.lexicon.first, self.lexicon.ids
        self._keep(words, [ids[first[p]:first[p + 1]] if p >= 0 else self.merges.encode_word(w)
                           for w, p in zip(raw, self.lexicon.look_up(raw).tolist())])

    def words(self, text: str) -> list[str]:
        """The text cut into words; added tokens stand alone."""
        if self.added is None or not self.added.search(text):
            return cut_words(text)
        return [w for k, part in enumerate(self.added.split(text)) for w in ([part] if k % 2 else cut_words(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.seen) > MEMORY_WORDS:
            self._forget()
        cut = [self.words(t) for t in texts]
        words = [*chain.from_iterable(cut)]
        at = np.fromiter(map(self.seen.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(at < 0)
        new = [words[i] for i in unknown.tolist()]
        self._learn([*dict.fromkeys(new)])
        at[unknown] = np.fromiter(map(self.seen.__getitem__, new), np.int64, len(new))
        size = self.size.data[:self.size.used]
        first = np.cumsum(size) - size
        ids = self.ids.data[ragged(first[at], size[at])]
        ends = np.concatenate([[0], np.cumsum(size[at])])[np.cumsum([0, *map(len, cut)])]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def decode(self, ids: np.ndarray) -> str:
        at = ragged(self.token_first[ids], self.token_size[ids])
        return self.token_bytes[at].tobytes().decode("utf-8", "replace")


def ragged(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices first[0], first[0] + 1, … (size[0] of them), first[1], …"""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts; each task adds up its own words first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        pack = lambda: pa.RecordBatch.from_pydict({"word": [*seen], "n": [*seen.values()]}, COUNTS)
        for batch in batches:
            for text in batch.column(0):
                seen.update(cut_words(text.as_py() or ""))
                if len(seen) > MEMORY_WORDS:
                    yield pack()
                    seen.clear()
        yield pack()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, merges: Merges, size: int = LEXICON_WORDS) -> np.ndarray:
    """Compile the ``size`` most frequent words of ``docs``; that bounds what the driver holds."""
    frequent = count_words(docs).orderBy(F.desc("n"), "word").limit(size).select("word").toArrow()
    words = [w.encode() for w in frequent.column(0).to_pylist()]
    return compile_lexicon({w: merges.encode_word(w) for w in words})


@lru_cache(maxsize=1)
def _codec(tokenizer_name: str, lexicon_name: str) -> Codec:
    """This worker's codec, from the files that Spark has sent to its executor."""
    with open(SparkFiles.get(tokenizer_name), encoding="utf-8") as f:
        merges = Merges(f.read())
    return Codec(merges, Lexicon(np.load(SparkFiles.get(lexicon_name), mmap_mode="r")))


def _send(spark: SparkSession, docs: DataFrame, tokenizer: str) -> tuple[str, str]:
    with open(tokenizer, encoding="utf-8") as f:
        merges = Merges(f.read())
    packed = io.BytesIO()
    np.save(packed, build_lexicon(docs, merges))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = path_join(new_work_path(spark, "lexicon"), name)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(target)
    out.write(bytearray(packed.getvalue()))
    out.close()
    spark.sparkContext.addFile(path)
    spark.sparkContext.addFile(tokenizer)
    return os.path.basename(tokenizer), name


def encode(docs: DataFrame, tokenizer: str, with_decoded: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of each document: its token ids, packed as
    little-endian unsigned 32-bit integers; with ``decoded``, the text that they decode to.
    The columns named in ``keep`` come last, as they are.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library. Strings
    of its added tokens, such as ``<|endoftext|>``, become those tokens, and no others are
    added. A null or empty text has no tokens; rows are kept one for one, repeated ids
    included; other columns play no part.
    """
    names = _send(docs.sparkSession, docs, tokenizer)
    kinds = dict(docs.dtypes)
    schema = "doc_id long, n_tokens long, ids binary" + ", decoded string" * with_decoded + "".join(f", `{c}` {kinds[c]}" for c in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(*names)
        for batch in batches:
            _, at = string_bytes(batch.column(1))
            for row, end in slices(at, SLICE_BYTES):
                part = batch.slice(row, end - row)
                ids = codec.encode([t or "" for t in part.column(1).to_pylist()])
                out = [part.column(0), pa.array([*map(len, ids)], pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())]
                out += [pa.array([codec.decode(x) for x in ids], pa.string())] * with_decoded
                names_out = [*["doc_id", "n_tokens", "ids", "decoded"][:len(out)], *keep]
                yield pa.RecordBatch.from_arrays([*out, *part.columns[2:]], names_out)

    return docs.select(F.col("doc_id").cast("long"), "text", *[f"`{c}`" for c in keep]).mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``text`` from packed ``ids``; null ids give an empty text."""
    spark = encoded.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            codec = Codec(Merges(f.read()), Lexicon(compile_lexicon({})))
        for batch in batches:
            texts = [codec.decode(np.frombuffer(x or b"", "<u4")) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def run_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``; report token counts and digests."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode(read_table(spark, data_dir, "documents"), tokenizer, with_decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
