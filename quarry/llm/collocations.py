"""Phrases whose words occur together far more often than apart.

Phrases are counted in a weighted acyclic automaton per language: a state is a phrase, the
weight of the transition that leads to it is its number of occurrences, and each state also
knows the one for the phrase without its first word. The automaton grows by one word per pass
over the texts. Each pass sorts the n-grams of a part of the corpus, counts equal ones, and
adds up the weights of the same state over all parts, dealt out by their prefixes. A phrase
can only be frequent if its beginning and its end are, so each pass leaves out all others.

How often the parts of a phrase occur is read off by composing the way to its state: its
beginnings lie on the way, and its ends on the way of the phrase without the first word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.bpe import ragged
from quarry.llm.words import Words, mix, words_of
from quarry.operators.materialize import materialize
from quarry.sources.readers import read_table

#: N-grams that are sorted and counted together.
SORTED_GRAMS = 1 << 18

#: Bits of the sieve of frequent phrases, at most. A fuller sieve lets more rare phrases
#: through to be counted, and none is lost.
SIEVE_BITS = 1 << 27

_SPACE, _STOP = b" \t", b".,;:!?\n\x0b\x0c\r"
_KINDS = np.array([b not in _SPACE + _STOP for b in range(256)], np.uint8)
_STOPS = np.array([b in _STOP for b in range(256)], np.int32)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_STATES = pa.schema([("prefix", pa.int64()), ("rest", pa.int64()), ("n", pa.int64())])
_WORDS = pa.schema([("lang", pa.string()), ("word", pa.string()), ("state", pa.int64()), ("n", pa.int64())])


def _sieve(states: DataFrame) -> np.ndarray:
    """A bit for the hash of each state, sixteen bits or more per state up to SIEVE_BITS."""
    bits = 1 << min(SIEVE_BITS.bit_length() - 1, max(16, (16 * states.count()).bit_length()))
    slot = F.col("state").bitwiseAND(bits - 1)
    cells = (states.select(F.shiftright(slot, 5).alias("cell"), F.expr("shiftleft(1L, cast(state & 31 AS int))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow())
    packed = np.zeros(bits // 32, np.uint32)
    packed[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.uint32)
    return packed


def _passes(sieve: np.ndarray, states: np.ndarray) -> np.ndarray:
    slot = states & np.uint64(len(sieve) * 32 - 1)
    return (sieve[(slot >> np.uint64(5)).astype(np.int64)] >> (slot & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0


def _word_states(words: Words, langs: np.ndarray) -> np.ndarray:
    """The state of each word on its own; ``langs`` holds a hash for each text of the batch."""
    of_text = langs[words.first_row:words.first_row + len(words)]
    return mix(words.hash + np.repeat(of_text, np.diff(words.first)))


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    hashes = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(hashes, np.uint64)[coded.indices.to_numpy()]


def _joined(prefix: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The state of a phrase, from those of the phrases without its last and first word."""
    return mix(mix(prefix + np.uint64(1)) + rest)


def _with_states(grown: DataFrame) -> DataFrame:
    """Counted phrases with their state, which follows from two others and so isn't shuffled."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix, rest = (batch.column(c).to_numpy().view(np.uint64) for c in ("prefix", "rest"))
            yield batch.append_column("state", pa.array(_joined(prefix, rest).view(np.int64)))

    return grown.mapInArrow(name, "prefix long, rest long, n long, state long")


def _longer(words: Words, states: np.ndarray, sieves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``prefix``, ``rest`` and ``state`` of each n-gram whose own n-grams pass the sieves."""
    stops = np.cumsum(_STOPS[words.data])[words.start] if len(words.start) else np.zeros(0, np.int32)
    text = np.repeat(np.arange(len(words)), np.diff(words.first))
    joined = np.append((stops[1:] == stops[:-1]) & (text[1:] == text[:-1]), False)  # with the next word
    at = np.arange(len(states))  # where each phrase begins
    for sieve in sieves:
        frequent = _passes(sieve, states)
        at, states = at[frequent], states[frequent]
        pair = (at[1:] == at[:-1] + 1) & joined[at[:-1]]
        prefix, rest = states[:-1][pair], states[1:][pair]
        at, states = at[:-1][pair], _joined(prefix, rest)
    return prefix, rest, states


def _count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``state`` and ``n`` of all words, by parts of the corpus; rows
    without a word hold a language's number of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def added() -> Iterator[pa.RecordBatch]:
            table = pa.concat_tables(parts).group_by(["lang", "word", "state"]).aggregate([("n", "sum")]).rename_columns(_WORDS.names)
            total = table.group_by("lang").aggregate([("n", "sum")])
            nothing = [pa.nulls(len(total), kind) for kind in (pa.string(), pa.int64())]
            yield from table.cast(_WORDS).to_batches()
            yield from pa.table([total["lang"], *nothing, total["n_sum"]], schema=_WORDS).to_batches()

        for batch in batches:
            langs = batch.column(0)
            hashes = _lang_hashes(langs)
            for words in words_of(batch.column(1), kinds=_KINDS):
                states, first, n = np.unique(_word_states(words, hashes), return_index=True, return_counts=True)
                start, size = words.start[first], words.end[first] - words.start[first]
                letters = _LOWER[words.data[ragged(start, size)]]
                offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
                spelled = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(letters)).cast(pa.string())
                text = np.searchsorted(words.first, first, "right") - 1 + words.first_row
                parts.append(pa.table([langs.take(pa.array(text)), spelled, pa.array(states.view(np.int64)), pa.array(n)], schema=_WORDS))
                held += len(first)
                if held > SORTED_GRAMS:
                    yield from added()
                    parts, held = [], 0
        if held:
            yield from added()

    return docs.mapInArrow(count, "lang string, word string, state long, n long")


def _count_longer(docs: DataFrame, sieves: list[np.ndarray]) -> DataFrame:
    """``prefix``, ``rest`` and ``n`` of n-grams one word longer than the last sieve's,
    by parts of the corpus."""
    sent = docs.sparkSession.sparkContext.broadcast(sieves)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def added() -> pa.RecordBatch:
            prefix, rest, states = (np.concatenate(c) for c in zip(*parts))
            _, first, n = np.unique(states, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (prefix[first], rest[first], n)], schema=_STATES)

        for batch in batches:
            hashes = _lang_hashes(batch.column(0))
            for words in words_of(batch.column(1), kinds=_KINDS):
                parts.append(_longer(words, _word_states(words, hashes), sent.value))
                held += len(parts[-1][0])
                if held > SORTED_GRAMS:
                    yield added()
                    parts, held = [], 0
        if held:
            yield added()

    return docs.mapInArrow(count, "prefix long, rest long, n long")


def _score(a: str, n: str, l: str, r: str) -> str:
    """floor(1000 a n / (l r)), exact far beyond 64 bits."""
    wide = lambda x: f"CAST({x} AS DECIMAL(17, 0))"
    return f"(1000 * {wide(a)} * {wide(n)}) DIV ({wide(l)} * {wide(r)})"


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language, by how much more often than chance they occur.

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and pieces into words at spaces and
    tabs; A-Z count as a-z. A phrase has 2 to ``longest`` words of one piece and at least
    ``least`` occurrences, overlapping ones included. Cut in two, with ``l`` and ``r``
    occurrences of its parts among ``n`` words, ``a`` occurrences score
    floor(1000 a n / (l r)); the cut that scores lowest counts, the first of equal ones.
    Phrases that only occur as part of a longer one are left out.

    Columns: ``lang``, ``rank`` (from 1, ties by ``a``, then by the phrase's bytes), ``phrase``,
    ``a``, ``l``, ``r``, ``n``, ``score``. Words are compared by 64-bit hashes beyond the
    first pass. A null language is ``und``, a null text is empty, and repeated rows count
    each time. An empty table gives an empty result; other columns play no part.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = materialize(_count_words(docs).groupBy("lang", "word", "state").agg(F.sum("n").alias("n")).filter(f"word IS NULL OR n >= {least}"), "frequent-words")
    totals = words.filter("word IS NULL").select("lang", F.col("n").alias("total"))
    nothing = F.array().cast("array<bigint>")
    level = words.filter("word IS NOT NULL").select("state", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n",
                                                    nothing.alias("begins"), nothing.alias("ends"))
    sieves, levels = [], []
    for _ in range(longest - 1):
        sieves.append(_sieve(level))
        grown = _with_states(_count_longer(docs, sieves).groupBy("prefix", "rest").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))
        way = level.select(F.col("state").alias("prefix"), "lang", "phrase", F.concat("begins", F.array("n")).alias("begins"))
        other = level.select(F.col("state").alias("rest"), "last", F.concat(F.array("n"), "ends").alias("ends"))
        level = materialize(grown.join(way, "prefix").join(other, "rest")
                            .select("state", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n", "begins", "ends", "prefix", "rest"), "phrases")
        levels.append(level)
        if level.isEmpty():
            break

    chosen = []
    for level, after in zip(levels, [*levels[1:], None]):
        if after is not None:
            around = after.select(F.col("prefix").alias("state"), "n").union(after.select("rest", "n")).groupBy("state").agg(F.max("n").alias("around"))
            level = level.join(around, "state", "left").filter("around IS NULL OR around < n")
        chosen.append(level.select("lang", "phrase", F.col("n").alias("a"), "begins", "ends"))
    phrases = chosen[0]
    for more in chosen[1:]:
        phrases = phrases.unionByName(more)
    cuts = F.expr(f"""array_min(transform(begins, (l, k) -> named_struct(
        'score', {_score('a', 'total', 'l', 'ends[k]')}, 'k', k, 'l', l, 'r', ends[k])))""")
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (phrases.join(totals, "lang").withColumn("cut", cuts)
            .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
            .withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
