"""Packing token sequences by best-two-fit.

A sequence is filled greedily with the longest pieces that still fit. If room is left, its
shortest piece is taken out again and replaced by two unpacked ones that fill the room more
tightly. Both steps look only at lengths, and there are no more different lengths than
tokens in a sequence. So the driver plans with a count for each length, however many
documents there are: a filling is repeated until one of its lengths runs out. Pieces are
then numbered within their length, and the plan says where each number goes.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.bpe import SLICE_BYTES, WORD, Codec, Lexicon, Merges, compile_lexicon
from quarry.llm.words import slices, string_bytes
from quarry.operators.materialize import materialize
from quarry.sources.readers import read_table

#: Most tokens in a sequence.
SEQUENCE_TOKENS = 2048

#: Ends every document.
END_ID = 0

#: One more than the greatest number that a piece can have within its length.
_NUMBERS = 1 << 48


class Encoder:
    """Exact ids of whole texts, from a byte-level BPE file of the tokenizers library."""

    def __init__(self, model: str):
        merges = Merges(model)
        self.fast = merges.library(WORD.pattern, merges.added) if merges.in_order else None
        self.exact = Codec(merges, Lexicon(compile_lexicon({})))

    def encode(self, text: str) -> np.ndarray:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # white space too long for the library's pattern matcher
                pass
        return self.exact.encode([text])[0]


@lru_cache(maxsize=1)
def _encoder(name: str) -> Encoder:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return Encoder(f.read())


def fill(left: dict[int, int], lengths: list[int], size: int) -> Counter:
    """How many pieces of each length the next sequence takes.

    ``left`` has the number of unpacked pieces by length, ``lengths`` the same lengths
    in ascending order.
    """
    taken: Counter = Counter()
    gap, at = size, len(lengths)
    while (at := bisect_right(lengths, gap, 0, at)) > 0:
        at -= 1
        times = min(gap // lengths[at], left[lengths[at]])
        taken[lengths[at]] += times
        gap -= times * lengths[at]
    while gap:
        least = min(taken)
        pair = _closest_pair(left, taken, lengths, gap + least)
        if sum(pair) <= least:
            break
        taken[least] -= 1
        taken.update(pair)
        taken += Counter()
        gap += least - sum(pair)
    return taken


def _closest_pair(left: dict[int, int], taken: Counter, lengths: list[int], room: int) -> tuple[int, ...]:
    """Two unpacked pieces that fill ``room`` best, or none."""
    best: tuple[int, ...] = ()
    low, high = 0, bisect_right(lengths, room) - 1
    while low <= high:
        a, b = lengths[low], lengths[high]
        if left[a] <= taken[a]:
            low += 1
        elif left[b] <= taken[b] or a + b > room or (low == high and left[a] < taken[a] + 2):
            high -= 1
        else:
            best = max(best, (a, b), key=sum)
            if a + b == room:
                break
            low += 1
    return best


def plan(counts: dict[int, int], size: int) -> pa.Table:
    """Where the pieces of each length go, as runs sorted by length and number.

    Pieces of ``length`` numbered from ``first`` on go ``times`` to a sequence, the first to
    ``sequence``, beginning at ``offset`` there.
    """
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    numbered, runs, sequence = Counter(), [], 0
    while lengths:
        taken = fill(left, lengths, size)
        repeats, offset = min(left[length] // times for length, times in taken.items()), 0
        for length, times in taken.items():
            runs.append((length, numbered[length], times, sequence, offset))
            numbered[length] += repeats * times
            left[length] -= repeats * times
            offset += times * length
            if not left[length]:
                del left[length]
                lengths.remove(length)
        sequence += repeats
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return pa.table([pa.array(c) for c in columns], ["length", "first", "times", "sequence", "offset"])


def _pieces(docs: DataFrame, tokenizer: str, size: int, with_ids: bool) -> DataFrame:
    """The pieces of every document; ``turn`` numbers those of a length within a ``task``."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "turn"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = _encoder(name), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            _, at = string_bytes(batch.column(1))
            for row, end in slices(at, SLICE_BYTES):
                made = []
                for doc_id, text in zip(batch.column(0)[row:end].to_pylist(), batch.column(1)[row:end].to_pylist()):
                    ids = np.append(encoder.encode(text or ""), END_ID).astype("<u4")
                    first = len(ids) % size or size
                    bounds = [0, *range(first, len(ids) + 1, size)]
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        raw = ids[a:b].tobytes()
                        made.append((doc_id, k, a, b - a, zlib.crc32(raw), task, seen[b - a], *[raw] * with_ids))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if c_name == "ids" else pa.int64()) for c_name, c in zip(columns, zip(*made))], columns)

    schema = ", ".join(f"{c} {'binary' if c == 'ids' else 'long'}" for c in columns)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Where each document goes when all are packed into sequences of at most ``size`` tokens.

    One row per ``doc_id`` and ``piece`` (from 0): ``start``, the number of the document's
    tokens before it, ``length``, ``ids_crc32``, the ``sequence_id`` it goes to and its
    ``offset`` there. Pieces of a sequence leave no gaps. With ``with_ids``, ``ids`` holds the
    tokens as little-endian unsigned 32-bit integers, from which :func:`sequences` makes the
    packed sequences.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library; strings of
    its added tokens become those tokens. Token 0 ends every document. Only documents longer
    than ``size`` are cut, all pieces but the first to full length. A null text counts as
    empty and gives the end token alone. Rows are packed one for one, repeated and null ids
    included; an empty table gives an empty result, and other columns play no part.
    """
    pieces = materialize(_pieces(docs, tokenizer, size, with_ids), "pieces")
    held = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("held")), "piece-counts")
    totals = held.groupBy("length").agg(F.sum("held").alias("n")).toArrow().to_pydict()
    runs = plan(dict(zip(totals["length"], totals["n"])), size)
    starts = runs["length"].to_numpy() * _NUMBERS + runs["first"].to_numpy()
    first, times, sequence, offset = (runs[c].to_numpy() for c in ("first", "times", "sequence", "offset"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            run = np.searchsorted(starts, length * _NUMBERS + number, "right") - 1
            nth = number - first[run]
            placed = [pa.array(sequence[run] + nth // times[run]), pa.array(offset[run] + nth % times[run] * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *placed], [*batch.schema.names[:-1], "sequence_id", "offset"])

    by_task = Window.partitionBy("length").orderBy("task")
    ahead = held.select("length", "task", (F.sum("held").over(by_task) - F.col("held")).alias("ahead"))
    kept = [c for c in pieces.columns if c not in ("task", "turn")]
    numbered = pieces.join(ahead, ["length", "task"]).select(*kept, (F.col("ahead") + F.col("turn")).alias("number"))
    schema = ", ".join(f"{c} {kind}" for c, kind in pieces.select(*kept).dtypes)
    return numbered.mapInArrow(place, schema + ", sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id``, ``n_tokens`` and ``ids`` of each packed sequence; ``packed`` comes from
    :func:`pack` with ids. A sequence is never longer than the packing allowed."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(F.transform(parts, lambda p: p["ids"]), F.lit(b""), lambda a, b: F.concat(a, b))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def run_packing(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all ``documents`` into sequences of 2048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, data_dir, "documents"), tokenizer)
