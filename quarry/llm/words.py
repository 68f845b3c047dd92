"""Vectorized word and shingle hashing over Arrow string columns.

A batch of texts is one run of UTF-8 bytes. Word bounds come from a 256-entry table of
separator bytes, and word hashes from differences of one running sum, so no Python string
is made per word. A batch is worked on in slices of about 64 KB, which bounds memory;
a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_FOLD = bytes(b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))

_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 … base**(n-1), modulo 2**64; the longest table made so far is kept."""
    key = str(base)
    if key not in _powers or len(_powers[key]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers[key][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some consecutive texts of a batch.

    Word ``i`` covers bytes ``start[i]:end[i]`` of ``data`` and has the 64-bit hash
    ``hash[i]``; text ``t`` (row ``first_row + t`` of the batch) begins at byte
    ``text_start[t]`` and owns words ``first[t]:first[t + 1]``.
    """

    data: np.ndarray
    first_row: int
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 offsets; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, at


def slices(at: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold up to ``size`` bytes, or a single longer row."""
    row, n = 0, len(at) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, min(end, n)
        row = min(end, n)


def words_of(column: pa.Array, fold_case: bool = True, kinds: np.ndarray | None = None) -> Iterator[Words]:
    """Split every text of ``column`` into words and hash them.

    By default a word is a longest run of bytes other than ASCII white space. ``kinds``
    (256 small integers, 0 for separators) splits further wherever the kind of byte
    changes. ``fold_case`` hashes A-Z as a-z.
    """
    raw, at = string_bytes(column)
    kinds = (~WHITE_SPACE).astype(np.uint8) if kinds is None else kinds
    kind_of = kinds.astype(np.uint8).tobytes()
    for row, end in slices(at):
        data = raw[at[row]:at[end]]
        bounds = at[row:end + 1] - at[row]
        text = data.tobytes()
        kind = np.frombuffer(text.translate(kind_of), np.uint8)
        letters = np.frombuffer(text.translate(_FOLD) if fold_case else text, np.uint8)
        change = np.ones(len(data) + 1, bool)
        if len(data):
            np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
        change[bounds] = True
        edges = np.flatnonzero(change)
        word = kind[edges[:-1]] > 0 if len(data) else np.zeros(0, bool)
        start, stop = edges[:-1][word], edges[1:][word]
        running = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((letters + np.uint64(1)) * _power(_BASE, len(data)), out=running[1:])
        hashed = mix((running[stop] - running[start]) * _power(_UNBASE, len(data) + 1)[start] + (stop - start).astype(np.uint64))
        yield Words(data, row, bounds[:-1], start, stop, hashed, np.searchsorted(start, bounds))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words of each text, in text order, and the n + 1
    offsets of the texts in them. A text of 1 to n - 1 words has one: all its words."""
    h, first = words.hash, words.first
    sizes = np.diff(first)
    made = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    offsets = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first[:-1], made)
    left = np.repeat(first[1:], made) - at
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([h, np.zeros(n, np.uint64)])
    for k in range(n):
        total = mix(total + np.where(left > k, padded[at + k], np.uint64(k + 1)) * _BASE)
    return total, offsets


def count_slots(docs: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]], slots: int) -> np.ndarray:
    """How often each slot occurs among the hashes of all texts of ``docs``.

    Each task adds up its own texts, so the driver gets ``slots`` numbers at any size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.int64)
        for batch in batches:
            for some in hashes(batch.column(0)):
                total += np.bincount(slot_of(some, slots), minlength=slots)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    table = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(slots, np.int64)
    counts[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    return counts


def slot_of(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Hashes as numbers below ``slots``, a power of two."""
    return (hashes & np.uint64(slots - 1)).astype(np.int64)
