"""Texts of Arrow batches as flat byte arrays, cut into words and hashed.

The operators that read whole texts work on blocks of a few megabytes: the
texts of a block lie one after another in one byte array, so that words,
hashes and counts of thousands of documents come from a few NumPy calls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.session import new_run_folder

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 15

#: Every byte as it is.
AS_WRITTEN = np.arange(256, dtype=np.uint8)
#: A-Z become a-z; every other byte stays.  UTF-8 letters beyond ASCII have no byte below 0x80.
LOWER = AS_WRITTEN.copy()
LOWER[65:91] += 32

#: Bytes of words that end at white space (0x20, 0x09-0x0D).
SPACE_WORDS = np.ones(256, dtype=bool)
SPACE_WORDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Bytes of words made of digits, letters and everything beyond ASCII (after lower-casing).
LETTER_WORDS = np.zeros(256, dtype=bool)
LETTER_WORDS[0x30:0x3A] = True
LETTER_WORDS[0x61:0x7B] = True
LETTER_WORDS[0x80:] = True

_BASE = 0x9E3779B97F4A7C15 | 3
_powers: list[np.ndarray] = []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of at most ``BLOCK_ROWS`` rows and ``size`` bytes of text; a longer text is a block of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        start = 0
        while start < len(lengths):
            base = ends[start] - lengths[start]
            stop = min(max(start + 1, int(np.searchsorted(ends, base + size, side="right"))), start + BLOCK_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins and ends; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a block.

    ``starts`` and ``ends`` are byte positions in ``flat`` (lower-cased unless ``case`` says otherwise),
    ``first`` has for each document the index of its first word (one entry
    more than documents).
    """

    def __init__(self, column: pa.Array, word_bytes: np.ndarray = SPACE_WORDS, case: np.ndarray = LOWER):
        raw, self.offsets = flat_bytes(column)
        self.flat = case[raw]
        inside = np.zeros(len(raw) + 2, dtype=bool)
        inside[1:-1] = word_bytes[self.flat]
        begins = inside[1:-1] & ~inside[:-2]
        finishes = inside[1:-1] & ~inside[2:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(raw))]
        begins[edges] = inside[edges + 1]
        finishes[edges - 1] = inside[edges]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """For each word the index of its document in the block."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial of its bytes, from one running sum over the block."""
        size = len(self.flat)
        if not _powers or len(_powers[0]) < size:
            room = 1 << (max(size, BLOCK_BYTES) - 1).bit_length()
            _powers[:] = [_geometric(_BASE, room), _geometric(pow(_BASE, -1, 1 << 64), room)]
        running = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((self.flat.astype(np.uint64) + np.uint64(1)) * _powers[0][:size], out=running[1:])
        return mix((running[self.ends] - running[self.starts]) * _powers[1][self.starts])


def _geometric(ratio: int, size: int) -> np.ndarray:
    out = np.full(size, ratio, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` neighbouring words; the run that starts at word i is entry i."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k : k + count]
    return mix(out)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs (a plain sort is much faster than ``np.unique``)."""
    values = np.sort(values)
    heads = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[heads], np.diff(np.append(heads, len(values)))


class Tally:
    """Counts of 64-bit values over the blocks of a task, handed on when there are many."""

    def __init__(self, held: int = 1 << 21):
        self.held, self.keys, self.counts = held, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, values: np.ndarray) -> None:
        new, n = counted(values)
        both = np.concatenate([self.keys, new])
        counts = np.concatenate([self.counts, n])[np.argsort(both, kind="stable")]
        self.keys, sizes = counted(both)
        self.counts = np.add.reduceat(counts, np.cumsum(sizes) - sizes) if len(sizes) else counts

    def full(self) -> bool:
        return len(self.keys) > self.held

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        out = self.keys, self.counts
        self.keys, self.counts = self.keys[:0], self.counts[:0]
        return out


def spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the ranges [first, last), and the range each belongs to."""
    sizes = np.maximum(last - first, 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    begin = np.cumsum(sizes) - sizes
    return np.arange(len(owner)) - begin[owner] + first[owner], owner


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read
    back, so that a lost executor costs no more than the reads."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
