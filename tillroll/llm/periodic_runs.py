"""Periodic runs of words: a phrase said over and over, as broken generators and page templates leave it.

Every run holds a Lyndon word of its period's length: a word smaller than all
its own endings.  The first phase of Baier's suffix sorter groups suffixes by
exactly that, their longest Lyndon prefix, so it gives the candidates without
sorting a single suffix to the end.  Under an order of the words and its
reverse no run is missed.  Each candidate is then extended to both sides as far
as words one period apart are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textblocks import AS_WRITTEN, Words, counted, mix, spread, text_blocks

RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    ``symbols`` are whole numbers from 1; a 0 ends a text and must come first
    and last.  Groups of suffixes are taken from the highest down.  A group's
    suffixes are done, and the nearest suffix to their left that isn't takes
    their common prefix over, once for each of them: it moves to a new group
    right above its old one.
    """
    count = int(symbols.max()) + 1
    order = np.argsort(symbols, kind="stable")
    members = [part.tolist() for part in np.split(order, np.cumsum(np.bincount(symbols, minlength=count))[:-1])]
    group, length = symbols.tolist(), [1] * count
    below, above = list(range(-1, count - 1)), list(range(1, count + 1))
    lengths, done, left = [0] * len(group), [False] * len(group), list(range(-1, len(group) - 1))
    current = count - 1
    while current > 0:
        size, taken = length[current], {}
        for i in members[current]:
            if group[i] == current:
                lengths[i], done[i] = size, True
                j = left[i]
                while done[j]:
                    j = left[j]
                left[i] = j
                if group[j]:
                    taken[j] = taken.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in taken.items():
            moved.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moved, reverse=True):
            new, higher = len(length), above[old]
            length.append(length[old] + times * size)
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            members.append(moved[times, old])
            for j in members[new]:
                group[j] = new
        members[current] = []
        current = below[current]
    return np.array(lengths)


class Extensions:
    """How far words stay equal from two places on.  Stretches of 1, 2, 4, ... words get
    numbers, equal ones the same, for as long as any pair asked about is that much alike."""

    def __init__(self, symbols: np.ndarray):
        self.names = [symbols]

    def _level(self, k: int) -> np.ndarray:
        if k == len(self.names):
            last, half = self.names[-1], 1 << (k - 1)
            pairs = last[:-half] * (int(last.max()) + 1) + last[half:]
            self.names.append(np.unique(pairs, return_inverse=True)[1])
        return self.names[k]

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """Equal words from places ``a`` and ``b`` > ``a`` on, to the right (``step`` 1) or to the left before them (-1)."""
        total, open_pairs, k = np.zeros(len(a), dtype=np.int64), np.arange(len(a)), 0
        levels = []
        while len(open_pairs) and (1 << k) < len(self.names[0]):
            levels.append(open_pairs)
            open_pairs = open_pairs[self._equal(k, a[open_pairs], b[open_pairs], step)]
            k += 1
        for k, pairs in reversed(list(enumerate(levels))):
            moved = total[pairs] * step
            total[pairs[self._equal(k, a[pairs] + moved, b[pairs] + moved, step)]] += 1 << k
        return total

    def _equal(self, k: int, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        names, back = self._level(k), (1 << k) if step < 0 else 0
        fits = (a >= back) & (b - back < len(names))
        return fits & (names[np.where(fits, a - back, 0)] == names[np.where(fits, b - back, 0)])


def often_repeated(hashes: np.ndarray, texts: np.ndarray, least: int, copies: int) -> tuple[np.ndarray, np.ndarray]:
    """The places that a run can hold, and the stretch each belongs to.

    A run of ``copies`` periods holds each of its words that often.  Words that
    are rarer in their text can't be in one, so they cut it into stretches, and
    what is rare in its stretch cuts on.
    """
    at, stretch = np.arange(len(hashes)), texts
    while True:
        keys = mix(hashes[at] ^ mix(stretch.astype(np.uint64) + np.uint64(1)))
        order = np.argsort(keys)
        sizes = counted(keys)[1]
        often = np.zeros(len(at), dtype=bool)
        often[order] = np.repeat(sizes >= copies, sizes)
        kept, owner = at[often], stretch[often]
        ids = np.cumsum((np.diff(kept, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0)) - 1
        long = np.bincount(ids)[ids] >= least if len(ids) else np.zeros(0, dtype=bool)
        unchanged = long.sum() == len(at)
        at, stretch = kept[long], ids[long]
        if unchanged or not len(at):
            return at, stretch


def find_runs(hashes: np.ndarray, texts: np.ndarray, least: int = 6, copies: int = 4) -> np.ndarray:
    """Rows of start, end and period: all runs of at least ``least`` words and ``copies`` periods,
    by start and period.  ``texts`` tells for each word which text it belongs to."""
    at, stretch = often_repeated(hashes, texts, least, copies)
    if not len(at):
        return np.zeros((0, 3), dtype=np.int64)
    # One array holds all stretches, with a 0 before, between and after them.
    place = np.arange(len(at)) + np.unique(stretch, return_inverse=True)[1] + 1
    symbols = np.zeros(place[-1] + 2, dtype=np.int64)
    symbols[place] = np.unique(hashes[at], return_inverse=True)[1] + 1
    original = np.zeros(len(symbols), dtype=np.int64)
    original[place] = at
    ends = symbols == 0
    highest = int(symbols.max())
    # No two ends are equal, so nothing matches across them.
    extensions = Extensions(np.where(ends, highest + np.cumsum(ends), symbols))
    found = []
    for ordered in (symbols, np.where(ends, 0, highest + 1 - symbols)):
        period = lyndon_lengths(ordered)
        start = np.flatnonzero(period)
        period = period[start]
        after = start + period
        near = symbols[np.minimum(after, len(symbols) - 1)] == symbols[start]
        start, period, after = start[near], period[near], after[near]
        first = start - extensions.common(start, after, -1)
        last = after + extensions.common(start, after, 1)
        long = last - first >= np.maximum(least, copies * period)
        found.append(np.stack([original[first[long]], original[last[long] - 1] + 1, period[long]], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts without the words that a run repeats after its first period, joined by single spaces."""
    kept = np.ones(len(words.starts) + 1, dtype=bool)
    edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept[:-1] = np.cumsum(edges)[:-1] == 0
    at = np.flatnonzero(kept[:-1])
    owner = words.documents()[at]
    follows = at[np.diff(owner, prepend=-1) == 0]
    marks = np.zeros(len(words.flat) + 1, dtype=np.int8)
    marks[words.starts[at]] += 1
    marks[words.ends[at]] -= 1
    shown = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    data = words.flat.copy()
    spaces = words.starts[follows] - 1  # white space stands before every word but a text's first
    data[spaces], shown[spaces] = 0x20, True
    offsets = np.concatenate([[0], np.cumsum(shown)])[words.offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[shown])])


def periodic_runs(docs: DataFrame, least: int = 6, copies: int = 4) -> DataFrame:
    """All periodic runs of each text, and the text without its repetitions.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  A run is
    a stretch of at least ``least`` words and ``copies`` periods in which words
    one period apart are equal, with its smallest period, as far as it goes to
    both sides.  Returns per row ``doc_id``, ``n_words``, ``runs`` (``start``
    as a word number from 0, ``length`` and ``period``, by start and period)
    and ``collapsed``: the words joined by single spaces, without those that a
    run holds after its first period.

    Words end at white space and are compared as written.  A null, empty or
    blank text has no words, no runs and an empty ``collapsed``.  Repeated rows
    are answered one by one.  Texts are never split: a task holds one block of
    about a megabyte, or the longest text if that is longer.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = Words(block.column("text"), case=AS_WRITTEN)
            texts = words.documents()
            runs = find_runs(words.hashes(), texts, least, copies)
            first = words.first[texts[runs[:, 0]]] if len(runs) else runs[:, 0]
            fields = [runs[:, 0] - first, runs[:, 1] - runs[:, 0], runs[:, 2]]
            offsets = np.searchsorted(runs[:, 0], words.first).astype(np.int32)
            values = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), values), collapse(words, runs)],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(search, f"doc_id {key}, n_words long, runs {RUN_TYPE}, collapsed string")
