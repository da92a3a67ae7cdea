"""Benchmark passages inside training documents, found with a positional inverted index.

The index is spread over the cluster by document: each task turns a block of
documents into postings (term -> places in the block) and answers every phrase
of the benchmark from them.  A phrase starts from the postings of the term
that is rarest in the block; the postings of its other terms, moved back by
their place in the phrase, are intersected with that list one by one.
Documents are never shuffled, so a passage that millions of documents share
costs each task only its own documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textblocks import LETTER_WORDS, Words, counted, spread, text_blocks

FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"
#: Candidate places examined at a time, which bounds a task's memory.
CANDIDATES = 1 << 21


def phrases(benchmark: DataFrame, window: int = 10, item_id: str = "item_id") -> DataFrame:
    """The phrases of ``benchmark``: every run of ``window`` words of an item,
    or all its words if they are fewer.  Columns ``item`` (the id as text) and
    ``terms`` (the hash of each word)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = Words(block.column("text"), LETTER_WORDS)
            hashes = words.hashes().astype(np.int64)
            items, terms = [], []
            for item, first, count in zip(block.column("item").to_pylist(), words.first, words.counts):
                for start in range(first, first + max(count - window, 0) + 1 if count else first):
                    items.append(item)
                    terms.append(hashes[start : min(start + window, first + count)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(terms, pa.list_(pa.int64()))], names=["item", "terms"]
            )

    rows = benchmark.select(F.col(item_id).cast("string").alias("item"), "text").filter("item is not null")
    return rows.mapInArrow(cut, "item string, terms array<long>").distinct()


class Phrases:
    """A bounded block of phrases as arrays: terms by place, the place count, and the items of each phrase."""

    def __init__(self, rows: list, window: int):
        by_terms: dict[tuple, set] = {}
        for row in rows:
            by_terms.setdefault(tuple(row["terms"]), set()).add(row["item"])
        self.items = [sorted(items) for items in by_terms.values()]
        self.lengths = np.array([len(terms) for terms in by_terms], dtype=np.int64)
        table = np.zeros((len(by_terms), window), dtype=np.int64)
        for k, terms in enumerate(by_terms):
            table[k, : len(terms)] = terms
        self.used = np.arange(window) < self.lengths[:, None]
        self.vocabulary, _ = counted(table[self.used])
        self.terms = np.searchsorted(self.vocabulary, table).clip(max=max(len(self.vocabulary) - 1, 0))


def occurrences(hashes: np.ndarray, documents: np.ndarray, wanted: Phrases, slop: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where the phrases occur in a block: word indexes and phrase numbers.

    With ``slop`` 0 the words stand exactly as in the phrase; otherwise each
    may stand up to ``slop`` places from where the phrase has it, counted from
    the rarest word.
    """
    vocabulary, window = wanted.vocabulary, wanted.terms.shape[1]
    if not len(vocabulary) or not len(hashes):
        return
    term = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[term] == hashes)
    # Documents stand further apart than a phrase is long, so that no phrase reaches from one into the next.
    gap = window + 2 * slop
    place = known + documents[known] * gap
    width = len(hashes) + (int(documents[-1]) + 2) * gap
    postings = np.sort(term[known] * width + place)
    bounds = np.searchsorted(postings, np.arange(len(vocabulary) + 1) * width)
    sizes = np.diff(bounds)

    frequency = np.where(wanted.used, sizes[wanted.terms], np.iinfo(np.int64).max)
    live = np.flatnonzero(frequency.min(axis=1) > 0)
    order = np.argsort(frequency[live], axis=1, kind="stable")
    rarest = order[:, 0]
    load = np.cumsum(frequency[live, rarest])
    cuts = np.searchsorted(load, np.arange(0, (load[-1] if len(load) else 0) + CANDIDATES, CANDIDATES))
    for low, high in zip(cuts[:-1], np.append(cuts[1:-1], len(live))):
        phrase, offsets = live[low:high], order[low:high]
        if not len(phrase):
            continue
        seed = wanted.terms[phrase, offsets[:, 0]]
        found, owner = spread(bounds[seed], bounds[seed + 1])
        start = postings[found] % width - offsets[owner, 0]
        for k in range(1, window):
            offset = offsets[owner, k]
            more = wanted.used[phrase[owner], offset]
            key = wanted.terms[phrase[owner], offset] * width + start + offset
            at = np.searchsorted(postings, key - slop).clip(max=len(postings) - 1)
            keep = ~more | ((postings[at] >= key - slop) & (postings[at] <= key + slop))
            start, owner = start[keep], owner[keep]
        if len(start):
            # Back from places to word indexes: the document of a place is that of the last word at or before it.
            places = np.arange(len(hashes)) + documents * gap
            yield np.searchsorted(places, start), phrase[owner]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    item_id: str = "item_id",
    phrases_at_once: int = 200_000,
) -> DataFrame:
    """Passages of ``benchmark`` inside ``docs``.

    Words are runs of digits, letters and characters beyond ASCII; A-Z and a-z
    are alike.  Returns for each row of ``docs`` its ``doc_id``, ``n_words``,
    ``spans`` (the word ranges that phrases of the benchmark cover, merged) and
    ``items`` (ids of the items they come from, as text).  ``slop`` above 0
    also finds phrases whose words are slightly out of place.

    The benchmark goes to all tasks in blocks of about ``phrases_at_once``
    phrases, each searched in one pass over ``docs``; with several blocks
    ``doc_id`` must be unique.  Null and empty texts have no words and no
    spans, items without words or id match nothing, and an empty benchmark
    leaves every document clean.  Other columns of ``docs`` are ignored.
    """
    cut = phrases(benchmark, window, item_id)
    blocks = max(1, -(-cut.count() // phrases_at_once))
    texts = docs.select("doc_id", "text")
    parts = []
    for block in range(blocks):
        own = cut if blocks == 1 else cut.filter(F.pmod(F.xxhash64("terms"), F.lit(blocks)) == block)
        parts.append(_search(texts, Phrases(own.collect(), window), slop))
    if blocks == 1:
        return parts[0]
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    merged = every.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    return merged.withColumn("spans", F.expr(MERGE_SPANS))


#: Joins sorted ranges that touch or overlap.
MERGE_SPANS = """
aggregate(spans, cast(array() as array<struct<start:int,end:int>>), (done, s) ->
  if(size(done) > 0 and element_at(done, -1).end >= s.start,
     concat(slice(done, 1, size(done) - 1),
            array(struct(element_at(done, -1).start as start, greatest(element_at(done, -1).end, s.end) as end))),
     concat(done, array(s))))
"""


def _search(texts: DataFrame, wanted: Phrases, slop: int) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for block in text_blocks(batches):
            words = Words(block.column("text"), LETTER_WORDS)
            documents = words.documents()
            covered = np.zeros(len(documents) + 1, dtype=np.int64)
            items: list[set] = [set() for _ in range(block.num_rows)]
            for at, phrase in occurrences(words.hashes().astype(np.int64), documents, wanted, slop):
                stop = np.minimum(at + wanted.lengths[phrase], words.first[documents[at] + 1])
                np.add.at(covered, at, 1)
                np.add.at(covered, stop, -1)
                pairs, _ = counted(documents[at] * len(wanted.items) + phrase)
                for pair in pairs:
                    items[pair // len(wanted.items)].update(wanted.items[pair % len(wanted.items)])
            hit = np.cumsum(covered)[:-1] > 0
            same = np.concatenate([[False], hit[1:] & hit[:-1] & (documents[1:] == documents[:-1])]) if len(hit) else hit
            starts = np.flatnonzero(hit & ~same)
            ends = np.flatnonzero(hit & ~np.append(same[1:], False)) + 1 if len(hit) else starts
            counts = np.bincount(documents[starts], minlength=block.num_rows) if len(starts) else np.zeros(block.num_rows, int)
            base = words.first[documents[starts]] if len(starts) else starts
            spans = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                pa.StructArray.from_arrays(
                    [pa.array(starts - base, pa.int32()), pa.array(ends - base, pa.int32())], names=["start", "end"]
                ),
            )
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(words.counts, pa.int64()),
                    spans,
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                ],
                names=["doc_id", "n_words", "spans", "items"],
            )

    return texts.mapInArrow(search, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {FOUND}")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the rows that hold a passage of ``benchmark``; rows without an id stay."""
    leaks = find_passages(docs, benchmark, window).filter("size(spans) > 0").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti")
