"""Repeated passages found with a sparse suffix array.

Only suffixes that begin at minimisers are kept: places chosen by the words
around them, so that two copies of a passage keep the same ones.  Sorted, equal
passages stand side by side; neighbours are compared word by word to the right
and to the left.  Where more suffixes begin alike than are compared, the windows
around them are counted as well, so a crowd hides nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textblocks import Words, runs_of, spread, stored, text_blocks

#: Words whose hash picks a place, and how many neighbouring places compete.
SEED, RIVALS = 8, 32
#: Neighbours on either side that a suffix is compared with.
REACH = 4


def minimisers(hashes: np.ndarray, documents: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places that stand for all windows of ``least`` words, one for each window.

    A window's place is the one among its first ``RIVALS`` whose next ``SEED``
    words hash lowest.  Returns the places and how many words before them their
    windows begin: at most and at least.
    """
    count = len(hashes) - least + 1
    if count <= 0:
        return (np.zeros(0, dtype=np.int64),) * 3
    seeds = runs_of(hashes, SEED)
    # Lowest of each window: halves of doubling width, then two that overlap.
    lowest, width = seeds, 1
    while width * 2 <= RIVALS:
        lowest = np.minimum(lowest[: len(lowest) - width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:count], lowest[RIVALS - width : RIVALS - width + count])
    before = np.zeros(count, dtype=np.int64)
    for k in reversed(range(RIVALS)):
        before[seeds[k : k + count] == lowest] = k
    window = np.flatnonzero(documents[:count] == documents[least - 1 :])
    place = window + before[window]
    heads = np.flatnonzero(np.diff(place, prepend=-1))
    return place[heads], before[window[heads]], before[window[np.append(heads[1:], len(place)) - 1]] if len(heads) else heads


def repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Documents with a passage of ``least`` or more words that stands elsewhere too.

    Returns one row per such row of ``docs``: its ``doc_id``, ``n_repeated``
    (words in repeated passages), ``spans`` (their word ranges, merged, with
    ``first_id``, the smallest id of all that share ``least`` words of it, which
    is the own one for the first copy) and ``later`` (whether any span repeats
    an earlier document).  Words end at white space; A-Z and a-z are alike.  A
    passage may repeat within a document.  Null and short texts and rows
    without an id have no passages.  Ids are whole numbers; rows that share one
    are answered one by one, and repeated rows repeat each other.

    ``least`` must be over ``RIVALS + SEED``: any such passage then holds a
    minimiser in its first ``RIVALS`` words, so ``least - RIVALS + 1`` words
    after it are shared.  Suffixes that share fewer with all others drop out
    before their words are sorted.  Each distinct text is searched once.  A text
    is never split, so a task needs room for the longest one.
    """
    right, left = least - RIVALS + 1, RIVALS - 1
    texts = docs.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), F.col("text").cast("string").alias("text")
    )
    key = ["doc_id", "version"]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = Words(block.column("text"))
            hashes, documents = words.hashes(), words.documents()
            at, most, fewest = minimisers(hashes, documents, least)
            own = documents[at]
            ids = [pa.array(block.column(c).to_numpy()[own]) for c in key]
            heads = np.diff(own, prepend=-1) != 0
            yield pa.RecordBatch.from_arrays(
                [
                    *ids,
                    pa.array(at - words.first[own], pa.int32()),
                    pa.array(runs_of(hashes, right)[at].view(np.int64) if len(at) else at),
                    pa.array(most, pa.int8()),
                    pa.array(fewest, pa.int8()),
                    pa.array(words.counts[own], pa.int32(), mask=~heads),
                ],
                names=[*key, "place", "run", "most", "fewest", "n_words"],
            )

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each suffix with its words to the right and, backwards, to the left, as 4-byte codes."""
        for block in text_blocks(batches):
            words = Words(block.column("text"))
            chosen = block.column("chosen")
            document = np.repeat(np.arange(block.num_rows), chosen.value_lengths().to_numpy(zero_copy_only=False))
            fields = chosen.flatten()
            at = fields.field("place").to_numpy() + words.first[document]
            # Codes are never 0, which stands for what lies beyond the text.
            codes = np.append((words.hashes() >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0))
            after = at[:, None] + np.arange(least)
            before = at[:, None] - 1 - np.arange(left)
            after = np.where(after < words.first[document + 1][:, None], after, -1)
            before = np.where(before >= words.first[document][:, None], before, -1)
            table = codes[np.concatenate([after, before], axis=1)]
            data = pa.Array.from_buffers(pa.binary(table.shape[1] * 4), len(table), [None, pa.py_buffer(table.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [data.cast(pa.binary()), *(pa.array(block.column(c).to_numpy()[document]) for c in key), *(fields.field(c) for c in ("place", "most", "fewest"))],
                names=["suffix", *key, "place", "most", "fewest"],
            )

    picked = stored(texts.mapInArrow(pick, "doc_id long, version long, place int, run long, most tinyint, fewest tinyint, n_words int"), "suffixes")
    # Copies of one text share all their runs at the same places; only what other places share counts.
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in ("version", "place") for f in (F.min, F.max)]
    shared = picked.groupBy("run").agg(*ends).filter("min_version < max_version or min_place < max_place").select("run")
    copies = texts.groupBy(F.md5("text").alias("digest")).agg(F.min(F.struct(*key)).alias("first"), F.count("*").alias("n_copies"))
    firsts = stored(copies.select("first.*", "digest", "n_copies"), "distinct_texts")
    chosen = (
        picked.join(shared, "run")
        .groupBy(*key)
        .agg(F.collect_list(F.struct("place", "most", "fewest")).alias("chosen"))
        .join(firsts.select(*key), key)
    )
    spelled = texts.dropDuplicates(key) if _repeats(texts.select(*key)) else texts
    spelled = spelled.join(chosen, key).mapInArrow(spell, "suffix binary, doc_id long, version long, place int, most tinyint, fewest tinyint")
    order = ["suffix", *key, "place"]
    found_type = "doc_id long, version long, place int, most tinyint, fewest tinyint, start int, end int, first_id long, window long, edge binary"
    compare = lambda batches: _compare(batches, least, left, right)
    found = stored(spelled.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, found_type), "passages")
    # The ends of all sorted stretches meet once more; they are at most 2 * REACH rows for each.
    seams = found.filter("edge is not null").select(F.col("edge").alias("suffix"), *key, "place", "most", "fewest")
    across = seams.coalesce(1).sortWithinPartitions(*order).mapInArrow(compare, found_type)

    crowded = found.filter("window is not null").select("window", *key, "start")
    counted = crowded.groupBy("window").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id")).filter("n > 1").drop("n")
    spans = (
        found.filter("edge is null and window is null")
        .union(across.filter("edge is null and window is null"))
        .select(*key, "start", "end", "first_id")
        .union(crowded.join(counted, "window").select(*key, "start", (F.col("start") + least).alias("end"), "first_id"))
    )
    # A text with copies repeats as a whole.
    whole = picked.filter("n_words is not null").join(firsts.filter("n_copies > 1").select(*key), key)
    spans = spans.union(whole.select(*key, F.lit(0), "n_words", "doc_id"))
    merged = spans.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("start", "end", "first_id"))).alias("spans")).mapInArrow(
        _merge, "doc_id long, version long, spans array<struct<start:int,end:int,first_id:bigint>>"
    )
    by_text = merged.join(firsts, key).select("digest", "spans")
    return texts.select("doc_id", F.md5("text").alias("digest")).join(by_text, "digest").select(
        "doc_id",
        F.expr("aggregate(spans, 0L, (total, s) -> total + s.end - s.start)").alias("n_repeated"),
        F.expr("transform(spans, s -> struct(s.start, s.end, s.first_id))").alias("spans"),
        F.expr("exists(spans, s -> s.first_id < doc_id)").alias("later"),
    )


def _repeats(keys: DataFrame) -> bool:
    return not keys.groupBy(*keys.columns).count().filter("count > 1").isEmpty()


def _compare(batches: Iterator[pa.RecordBatch], least: int, left: int, right: int) -> Iterator[pa.RecordBatch]:
    """What each suffix shares with its neighbours in order, and the windows of those in a crowd.

    A suffix is answered once its neighbours on both sides are at hand, so the
    last rows of a batch wait for the next one.
    """
    names = ("doc_id", "version", "place", "most", "fewest")
    words, fields, done, total = np.zeros((0, least + left), np.uint32), [np.zeros(0, np.int64) for _ in names], 0, 0

    def answer(upto: int, last: bool) -> Iterator[pa.RecordBatch]:
        ids, place = fields[0], fields[2]
        start, end, first = place.copy(), place.copy(), ids.copy()
        crowd = np.zeros(len(ids), dtype=bool)
        for step in range(1, min(REACH, len(ids) - 1) + 1):
            same = (words[step:] == words[:-step]) & (words[step:] != 0)
            after = np.minimum.accumulate(same[:, :least], axis=1).sum(axis=1)
            before = np.minimum.accumulate(same[:, least:], axis=1).sum(axis=1)
            long = np.flatnonzero(after + before >= least)
            for own, other in ((long, long + step), (long + step, long)):
                start[own] = np.minimum(start[own], place[own] - before[long])
                end[own] = np.maximum(end[own], place[own] + after[long])
                first[own] = np.minimum(first[own], ids[other])
            if step == REACH:
                alike = np.flatnonzero(after >= right)
                crowd[alike] = crowd[alike + step] = True
        # Beyond the ends of this stretch a crowd may go on.
        if total == len(ids):
            crowd[:REACH] |= (words[:REACH, :right] == words[0, :right]).all(axis=1)
        if last:
            crowd[-REACH:] |= (words[-REACH:, :right] == words[-1, :right]).all(axis=1)
        some = np.flatnonzero(end > start)
        some = some[(some >= done) & (some < upto)]
        yield _rows(fields, some, start=start[some], end=end[some], first_id=first[some])
        lonely = np.flatnonzero(crowd)
        lonely = lonely[(lonely >= done) & (lonely < upto)]
        around = np.concatenate([words[lonely, least:][:, ::-1], words[lonely, :least]], axis=1).astype(np.uint64)
        before, own = spread(fields[4][lonely], fields[3][lonely] + 1)
        windows = runs_of(around.reshape(-1), least)[own * around.shape[1] + left - before] if len(own) else np.zeros(0, np.uint64)
        yield _rows(fields, lonely[own], start=place[lonely[own]] - before, window=windows.view(np.int64))

    for batch in batches:
        if not batch.num_rows:
            continue
        words = np.vstack([words, np.frombuffer(b"".join(batch.column("suffix").to_pylist()), np.uint32).reshape(-1, least + left)])
        fields = [np.append(old, batch.column(c).to_numpy()) for old, c in zip(fields, names)]
        new = len(words) - batch.num_rows
        edges = np.arange(new, min(len(words), new + max(0, REACH - total)))
        total += batch.num_rows
        yield _rows(fields, edges, edge=words[edges])
        upto = max(done, len(words) - REACH)
        yield from answer(upto, False)
        kept = max(0, upto - REACH)
        words, fields, done = words[kept:], [f[kept:] for f in fields], upto - kept
    if total:
        yield from answer(len(words), True)
        edges = np.arange(len(words) - min(REACH, max(0, total - REACH)), len(words))
        yield _rows(fields, edges, edge=words[edges])


def _rows(fields: list[np.ndarray], at: np.ndarray, start=None, end=None, first_id=None, window=None, edge=None) -> pa.RecordBatch:
    optional = lambda values, kind: pa.nulls(len(at), kind) if values is None else pa.array(values, kind)
    return pa.RecordBatch.from_arrays(
        [
            *(pa.array(f[at], kind) for f, kind in zip(fields, (pa.int64(), pa.int64(), pa.int32(), pa.int8(), pa.int8()))),
            optional(start, pa.int32()),
            optional(end, pa.int32()),
            optional(first_id, pa.int64()),
            optional(window, pa.int64()),
            optional(None if edge is None else [row.tobytes() for row in edge], pa.binary()),
        ],
        names=["doc_id", "version", "place", "most", "fewest", "start", "end", "first_id", "window", "edge"],
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans in order, those that meet or overlap as one with the smallest first id."""
    for batch in batches:
        spans = batch.column("spans")
        text = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy(zero_copy_only=False))
        start, end, first = (spans.flatten().field(c).to_numpy().astype(np.int64) for c in ("start", "end", "first_id"))
        reach = np.maximum.accumulate(end + (text << 32))
        heads = np.flatnonzero(np.append(True, (start + (text << 32))[1:] > reach[:-1])) if len(text) else text
        merged = [start[heads], np.maximum.reduceat(end, heads), np.minimum.reduceat(first, heads)] if len(text) else [start, end, first]
        kinds = [pa.int32(), pa.int32(), pa.int64()]
        values = pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(merged, kinds)], ["start", "end", "first_id"])
        offsets = pa.array(np.searchsorted(text[heads], np.arange(batch.num_rows + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), pa.ListArray.from_arrays(offsets, values)], names=["doc_id", "version", "spans"])
