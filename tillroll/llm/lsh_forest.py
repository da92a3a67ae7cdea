"""Near-duplicate documents from an LSH forest over MinHash signatures.

Every document's signature is written in several orders, the trees.  In each
sorted tree a document's neighbours are those it shares the longest prefix
with; how deep that prefix is depends on how crowded the region is, so one
search serves sparse and crowded regions alike.  Neighbours are only
candidates: a link needs the full shingle sets.  The forest finds most links
cheaply; an exact search then finds those that still join separate groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.prefix_join import pairs_between_groups
from tillroll.llm.textblocks import Words, counted, runs_of, stored, text_blocks

#: Values of a signature, trees, and values of a tree's sort key.
SIGNATURE, TREES, DEPTH = 128, 32, 12
#: Neighbours on either side that a document meets in each tree.
REACH = 2
#: A candidate shares so many values at least: unrelated texts rarely do, links do in some tree.
LEAST_DEPTH = 4
#: How far an estimate from SIGNATURE values may lie below the truth: over five standard deviations.
MARGIN = 0.2

_HASH_BITS = np.uint64(48)
_FACTORS = np.random.default_rng(20).integers(1 << 31, size=SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a block, as sorted hashes one text
    after another, and how many each has.  A text of fewer words is one shingle."""
    words = Words(column)
    hashes, counts = words.hashes(), words.counts
    documents = words.documents()
    runs = runs_of(hashes, words_each)
    whole = np.arange(len(runs)) + words_each <= words.first[documents[: len(runs)] + 1]
    values, owners = [runs[whole]], [documents[: len(runs)][whole]]
    for short in range(1, words_each):
        own = np.flatnonzero(counts == short)
        if len(own):
            values.append(runs_of(hashes, short)[words.first[own]])
            owners.append(own)
    owner = np.concatenate(owners).astype(np.uint64)
    keys, _ = counted((owner << _HASH_BITS) | (np.concatenate(values) >> (np.uint64(64) - _HASH_BITS)))
    sizes = np.bincount((keys >> _HASH_BITS).astype(np.int64), minlength=len(column))
    return keys & np.uint64((1 << 48) - 1), sizes


def signatures(docs: DataFrame, words_each: int) -> DataFrame:
    """Per document: ``n_shingles``, two hashes that only equal sets share, and the MinHash signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            values, sizes = shingle_sets(block.column("text"), words_each)
            full = np.flatnonzero(sizes)
            out = np.zeros((block.num_rows, SIGNATURE), dtype=np.uint16)
            sums = np.zeros((2, block.num_rows), dtype=np.uint64)
            if len(full):
                heads = (np.cumsum(sizes) - sizes)[full]
                small = (values >> np.uint64(8)).astype(np.uint32)
                for k, factor in enumerate(_FACTORS):
                    lowest = np.minimum.reduceat(small * factor, heads)
                    out[full, k] = ((lowest * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)
                sums[0, full] = np.add.reduceat(values * values * np.uint64(0x9E3779B97F4A7C15), heads)
                sums[1, full] = np.add.reduceat((values ^ (values >> np.uint64(21))) * np.uint64(0xBF58476D1CE4E5B9), heads)
            data = pa.py_buffer(out.astype(">u2").tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.Array.from_buffers(pa.binary(2 * SIGNATURE), len(out), [None, data]).cast(pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_1", "set_2", "signature"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_1 long, set_2 long, signature binary"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def forest_neighbours(members: DataFrame, reach: int, depth: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` of ids in different groups that stand at most
    ``reach`` places apart in some sorted tree and share at least ``depth``
    values there; and the crowds: each ``id`` with every ``region`` of such a
    prefix that holds more documents than have all met.  ``members`` has doc_id,
    group and signature."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                own = np.frombuffer(b"".join(part.column("signature").to_pylist()), dtype=np.uint16).reshape(-1, SIGNATURE)
                keys = np.zeros((TREES, len(own), DEPTH + 1), dtype=np.uint16)
                for tree in range(TREES):
                    keys[tree, :, 0] = np.array([tree], dtype=">u2").view(np.uint16)[0]
                    keys[tree, :, 1:] = own[:, (np.arange(DEPTH) + tree * SIGNATURE // TREES) % SIGNATURE]
                data = pa.py_buffer(keys.tobytes())
                key = pa.Array.from_buffers(pa.binary(2 * DEPTH + 2), TREES * len(own), [None, data])
                ids, groups = (pa.array(np.tile(part.column(c).to_numpy(zero_copy_only=False), TREES)) for c in ("id", "group"))
                yield pa.RecordBatch.from_arrays([key.cast(pa.binary()), ids, groups], names=["key", "id", "group"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbours within a partition, and its first and last rows to meet those of the next."""
        keys, ends = np.zeros((0, DEPTH + 1), np.uint16), np.zeros((2, 0), np.int64)
        for k, batch in enumerate(batches):
            keys = np.vstack([keys, np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint16).reshape(-1, DEPTH + 1)])
            ends = np.append(ends, [batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "group")], axis=1)
            if k == 0:
                yield _edges(keys[: reach + 1], ends[:, : reach + 1])
            yield from _adjacent(keys[:, : depth + 1], *ends, reach)
            keys, ends = keys[-reach - 1 :], ends[:, -reach - 1 :]
        yield _edges(keys, ends)

    trees = members.select(F.col("doc_id").alias("id"), "group", "signature").mapInArrow(plant, "key binary, id long, group long")
    ordered = trees.repartitionByRange(F.col("key"), F.col("id")).sortWithinPartitions("key", "id")
    schema = "a long, b long, region long, edge binary"
    found = stored(ordered.mapInArrow(pairs, schema), "neighbours")
    # A few rows for each partition: where one ends and the next begins.
    seams = found.filter("edge is not null").select(F.col("edge").alias("key"), F.col("a").alias("id"), F.col("b").alias("group"))
    across = seams.coalesce(1).sortWithinPartitions("key", "id").mapInArrow(pairs, schema)
    both = found.union(across).filter("edge is null")
    return both.filter("region is null").select("a", "b").distinct(), both.filter("region is not null").select(F.col("a").alias("id"), "region")


def _adjacent(prefixes: np.ndarray, ids: np.ndarray, groups: np.ndarray, reach: int) -> Iterator[pa.RecordBatch]:
    branch = np.append(0, np.cumsum((prefixes[1:] != prefixes[:-1]).any(axis=1)))[: len(ids)]
    pairs = []
    for step in range(1, reach + 1):
        first = np.flatnonzero((branch[step:] == branch[:-step]) & (groups[step:] != groups[:-step]))
        pairs.append(np.sort([ids[first], ids[first + step]], axis=0))
    a, b = np.concatenate(pairs, axis=1)
    yield _found(a, b)
    crowded = np.flatnonzero((np.bincount(branch) > reach + 1)[branch]) if len(ids) else ids
    region = runs_of(prefixes[crowded].astype(np.uint64).reshape(-1), prefixes.shape[1])[:: prefixes.shape[1]]
    yield _found(ids[crowded], region=region.view(np.int64))


def _edges(keys: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return _found(*ends, edge=pa.array([key.tobytes() for key in keys], pa.binary()))


def _found(a: np.ndarray, b=None, region=None, edge=None) -> pa.RecordBatch:
    columns = [pa.nulls(len(a), kind) if x is None else pa.array(x, kind) for x, kind in ((b, pa.int64()), (region, pa.int64()), (edge, pa.binary()))]
    return pa.RecordBatch.from_arrays([pa.array(a), *columns], names=["a", "b", "region", "edge"])


def likely_pairs(pairs: DataFrame, side: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` that may be ``similarity`` alike, with ``alike``, the share of equal values in their signatures.

    ``side`` has doc_id, n_shingles and signature.  One Python step compares and
    filters: a filter on a UDF's result would run the UDF twice, in twice as
    many Python workers.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, SIGNATURE) for c in ("s_a", "s_b"))
            alike = (first == second).mean(axis=1)
            near = pa.array(alike >= similarity - MARGIN)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike)], names=["a", "b", "alike"]).filter(near)

    return (
        pairs.join(side.toDF("a", "n_a", "s_a"), "a")
        .join(side.toDF("b", "n_b", "s_b"), "b")
        .filter(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-9)
        .select("a", "b", "s_a", "s_b")
        .mapInArrow(compare, "a long, b long, alike double")
    )


def near_duplicates(docs: DataFrame, words_each: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``similarity`` or more.

    Returns per row of ``docs``: ``doc_id`` (a whole number), ``n_shingles``
    (distinct runs of ``words_each`` lower-cased words; a shorter text counts
    as one), ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether it is the row's own).  Null, empty and blank texts have
    no shingles, link with nothing and are kept, as are rows without an id,
    whose component is null.  Other columns are ignored.

    Equal sets are one entry of the forest, so copies cost nothing there.  For
    each entry the likeliest neighbour is confirmed on the full sets first;
    then all further neighbours that would join separate groups.  In a crowd,
    the few texts that an entry is linked with need not stand next to it.  So
    where a region of the forest holds more entries than have all met, and not
    all of one group, those that share some of their rarest shingles are
    compared last.  That search leaves out no link between them.
    """
    signed = stored(signatures(docs, words_each), "signatures")
    usable = signed.filter("n_shingles > 0 and doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))
    same_set = ["n_shingles", "set_1", "set_2"]
    classes = stored(usable.groupBy(*same_set).agg(F.min("doc_id").alias("entry")), "classes")
    entries = usable.join(classes.select(F.col("entry").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    side = entries.select("doc_id", "n_shingles", "signature")

    neighbours, crowds = forest_neighbours(side.withColumn("group", F.col("doc_id")), REACH, LEAST_DEPTH)
    near = stored(likely_pairs(neighbours, side, similarity), "likely_pairs")
    ids = near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct()
    sets = stored(_sets(_of(docs, ids), words_each), "shingle_sets")

    ends = near.select("a", "b", "alike", F.explode(F.array("a", "b")).alias("id"))
    best = ends.groupBy("id").agg(F.max(F.struct("alike", "a", "b")).alias("best")).select("best.a", "best.b").distinct()
    links = stored(_confirm(near.join(best, ["a", "b"], "left_semi"), sets, similarity), "links_first")
    groups = connected_components(links)
    rest = (
        near.join(best, ["a", "b"], "left_anti")
        .join(groups.toDF("a", "group_a"), "a", "left")
        .join(groups.toDF("b", "group_b"), "b", "left")
        .filter("coalesce(group_a, a) <> coalesce(group_b, b)")
    )
    groups = connected_components(groups.toDF("a", "b").union(_confirm(rest, sets, similarity)))

    members = classes.join(groups.toDF("entry", "group"), "entry", "left").select(F.col("entry").alias("id"), F.coalesce("group", "entry").alias("group"))
    placed = crowds.join(members, "id")
    mixed = placed.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("region")
    members = stored(placed.join(mixed, "region").select("id", "group").distinct(), "crowded")
    texts = _of(docs, members.select(F.col("id").alias("doc_id")))
    between = pairs_between_groups(stored(texts, "crowded_texts"), members, lambda texts: shingle_sets(texts, words_each), round(similarity * 100))
    between = stored(between, "pairs_between_groups")
    ids = between.select(F.col("a").alias("doc_id")).union(between.select("b")).distinct()
    sets = stored(_sets(_of(docs, ids), words_each), "shingle_sets")
    groups = connected_components(groups.toDF("a", "b").union(_confirm(between, sets, similarity)))

    entry_groups = classes.join(groups.toDF("entry", "component"), "entry", "left").select(
        *same_set, F.coalesce("component", "entry").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", F.col("doc_id").cast("long")))
    return (
        signed.join(entry_groups, same_set, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of some ids, which grow with the corpus: they are never sent to every task."""
    return docs.select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left_semi")


def _sets(docs: DataFrame, words_each: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            values, sizes = shingle_sets(block.column("text"), words_each)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))],
                names=["id", "shingles"],
            )

    return docs.mapInArrow(cut, "id long, shingles array<long>").dropDuplicates(["id"])


def _confirm(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` whose full sets are similar enough; whole numbers decide, in hundredths."""
    percent = round(similarity * 100)
    return (
        pairs.select("a", "b")
        .join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .withColumn("both", F.size(F.array_intersect("set_a", "set_b")))
        .filter(F.expr(f"100 * both >= {percent} * (size(set_a) + size(set_b) - both)"))
        .select("a", "b")
    )


def drop_near_duplicates(docs: DataFrame, words_each: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id."""
    copies = near_duplicates(docs, words_each, similarity).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
