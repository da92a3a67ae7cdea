"""Pairs of similar sets that an exact search over their rarest values finds.

All values stand in one order, rare ones first.  Two sets that overlap enough
then share some of the first values of both, so only sets that meet there are
candidates, and none that is similar enough is left out.  What many texts have
in common comes last in that order and seldom brings a pair together.

Where it does, as among texts made from one template, pivots help.  Texts near
one pivot are compared by what sets them apart from it: two similar ones share
most of their own differences, which a template's other texts don't have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textblocks import stored, text_blocks

#: Values that a candidate pair shares among its first ones (all, if similar sets of their sizes share fewer).
SHARED = 6
#: Frequencies come from one document in so many, for so many values at most.  They order the values; any order finds all pairs.
SAMPLED, RANKED = 8, 1 << 19
#: Pivots: the first documents of the largest groups.
PIVOTS = 8

_VALUE_BITS, _ORDER_BITS, _LOW = np.uint64(48), np.uint64(52), np.uint64((1 << 52) - 1)

Cut = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def pairs_between_groups(docs: DataFrame, members: DataFrame, cut: Cut, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ids in different groups, among them all whose sets
    overlap by ``percent`` hundredths or more.

    ``members`` has the ``id`` and ``group`` of the documents to compare, and
    ``cut`` turns texts into their sets of 48-bit values and the sets' sizes.
    For each value, only documents outside its most frequent group are compared
    with all others, so a large group costs no more than its members.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    largest = members.groupBy("group").agg(F.count("*").alias("n"), F.min("id").alias("id")).orderBy(F.desc("n"), "id").limit(PIVOTS).collect()
    chosen = docs.filter(F.col("doc_id").isin([r["id"] for r in largest])).dropDuplicates(["doc_id"]).collect()
    pivots = [(r["doc_id"], cut(pa.array([r["text"]]))[0]) for r in chosen]
    shared = docs.sparkSession.sparkContext.broadcast((*_frequent(docs, cut), pivots))
    spare = 100 - percent

    def first_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, level, pivots = shared.value
        for block in text_blocks(batches):
            for start in range(0, block.num_rows, 4096):
                part = block.slice(start, 4096)
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                values, sizes = cut(part.column("text"))
                order = np.zeros(len(values), np.uint64)
                if len(frequent):
                    at = np.searchsorted(frequent, values).clip(max=len(frequent) - 1)
                    order = np.where(frequent[at] == values, level[at], np.uint64(0))
                owner = np.repeat(np.arange(len(sizes)), sizes)
                keys = np.sort((owner.astype(np.uint64) << _ORDER_BITS) | (order << _VALUE_BITS) | values)
                size, place = sizes[owner], np.arange(len(keys)) - (np.cumsum(sizes) - sizes)[owner]
                near, apart = _nearest_pivot(values, owner, sizes, [pivot for _, pivot in pivots])
                used = 100 * (size - place + SHARED - 1) >= percent * size
                value = (keys[used] & _LOW).view(np.int64)
                yield _rows(value, ids[owner[used]], size[used], place[used], near[owner[used]], -1)
                for k, (pivot_id, pivot) in enumerate(pivots):
                    own = np.flatnonzero(near == k)
                    index = np.full(len(sizes), -1)
                    index[own] = np.arange(len(own))
                    inside = index[owner] >= 0
                    at = np.searchsorted(pivot, values[inside]).clip(max=len(pivot) - 1)
                    common = pivot[at] == values[inside]
                    has = np.zeros((len(own), len(pivot)), dtype=bool)
                    has[index[owner[inside]][common], at[common]] = True
                    lacking, lacked = np.nonzero(~has)
                    # What a text has beyond the pivot is rarer than what it lacks, so it comes first.
                    text = np.concatenate([index[owner[inside]][~common], lacking])
                    value = np.concatenate([(order[inside][~common] << _VALUE_BITS) | values[inside][~common], (np.uint64(15) << _VALUE_BITS) | pivot[lacked]])
                    lack = np.repeat([0, 1], [len(text) - len(lacking), len(lacking)])
                    sorting = np.lexsort((value, lack, text))
                    text, value = text[sorting], value[sorting]
                    counts = np.bincount(text, minlength=len(own))
                    place = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
                    used = percent * place <= spare * sizes[own][text]
                    text, place = text[used], place[used]
                    value = (value[used] | np.uint64((k + 1) << 53)).view(np.int64)
                    yield _rows(value, ids[own][text], sizes[own][text], place, k, apart[own][text])
                    # The texts similar to the pivot itself.
                    linked = own[(100 + percent) * apart[own] <= spare * (sizes[own] + len(pivot))]
                    yield _rows(np.full(len(linked), pivot_id), ids[linked], sizes[linked], -1, k, 0)

    rows = stored(docs.mapInArrow(first_values, "value long, id long, size int, place int, near int, apart int"), "first_values")
    groups_of_pivots = members.select(F.col("id").alias("a"), F.col("group").alias("group_a"))
    to_pivots = rows.filter("place < 0").select(F.col("value").alias("a"), "id").join(members, "id").join(groups_of_pivots, "a").filter("group <> group_a")
    rows = rows.filter("place >= 0")
    repeated = rows.groupBy("value").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("value")
    rows = stored(rows.join(repeated, "value").join(members, "id"), "shared_values")
    homes = (
        rows.groupBy("value", "group").count().groupBy("value").agg(F.max_by("group", "count").alias("home"), F.count("*").alias("groups"))
    )
    rows = rows.join(homes.filter("groups > 1").drop("groups"), "value")
    # A pair of two documents away from home meets once, from the smaller id.  Texts near one pivot meet by their differences only.
    meet = f"""s.value = r.value and s.group <> r.group and (r.group = r.home or s.id < r.id)
        and 100 * least(s.size, r.size) >= {percent} * greatest(s.size, r.size)
        and if(s.apart < 0,
            (s.near < 0 or s.near <> r.near)
                and {100 + percent} * (least(s.size - s.place, r.size - r.place) + {SHARED - 1}) >= {percent} * (s.size + r.size),
            {100 + percent} * (2 * least(s.apart - s.place, r.apart - r.place) - s.apart - r.apart) >= -{spare} * (s.size + r.size))"""
    return (
        rows.filter("group <> home").alias("s")
        .join(rows.alias("r"), F.expr(meet))
        .groupBy(F.expr("least(s.id, r.id)").alias("a"), F.expr("greatest(s.id, r.id)").alias("b"))
        .agg(F.count("*").alias("n"), F.min(F.expr("s.size + r.size")).alias("sizes"), F.max("s.apart").alias("apart"))
        .filter(f"apart >= 0 or n >= {SHARED} or {100 + percent} * n >= {percent} * sizes")
        .select("a", "b")
        .union(to_pivots.select("a", F.col("id").alias("b")))
    )


def _nearest_pivot(values: np.ndarray, owner: np.ndarray, sizes: np.ndarray, pivots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's nearest pivot, or -1 if more than half of both sets differs, and in how many values they differ."""
    near, apart = np.full(len(sizes), -1), np.full(len(sizes), np.iinfo(np.int32).max, dtype=np.int64)
    for k, pivot in enumerate(pivots):
        at = np.searchsorted(pivot, values).clip(max=len(pivot) - 1)
        differing = sizes + len(pivot) - 2 * np.bincount(owner[pivot[at] == values], minlength=len(sizes))
        nearer = (differing < apart) & (2 * differing <= sizes + len(pivot))
        near[nearer], apart[nearer] = k, differing[nearer]
    return near, apart


def _rows(value: np.ndarray, ids: np.ndarray, size: np.ndarray, place, near, apart) -> pa.RecordBatch:
    fill = lambda x: pa.array(np.broadcast_to(x, len(ids)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(value, pa.int64()), pa.array(ids, pa.int64()), *map(fill, (size, place, near, apart))], names=["value", "id", "size", "place", "near", "apart"]
    )


def _frequent(docs: DataFrame, cut: Cut) -> tuple[np.ndarray, np.ndarray]:
    """The values that several sampled documents have, sorted, and the magnitude of their number, up to 15."""

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(cut(block.column("text"))[0].view(np.int64))], names=["value"])

    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    counts = stored(sample.mapInArrow(values, "value long").groupBy("value").count().filter("count > 1"), "value_counts")
    # How many values have each frequency tells from which one on they are few enough.
    least, total = 2, 0
    for count, n in counts.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).toLocalIterator():
        total += n
        if total > RANKED:
            least = count + 1
            break
    top = counts.filter(F.col("count") >= least).toArrow().sort_by("value")
    found, n = (top.column(c).to_numpy() for c in ("value", "count"))
    return found.astype(np.uint64), np.minimum(np.log2(n), 15).astype(np.uint64)
