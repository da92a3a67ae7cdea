"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textblocks import stored

#: Links that a task joins at once; their forest is handed on before more are read.
HELD_LINKS = 1 << 21


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has a link.

    ``links`` has columns ``a`` and ``b`` (whole numbers); direction, repeats
    and self-links don't matter.  Returns ``id`` and ``component`` for every id
    in a link.

    Each round has three steps.  Every task joins the links it reads and hands
    on one link per id, to the smallest id found.  Then each id's links from all
    tasks meet, at most one for each task however many links the id had, and
    lead to the smallest of them.  Last, a target that has a smaller target
    itself is replaced by that one, so chains over many tasks halve.  What a
    round found is written to the shared folder.  It ends when every id has one
    target and every target is its own.
    """
    edges = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    while True:
        ends = edges.mapInArrow(_forests, "a long, b long").groupBy("a").agg(F.collect_set("b").alias("ends"))
        least = F.array_min("ends")
        # The id itself goes to the smallest end, and so does every other end.
        sources = F.concat(F.array("a"), F.filter("ends", lambda end: end != least))
        edges = stored(ends.select(F.explode(sources).alias("a"), least.alias("b")).distinct(), "links")
        targets = edges.select("b", F.lit(None).cast("long"), F.lit(True))
        ids = edges.select("a", "b", F.lit(False).alias("aimed")).union(targets).groupBy("a")
        ids = ids.agg(F.min("b").alias("next"), F.max("b").alias("last"), F.max("aimed").alias("aimed"))
        unsettled = stored(ids.filter("next < last or (aimed and next < a)"), "unsettled")
        if unsettled.isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        onward = unsettled.filter("aimed").select(F.col("a").alias("b"), "next")
        edges = edges.join(onward, "b", "left").select("a", F.coalesce("next", "b").alias("b"))


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each id to the smallest one it reaches by the links held, itself included."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(2)]))
        if sum(x.shape[1] for x in held) > HELD_LINKS:
            yield _forest(np.concatenate(held, axis=1))
            held = []
    if held:
        yield _forest(np.concatenate(held, axis=1))


def _forest(links: np.ndarray) -> pa.RecordBatch:
    ids, places = np.unique(links, return_inverse=True)
    a, b = places.reshape(2, -1)
    root = np.arange(len(ids))
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root])], names=["a", "b"])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
