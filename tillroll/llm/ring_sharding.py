"""Shards from a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Places on the ring.  Keys are counted per place, so this bounds what the driver sees of any corpus.
PLACES = 1 << 16


def virtual_nodes(shards: int, per_shard: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all virtual nodes in clockwise order, and the shard of each; they don't depend on the data."""
    nodes = sorted(
        (int.from_bytes(hashlib.sha256(f"{shard}/{k}".encode()).digest()[:8], "big") % PLACES, shard, k)
        for shard in range(shards)
        for k in range(per_shard)
    )
    return np.array([n[0] for n in nodes]), np.array([n[1] for n in nodes])


def share_out(counts: np.ndarray, capacity: np.ndarray, per_shard: int) -> pd.DataFrame:
    """Where the keys of each place go.

    Keys are offered to the next node clockwise.  A full shard takes no more:
    the rest continue to the node after that, until all have a shard.  Returns
    ranges of keys of a place (``place``, ``low``, ``high``) with their
    ``shard`` and the ``slot`` of the first.
    """
    at, shard_of = virtual_nodes(len(capacity), per_shard)
    free = capacity.astype(np.int64).copy()
    used = np.zeros(len(capacity), dtype=np.int64)
    place = np.flatnonzero(counts)
    low, left = np.zeros(len(place), dtype=np.int64), counts[place].astype(np.int64)
    node = np.searchsorted(at, place) % len(at)
    parts = []
    while len(place):
        shard = shard_of[node]
        order = np.lexsort((place, shard))
        place, low, left, node, shard = (x[order] for x in (place, low, left, node, shard))
        before = np.cumsum(left) - left
        heads = np.searchsorted(shard, np.arange(len(capacity)))
        before -= before[heads.clip(max=len(place) - 1)][shard]
        taken = np.clip(free[shard] - before, 0, left)
        some = taken > 0
        parts.append(
            pd.DataFrame({"place": place, "low": low, "high": low + taken, "shard": shard, "slot": used[shard] + before})[some]
        )
        got = np.bincount(shard, weights=taken, minlength=len(capacity)).astype(np.int64)
        free, used = free - got, used + got
        rest = taken < left
        place, low, left, node = place[rest], (low + taken)[rest], (left - taken)[rest], (node[rest] + 1) % len(at)
    columns = ["place", "low", "high", "shard", "slot"]
    return pd.concat(parts)[columns] if parts else pd.DataFrame({c: np.zeros(0, np.int64) for c in columns})


def assign_shards(docs: DataFrame, shards: int = 16, per_shard: int = 128, slack: float = 0.0) -> DataFrame:
    """``shard``, ``slot`` and ``home_shard`` for each row of ``docs``.

    A document's id puts it at one of 65,536 places of a ring; it belongs to
    the next virtual node clockwise (``home_shard``).  No shard holds more than
    ``1 + slack`` times its even share: what a full shard can't take continues
    clockwise (``shard``).  With ``slack`` 0 the shards' row counts differ by
    one at most.  Slots number a shard's rows from 0 without gaps.

    Only the number of keys at each place goes to the driver, and the table of
    ranges that comes back is as small.  Null ids share one place; rows with
    the same id are told apart by all their columns.  An empty table gives no
    rows.  Columns of ``docs`` that bear the new names are replaced.
    """
    docs = docs.drop("shard", "slot", "home_shard")
    keyed = docs.withColumn("__place", F.pmod(F.xxhash64("doc_id"), F.lit(PLACES)).cast("int"))
    counts = np.zeros(PLACES, dtype=np.int64)
    for place, n in keyed.groupBy("__place").count().collect():
        counts[place] = n
    total = int(counts.sum())
    capacity = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    if slack:
        capacity = np.maximum(capacity, int(np.ceil(total / shards * (1 + slack))))
    ranges = share_out(counts, capacity, per_shard)
    at, shard_of = virtual_nodes(shards, per_shard)
    ranges["home"] = shard_of[np.searchsorted(at, ranges["place"]) % len(at)]

    spark = docs.sparkSession
    table = spark.createDataFrame(
        ranges.astype("int64"), "`__at` long, `__low` long, `__high` long, shard long, `__slot` long, home_shard long"
    )
    order = Window.partitionBy("__place").orderBy("doc_id", *[c for c in docs.columns if c != "doc_id"])
    ranked = keyed.withColumn("__rank", F.row_number().over(order) - 1)
    return ranked.join(F.broadcast(table), F.expr("`__place` = `__at` and `__rank` >= `__low` and `__rank` < `__high`")).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.col("shard").cast("int").alias("shard"),
        (F.col("__slot") + F.col("__rank") - F.col("__low")).alias("slot"),
        F.col("home_shard").cast("int").alias("home_shard"),
    )
