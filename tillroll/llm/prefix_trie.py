"""The tree of shared beginnings of conversations.

Branched chats repeat the same first turns again and again.  Every distinct
beginning is a node of a tree; it tells what training on each turn once saves.

Conversations are sorted by their turns, so that those with the most turns in
common stand side by side.  Each task joins its stretch of neighbours by
union-find, the longest shared beginnings first; a merge makes a branching
node.  Only beginnings that go on into the next task's stretch stay open.  Their
figures add up over the tasks, so they are merged by a plain aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.textblocks import stored

#: Bytes that stand for a turn in a path.
TURN = 16
#: Ids that are written as one piece of text before they meet the others of their path.
IDS_AT_ONCE = 4096
NO_ENDS = hashlib.sha256(b"").hexdigest()


def ordered_turns(table: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, its ``role`` and ``text`` pairs in the order of ``turn`` (null first,
    then by role and text).  A null role or text is empty.  A conversation is held whole."""
    fields = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = table.groupBy("conv_id").agg(F.sort_array(F.collect_list(fields)).alias("turns"))
    return listed.withColumn("turns", F.expr("transform(turns, t -> struct(t.role as role, t.text as text))"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one on.

    ``conversations`` has a whole ``conv_id`` and ``turns``, an array of
    ``role`` and ``text``.  Rows without an id are left out; null turns, roles
    and texts count as empty; each of several rows with one id counts.

    A node of ``depth`` d stands for the conversations that share its first d
    turns.  Its row has the smallest of their ids (``conv_id``), that of the
    node above (``parent_conv_id``, null for the root), how many they are
    (``n_convs``), the nodes right below (``n_children``), those without nodes
    below in its subtree (``n_leaves``), the characters that its subtree saves
    by keeping every turn once (``saved_chars``), and ``ends_sha256``, a
    checksum of the ids of conversations that end here, in order and joined by commas.
    No conversations, no rows.
    """
    turn = f"left(sha2(concat(length(coalesce(t.role, '')), ':', coalesce(t.role, ''), coalesce(t.text, '')), 256), {2 * TURN})"
    paths = conversations.filter("conv_id is not null").select(
        F.expr(f"coalesce(unhex(array_join(transform(turns, t -> {turn}), '')), x'')").alias("path"),
        F.expr("coalesce(transform(turns, t -> length(coalesce(t.text, ''))), array())").cast("array<int>").alias("sizes"),
        F.col("conv_id").cast("long").alias("conv_id"),
    )
    # Equal conversations may be very many: the first pass spreads them by id, the second meets them as a few long pieces.
    pieces = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        _pieces, "path binary, sizes array<int>, conv_id long, n long, ids string"
    )
    sequences = pieces.repartitionByRange("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        _sequences, "path binary, sizes array<int>, conv_id long, n long, ends string"
    )
    placed = stored(sequences.select(F.spark_partition_id().alias("stretch"), F.monotonically_increasing_id().alias("place"), "*"), "paths")

    # One row per stretch: how many turns it shares with the one before and the one after.
    edges = placed.groupBy("stretch").agg(F.min_by("path", "place").alias("first"), F.max_by("path", "place").alias("last"))
    order = Window.orderBy("stretch")
    beside = edges.select("stretch", "first", "last", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    seams = stored(beside.mapInArrow(_seams, "stretch int, shared_before int, shared_after int"), "seams")

    nodes = stored(
        placed.join(F.broadcast(seams), "stretch").groupBy("stretch").applyInArrow(
            _forest,
            "stretch int, depth long, conv_id long, parent long, n_convs long, n_children long, n_leaves long, saved long, ends string, node binary, above binary",
        ),
        "nodes",
    )
    opened = nodes.filter("node is not null")
    merged = stored(
        opened.groupBy("node").agg(
            F.first("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")),
            F.max("ends").alias("ends"),
            F.first("above").alias("above"),
        ),
        "open_nodes",
    )
    names = merged.select(F.col("node").alias("above"), F.col("conv_id").alias("upper"))
    # The root may have very many children, but each stretch looks up its own copy of it.
    local = opened.select("stretch", F.col("node").alias("above")).join(names, "above")
    figures = ["conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    closed = nodes.filter("node is null").join(local, ["stretch", "above"], "left").withColumn("parent", F.coalesce("parent", "upper"))
    shared = merged.join(names, "above", "left").withColumn("parent", F.col("upper"))
    return closed.select(*figures).union(shared.select(*figures)).select(
        "conv_id",
        "depth",
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_chars"),
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order, up to ``IDS_AT_ONCE`` of a path as one, with their ids as text."""
    for batch in batches:
        paths, ids = batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [i for i, path in enumerate(paths) if i == 0 or path != paths[i - 1]]
        cuts = [i for start, end in zip(starts, [*starts[1:], len(paths)]) for i in range(start, end, IDS_AT_ONCE)]
        ends = [*cuts[1:], len(paths)]
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c).take(pa.array(cuts, pa.int64())) for c in ("path", "sizes", "conv_id")),
                pa.array([end - start for start, end in zip(cuts, ends)], pa.int64()),
                pa.array([",".join(map(str, ids[start:end])) for start, end in zip(cuts, ends)], pa.string()),
            ],
            names=["path", "sizes", "conv_id", "n", "ids"],
        )


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path, from its pieces in order; the checksum takes them up one by one."""
    names = ["path", "sizes", "conv_id", "n", "ends"]
    types = [pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
    row, checksum = None, None
    for batch in batches:
        done = []
        for path, sizes, conv_id, n, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "conv_id", "n", "ids"))):
            if row and row[0] == path:
                row[3] += n
                checksum.update(b"," + ids.encode())
            else:
                if row:
                    done.append([*row, checksum.hexdigest()])
                row, checksum = [path, sizes, conv_id, n], hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], t) for k, t in enumerate(types)], names=names)
    if row:
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip([*row, checksum.hexdigest()], types)], names=names)


def _shared(one: bytes | None, other: bytes | None) -> int:
    """How many first turns two paths share; -1 if there is no other path, so not even the root is shared."""
    if one is None or other is None:
        return -1
    size = min(len(one), len(other))
    if one[:size] == other[:size]:
        return size // TURN
    return next(k for k in range(0, size, TURN) if one[k : k + TURN] != other[k : k + TURN]) // TURN


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, last, before, after = (batch.column(c).to_pylist() for c in ("first", "last", "before", "after"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("stretch"), *(pa.array([_shared(*pair) for pair in zip(*sides)], pa.int32()) for sides in ((before, first), (last, after)))],
            names=["stretch", "shared_before", "shared_after"],
        )


def merge_neighbours(depths: list[int], shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """The branching nodes of sorted paths: first path, last path, depth, node above and merges of each.

    ``depths`` are the paths' lengths and ``shared[i]`` the beginning that path
    i has in common with the one before.  Node i below ``len(depths)`` is path
    i's end.  Pairs of neighbours are joined in descending order of what they
    share; the merge of two components makes a node unless the first one's
    top already has that depth.
    """
    count = len(depths)
    first, last, depth = list(range(count)), list(range(count)), list(depths)
    above, merges = [-1] * count, [0] * count
    root, top = list(range(count)), list(range(count))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    common = shared.tolist()
    for i in (np.argsort(-shared[1:], kind="stable") + 1).tolist():
        a, b = find(i - 1), find(i)
        node, right = top[a], top[b]
        if depth[node] != common[i]:
            node = len(depth)
            first.append(first[top[a]])
            last.append(0)
            depth.append(common[i])
            above.append(-1)
            merges.append(0)
            above[top[a]] = node
        above[right], last[node] = node, last[right]
        merges[node] += 1
        root[b], top[a] = a, node
    return tuple(map(np.array, (first, last, depth, above, merges)))


def _forest(table: pa.Table) -> pa.Table:
    """All nodes of a stretch of sorted paths.

    Sums over a node's paths run from its first to its last one, so they are
    differences of running sums.  A path brings in the nodes that it doesn't
    share with the path before, in whichever stretch that lies; so what several
    stretches know of an open node adds up.
    """
    table = table.sort_by("place").combine_chunks()
    paths = table["path"].to_pylist()
    count = len(paths)
    depths = np.array([len(p) // TURN for p in paths])
    before, after = table["shared_before"][0].as_py(), table["shared_after"][0].as_py()
    shared = np.array([before, *(_shared(a, b) for a, b in zip(paths, paths[1:]))])
    following = np.append(shared[1:], after)
    first, last, depth, above, merges = merge_neighbours(depths.tolist(), shared)

    upto = np.concatenate([[0], np.cumsum(pc.list_flatten(table["sizes"]).to_numpy().astype(np.int64))])
    begin = np.concatenate([[0], np.cumsum(depths)])[:-1]
    chars = lambda path, turns: upto[begin[path] + turns] - upto[begin[path]]
    every = np.arange(count)
    whole = chars(every, depths)
    n, ids = table["n"].to_numpy(), table["conv_id"].to_numpy()
    running = lambda values: np.concatenate([[0], np.cumsum(values)])
    convs, leaves, read = running(n), running(following < depths), running(n * whole)
    brought = whole - chars(every, np.maximum(shared, 0))
    kept = running(brought)
    least = ids.tolist() + [np.iinfo(np.int64).max] * (len(first) - count)
    for node in np.argsort(last - first, kind="stable").tolist():  # narrower nodes lie below wider ones
        if above[node] >= 0:
            least[above[node]] = min(least[above[node]], least[node])
    least = np.array(least)

    # A node stands for every depth between the one above it and its own.
    upper = np.where(above >= 0, depth[above], -1)
    node = np.repeat(np.arange(len(first)), depth - upper)
    d = np.arange(len(node)) - np.repeat(np.cumsum(depth - upper) - (depth - upper), depth - upper) + upper[node] + 1
    parent = np.where(d - 1 > upper[node], node, above[node])
    lo, hi = first[node], last[node] + 1
    outside = np.maximum(d - 1, 0)
    own = whole[lo] - chars(lo, np.maximum(np.maximum(shared[lo], outside), 0))
    total = convs[hi] - convs[lo]
    saved = read[hi] - read[lo] - total * chars(lo, outside) - (kept[hi] - kept[lo]) + brought[lo] - own
    children = np.where(d == depth[node], merges[node], 0) + ((depths[lo] > d) & (shared[lo] <= d))
    is_open = lambda nodes, at: ((first[nodes] == 0) & (at <= before)) | ((last[nodes] == count - 1) & (at <= after))
    opened = is_open(node, d)
    upper_open = (d > 0) & is_open(parent, d - 1)
    left, right = _beginnings(paths[0], before), _beginnings(paths[-1], after)

    def named(which: np.ndarray, nodes: np.ndarray, at: np.ndarray) -> pa.Array:
        out = [None] * len(which)
        for k in np.flatnonzero(which).tolist():
            out[k] = left[at[k]] if first[nodes[k]] == 0 and at[k] <= before else right[at[k]]
        return pa.array(out, pa.binary())

    ends = table["ends"].to_numpy()[lo]
    ends[depths[lo] != d] = None
    return pa.table(
        {
            "stretch": pa.array(np.full(len(d), table["stretch"][0].as_py()), pa.int32()),
            "depth": pa.array(d, pa.int64()),
            "conv_id": pa.array(least[node], pa.int64()),
            "parent": pa.array(least[parent], pa.int64(), mask=upper_open | (d == 0)),
            "n_convs": pa.array(total, pa.int64()),
            "n_children": pa.array(children, pa.int64()),
            "n_leaves": pa.array(leaves[hi] - leaves[lo], pa.int64()),
            "saved": pa.array(saved, pa.int64()),
            "ends": pa.array(ends, pa.string()),
            "node": named(opened, node, d),
            "above": named(upper_open, parent, d - 1),
        }
    )


def _beginnings(path: bytes, turns: int) -> list[bytes]:
    """A name for each beginning of a path of up to ``turns`` turns."""
    checksum = hashlib.sha256()
    names = [checksum.digest()]
    for k in range(0, turns * TURN, TURN):
        checksum.update(path[k : k + TURN])
        names.append(checksum.copy().digest())
    return names
