"""Near-duplicate embeddings from dual traversals of cover trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.textblocks import stored

#: Radii of a tree's levels below its root.
RADII = (1.0, 0.5, 0.25, 0.125)
#: Vectors in a block; a pair of blocks is the work of one task.
BLOCK = 4096
#: Regions at the top of the tree; their centres go to every task.
MOST_REGIONS = 256


class Tree:
    """A cover tree over unit vectors: nested levels of centres with halving radii.

    Level 0 is one root; on each further level every centre's points are
    covered by centres within that level's radius, the parent among them; on
    the last level every point stands for itself.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        count = len(points)
        above = [np.zeros(count, dtype=np.int64)]
        for radius in RADII:
            above.append(self._cover(above[-1], radius))
        above.append(np.arange(count))
        self.radius, self.children, self.size = [], [], []
        for level, centre in enumerate(above):
            reach = np.zeros(count)
            apart = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", points, points[centre]), 0))
            apart[centre == np.arange(count)] = 0
            np.maximum.at(reach, centre, apart)
            self.radius.append(reach)
            self.size.append(np.bincount(centre, minlength=count))
            if level:
                nodes = np.flatnonzero(self.size[level])
                parents = above[level - 1][nodes]
                order = np.argsort(parents, kind="stable")
                self.children.append((nodes[order], np.searchsorted(parents[order], np.arange(count + 1))))

    def _cover(self, above: np.ndarray, radius: float) -> np.ndarray:
        least = 1 - radius * radius / 2  # the cosine at that distance
        out = np.full(len(above), -1)
        order = np.argsort(above, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(above[order])) + 1):
            centre = above[group[0]]
            while len(group):
                near = self.points[group] @ self.points[centre] >= least
                near |= group == centre
                out[group[near]] = centre
                group = group[~near]
                centre = group[0] if len(group) else centre
        return out

    def below(self, level: int, node: int) -> np.ndarray:
        nodes, first = self.children[level]
        return nodes[first[node] : first[node + 1]]


def close_pairs(one: Tree, other: Tree, cosine: float, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All pairs with at least ``cosine``, as index lists and a matrix of links between them.

    Node pairs are visited from the roots down; a pair whose centres lie
    further apart than the threshold and both covering radii is left out with
    all below it.
    """
    limit = np.sqrt(2 - 2 * cosine) + 1e-9
    last = len(RADII) + 1
    stack = [(0, 0, 0)]
    while stack:
        level, a, b = stack.pop()
        mine, theirs = one.below(level, a), other.below(level, b)
        level += 1
        for start in range(0, len(mine), rows):
            own = mine[start : start + rows]
            cosines = one.points[own] @ other.points[theirs].T
            single = (one.size[level][own] == 1)[:, None] & (other.size[level][theirs] == 1)
            linked = (cosines >= cosine) & single
            if linked.any():
                yield own, theirs, linked
            if level < last:
                apart = np.sqrt(np.maximum(2 - 2 * cosines, 0))
                open_pairs = ~single & (apart <= limit + one.radius[level][own][:, None] + other.radius[level][theirs])
                stack += [(level, own[i], theirs[j]) for i, j in zip(*np.nonzero(open_pairs))]


def link_block_pair(table: pa.Table, cosine: float) -> pa.Table:
    """Links between the two sides of a block pair: for each vector that has
    any, the weight of its partners and the smallest id it is joined to here."""
    side = table["side"].to_numpy()
    ids, weights = table["entry"].to_numpy(), table["weight"].to_numpy()
    vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), dtype=np.float32).reshape(len(ids), -1).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    here = [np.flatnonzero(side == k) for k in (0, 1)]
    same = not len(here[1])
    trees = [Tree(vectors[own]) for own in here if len(own)]
    here[1] = here[0] if same else here[1]
    partners, label = np.zeros(len(ids), dtype=np.int64), ids.copy()
    if len(here[0]):
        for mine, theirs, linked in close_pairs(trees[0], trees[-1], cosine):
            a, b = here[0][mine], here[1][theirs]
            linked &= a[:, None] != b
            rows, columns = linked.any(axis=1), linked.any(axis=0)
            a, b, linked = a[rows], b[columns], linked[np.ix_(rows, columns)]
            partners[a] += linked @ weights[b]
            if not same:
                partners[b] += weights[a] @ linked
            _join(label, a, b, linked)
    some = partners > 0
    return pa.table({"entry": ids[some], "partners": partners[some], "joined": label[some]})


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray, linked: np.ndarray) -> None:
    """Give linked vectors, and all that shared a label with them, one label: the smallest."""
    far = np.iinfo(np.int64).max
    while len(a):
        own = np.minimum(label[a], np.where(linked, label[b], far).min(axis=1))
        other = np.minimum(label[b], np.where(linked, own[:, None], far).min(axis=0))
        old, new = np.concatenate([label[a], label[b]]), np.concatenate([own, other])
        moved = new < old
        if not moved.any():
            return
        order = np.lexsort((new[moved], old[moved]))
        olds, news = old[moved][order], new[moved][order]
        heads = np.flatnonzero(np.diff(olds, prepend=olds[0] - 1))
        olds, news = olds[heads], news[heads]
        at = np.searchsorted(olds, label).clip(max=len(olds) - 1)
        label[:] = np.where(olds[at] == label, news[at], label)


def near_embeddings(vectors: DataFrame, cosine: float = 0.98, block: int = BLOCK) -> DataFrame:
    """Links between vectors of the same label whose cosine is ``cosine`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns per row
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable) and ``kept`` (whether that is its own).  A
    vector that is null, empty, zero or holds a null, NaN or infinity, or has
    no label or id, links with nothing; so do vectors of different lengths.

    Equal vectors are one entry with a weight.  Entries of a label belong to
    the nearest of at most ``MOST_REGIONS`` centres; pairs of regions are
    compared only if their covering radii let them meet, in blocks of bounded
    size.  In data without clusters nearly all regions can meet: the work then
    grows with the square of a label's entries.
    """
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    sound = F.expr("vec_id is not null and label is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x))")
    typed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"), "label")
    usable = typed.filter(sound).withColumn("norm", F.sqrt(norm)).filter("norm > 0 and norm < double('infinity')").drop("norm")
    entries = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("entry"), F.count("*").alias("weight")), "vector_entries")

    placed, pairs = _regions(entries, np.sqrt(2 - 2 * cosine), block)
    sides = pairs.select("pair", "label", "length", F.col("place_a").alias("place"), F.lit(0).alias("side")).union(
        pairs.filter("place_a <> place_b").select("pair", "label", "length", "place_b", F.lit(1))
    )
    found = stored(
        placed.join(sides, ["label", "length", "place"])
        .select("pair", "side", "entry", "weight", "vector")
        .groupBy("pair")
        .applyInArrow(lambda table: link_block_pair(table, cosine), "entry long, partners long, joined long"),
        "vector_links",
    )
    groups = connected_components(found.select(F.col("entry").alias("a"), F.col("joined").alias("b")))
    partners = found.groupBy("entry").agg(F.sum("partners").alias("partners"))
    by_entry = (
        entries.join(partners, "entry", "left")
        .join(groups.withColumnRenamed("id", "entry"), "entry", "left")
        .select("label", "embedding", (F.coalesce("partners", F.lit(0)) + F.col("weight") - 1).alias("n"), F.coalesce("component", "entry").alias("least"))
    )
    ids = usable.join(by_entry, ["label", "embedding"]).select(F.col("vec_id").alias("id"), "n", "least").dropDuplicates(["id"])
    return (
        vectors.select("vec_id")
        .join(ids, F.col("vec_id").cast("long") == F.col("id"), "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("least", F.col("vec_id").cast("long")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _regions(entries: DataFrame, limit: float, block: int) -> tuple[DataFrame, DataFrame]:
    """Entries with their place in the top of the tree, and the pairs of places that can hold links."""
    sized = entries.withColumn("length", F.size("embedding"))
    largest = sized.groupBy("label", "length").count().agg(F.max("count")).first()[0] or 0
    regions = min(MOST_REGIONS, max(1, -(-largest // block)))
    # A bounded choice of centres serves all labels; it decides the speed only.
    centres = sized.orderBy(F.xxhash64("entry"), "entry").limit(regions).select("embedding").collect()
    centres = [np.array(row["embedding"], dtype=np.float64) for row in centres]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region, apart, data = [], [], []
            for values in batch.column("embedding"):
                vector = values.values.to_numpy(zero_copy_only=False).astype(np.float32)
                unit = vector / np.linalg.norm(vector.astype(np.float64))
                far = [np.linalg.norm(unit - c / np.linalg.norm(c)) if len(c) == len(unit) else 9.0 for c in centres]
                region.append(int(np.argmin(far)))
                apart.append(min(far))
                data.append(vector.tobytes())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("label", "length", "entry", "weight")), pa.array(region, pa.int32()), pa.array(apart, pa.float64()), pa.array(data, pa.binary())],
                names=["label", "length", "entry", "weight", "region", "apart", "vector"],
            )

    label = entries.schema["label"].dataType.simpleString()
    placed = stored(
        sized.select("label", "length", "entry", "weight", "embedding").mapInArrow(
            place, f"label {label}, length int, entry long, weight long, region int, apart double, vector binary"
        ),
        "placed_vectors",
    )
    balls = placed.groupBy("label", "length", "region").agg(F.max("apart").alias("radius"), F.ceil(F.count("*") / block).cast("int").alias("parts"))
    units = [c / np.linalg.norm(c) for c in centres]
    between = [
        (a, b, float(np.linalg.norm(x - y)) if len(x) == len(y) else 0.0) for a, x in enumerate(units) for b, y in enumerate(units) if a <= b
    ]
    gaps = entries.sparkSession.createDataFrame(between or [(0, 0, 0.0)], "region_a int, region_b int, gap double")
    spots = balls.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    place_of = F.struct("region", "part")
    a = spots.select("label", "length", F.col("region").alias("region_a"), F.col("radius").alias("radius_a"), place_of.alias("place_a"))
    b = spots.select("label", "length", F.col("region").alias("region_b"), F.col("radius").alias("radius_b"), place_of.alias("place_b"))
    pairs = (
        a.join(b, ["label", "length"])
        .filter("place_a <= place_b")
        .join(F.broadcast(gaps), ["region_a", "region_b"])
        .filter(F.col("gap") <= F.col("radius_a") + F.col("radius_b") + limit + 1e-6)
        .select("label", "length", "place_a", "place_b", F.struct("label", "length", "place_a", "place_b").alias("pair"))
    )
    parts = balls.select("label", "length", "region", "parts")
    split = placed.join(parts, ["label", "length", "region"]).withColumn(
        "place", F.struct("region", F.pmod(F.xxhash64("entry"), F.col("parts")).cast("int").alias("part"))
    )
    return split, pairs
