"""Nearest neighbours from a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector then belongs to a leaf.
A query visits leaves best bin first: a priority queue holds the nodes seen so
far by the distance of their centres.  How many leaves it visits is found by
trial: for some queries the true neighbours are known, and visits widen until
enough of these are met.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.textblocks import stored

#: Vectors that the tree is fitted on, and queries whose true neighbours set the number of visits.
FITTED, TRIED = 1 << 15, 256
#: Children of a node, and steps of k-means at each node.
BRANCHES, STEPS = 16, 8
#: Vectors that a leaf is meant to hold, and the fewest of the sample.
LEAF_ROWS, LEAF_SAMPLE = 1000, 8
#: Vectors and queries that meet in one group of a task.
VECTORS_EACH, QUERIES_EACH = 4096, 1024
#: Numbers held at once where exact distances are taken.
HELD = 1 << 23


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of doubles, filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices, but for rounding."""
    return np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * (a @ b.T)


class Tree:
    """Nodes with their centres; the root is node 0, and nodes without children are leaves."""

    def __init__(self, points: np.ndarray, leaf_points: int):
        rng = np.random.default_rng(0)
        centres, self.children, open_nodes = [points.mean(axis=0)], [[]], [(0, points)]
        while open_nodes:
            node, own = open_nodes.pop()
            if len(own) <= leaf_points:
                continue
            group, found = _clusters(own, rng)
            if len(found) > 1:
                self.children[node] = list(range(len(centres), len(centres) + len(found)))
                open_nodes += [(child, own[group == k]) for k, child in enumerate(self.children[node])]
                centres += list(found)
                self.children += [[] for _ in found]
        self.centres = np.array(centres)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest child at each node."""
        at = np.zeros(len(vectors), dtype=np.int32)
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            at[rows] = node
            if self.children[node] and len(rows):
                nearest = squares(vectors[rows], self.centres[self.children[node]]).argmin(axis=1)
                open_nodes += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return at

    def visits(self, vectors: np.ndarray, most: int) -> list[list[int]]:
        """The first ``most`` leaves that each vector visits, best bin first."""
        out = []
        for apart in squares(vectors, self.centres):
            queue, leaves = [(0.0, 0)], []
            while queue and len(leaves) < most:
                node = heapq.heappop(queue)[1]
                if not self.children[node]:
                    leaves.append(node)
                for child in self.children[node]:
                    heapq.heappush(queue, (apart[child], child))
            out.append(leaves)
        return out


def _clusters(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """k-means: the cluster of each point, and the centres."""
    centres = np.unique(points[rng.permutation(len(points))[: 4 * BRANCHES]], axis=0)
    centres = centres[rng.permutation(len(centres))[:BRANCHES]]
    for _ in range(STEPS):
        group = squares(points, centres).argmin(axis=1)
        used, group = np.unique(group, return_inverse=True)
        order = np.argsort(group, kind="stable")
        sizes = np.bincount(group)
        centres = np.add.reduceat(points[order], np.cumsum(sizes) - sizes) / sizes[:, None]
    return group, centres


def closest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, comparable: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` nearest vectors with another id: query index, vector index and distance.

    A matrix product singles out who can be among them; their distances are
    then taken from the differences of the vectors.
    """
    found = []
    rows = max(1, HELD // max(1, vectors.size))
    for start in range(0, len(queries), rows):
        part = slice(start, start + rows)
        rough = squares(queries[part], vectors)
        rounding = 1e-12 * (np.abs(rough).max(initial=0) + (queries[part] ** 2).sum(axis=1).max(initial=0))
        rough[(query_ids[part][:, None] == ids) | ~comparable[part]] = np.inf
        limit = np.partition(rough, min(k, rough.shape[1]) - 1, axis=1)[:, min(k, rough.shape[1]) - 1]
        query, vector = np.nonzero((rough <= limit[:, None] + rounding) & np.isfinite(rough))
        distance = np.sqrt(((queries[start + query] - vectors[vector]) ** 2).sum(axis=1))
        order = np.lexsort((ids[vector], distance, query))
        query, vector, distance = query[order], vector[order], distance[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        found.append((start + query[place < k], vector[place < k], distance[place < k]))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97) -> DataFrame:
    """For each query the ``k`` nearest ``vectors`` with another id, by Euclidean distance.

    Both tables have a whole ``vec_id`` and ``embedding``, an array of numbers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    distance in double precision; ties go to the smaller id.  Fewer vectors,
    fewer rows.  Vectors that are null, empty, zero or hold a null, NaN or
    infinity take no part, nor do rows without an id; vectors of different
    lengths aren't compared.

    About ``FITTED`` vectors make the tree.  Visits widen until ``TRIED``
    queries, compared with all vectors, find the share ``recall`` of their true
    neighbours.  Every vector is in a leaf, and a visited leaf is searched
    whole: large leaves, as many copies make them, are split over tasks.
    """
    spark = vectors.sparkSession
    vectors, queries = _usable(vectors), _usable(queries)
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    width = max(size["width"] or 1, queries.agg(F.max(F.size("embedding"))).first()[0] or 1)
    sample = _sample(vectors, size["n"], FITTED)
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = Tree(matrix(sample.column("embedding"), width), max(LEAF_SAMPLE, LEAF_ROWS * len(sample) // size["n"]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.place(matrix(batch.column("embedding"), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.int32())], names=["vec_id", "embedding", "leaf"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = stored(vectors.mapInArrow(place, f"vec_id long, embedding {kind}, leaf int"), "leaves")
    most = _needed_visits(tree, width, placed, _sample(queries, queries.count(), TRIED), k, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                visits = tree.visits(matrix(part.column("embedding"), width), most)
                ids = np.repeat(part.column("query_id").to_numpy(), [len(v) for v in visits])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(visits), pa.int32())], names=["query_id", "leaf"])

    asked = queries.withColumnRenamed("vec_id", "query_id")
    visits = stored(asked.mapInArrow(visit, "query_id long, leaf int"), "leaf_visits")
    # One row per leaf, so small enough for every task.
    parts = (
        placed.groupBy("leaf").agg(F.ceil(F.count("*") / VECTORS_EACH).alias("vector_parts"))
        .join(visits.groupBy("leaf").agg(F.ceil(F.count("*") / QUERIES_EACH).alias("query_parts")), "leaf")
    )
    part_of = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).alias(count[:-1])
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).alias(count[:-1])
    key = ["leaf", "vector_part", "query_part"]
    held = placed.join(F.broadcast(parts), "leaf").select("vec_id", "embedding", "leaf", part_of("vec_id", "vector_parts"), each("query_parts"))
    sent = visits.join(F.broadcast(parts), "leaf").select("query_id", "leaf", part_of("query_id", "query_parts"), each("vector_parts")).join(asked, "query_id")

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        return _nearest_table(own, others, width, k)

    found = held.groupBy(*key).cogroup(sent.select("query_id", "embedding", *key).groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, leaf int, score double")
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    sound = "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return typed.filter(f"{sound} and {finite}")


def _sample(vectors: DataFrame, count: int, most: int) -> pa.Table:
    """About ``most`` rows, chosen by a checksum of their ids; all if there are no more."""
    share = 2.0**64 * min(1.0, most / max(count, 1)) - 2.0**63
    chosen = vectors if count <= most else vectors.filter(F.xxhash64("vec_id", F.lit("sample")) < int(min(share, 2.0**63 - 1024)))
    return _one_batch(chosen.orderBy("vec_id").toArrow())


def _one_batch(table: pa.Table) -> pa.RecordBatch:
    batches = table.combine_chunks().to_batches()
    return batches[0] if batches else pa.RecordBatch.from_pylist([], schema=table.schema)


def _nearest_table(own: pa.Table, others: pa.Table, width: int, k: int) -> pa.Table:
    """The nearest of ``own`` vectors for each of the ``others``, as rows with the vectors' leaf."""
    own, others = _one_batch(own), _one_batch(others)
    ids, query_ids = own.column("vec_id").to_numpy(), others.column("query_id").to_numpy()
    none = np.zeros(0, dtype=np.int64)
    query, vector, distance = none, none, none.astype(np.float64)
    if len(ids) and len(query_ids):
        sizes = [x.column("embedding").value_lengths().to_numpy(zero_copy_only=False) for x in (others, own)]
        comparable = sizes[0][:, None] == sizes[1]
        query, vector, distance = closest(matrix(others.column("embedding"), width), query_ids, matrix(own.column("embedding"), width), ids, comparable, k)
    return pa.table({"query_id": query_ids[query], "vec_id": ids[vector], "leaf": own.column("leaf").take(pa.array(vector)), "score": distance})


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _needed_visits(tree: Tree, width: int, placed: DataFrame, tried: pa.RecordBatch, k: int, recall: float) -> int:
    """The fewest visits with which the tried queries meet the share ``recall`` of their true neighbours."""
    if not tried.num_rows:
        return 1
    asked = pa.Table.from_batches([tried]).rename_columns(["query_id", "embedding"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_EACH):
                found = _nearest_table(pa.Table.from_batches([batch.slice(start, VECTORS_EACH)]), asked, width, k)
                best = pa.concat_tables([best, found]) if best else found
                best = best.sort_by([("query_id", "ascending"), ("score", "ascending"), ("vec_id", "ascending")])
                ids = best["query_id"].to_numpy()
                best = best.filter(pa.array(np.arange(len(ids)) - np.searchsorted(ids, ids) < k))
        if best:
            yield from best.combine_chunks().to_batches()

    true = _ranked(placed.mapInArrow(compare, "query_id long, vec_id long, leaf int, score double"), k).select("query_id", "leaf").toArrow()
    orders = tree.visits(matrix(tried.column("embedding"), width), len(tree.centres))
    turn = {(q, leaf): place for q, leaves in zip(tried.column("vec_id").to_pylist(), orders) for place, leaf in enumerate(leaves, 1)}
    needed = sorted(turn[pair] for pair in zip(true["query_id"].to_pylist(), true["leaf"].to_pylist()))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)] if needed else 1
