"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textblocks import LOWER, counted, flat_bytes, text_blocks

#: Lengths of the n-grams in bytes of lower-cased text; longer ones hold whole short words with their spaces.
SIZES = (4, 5, 6, 7)
BUCKET_BITS = 22


def gram_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size of a block: the bucket of every n-gram, and the document of each."""
    raw, offsets = flat_bytes(column)
    flat = LOWER[raw].astype(np.uint64)
    documents = np.repeat(np.arange(len(column)), np.diff(offsets))
    for size in SIZES:
        count = max(len(flat) - size + 1, 0)
        code = np.full(count, size, dtype=np.uint64)
        for k in range(size):
            code <<= np.uint64(8)
            code |= flat[k : k + count]
        code *= np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(32)
        code *= np.uint64(0xD6E8FEB86659FD93)
        whole = documents[:count] == documents[size - 1 :]
        yield (code >> np.uint64(64 - BUCKET_BITS))[whole].astype(np.int64), documents[:count][whole]


def present(column: pa.Array, slot: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which buckets each document of a block has, as documents and buckets in
    order; with ``slot`` only those that have a number there, as that number."""
    pairs = []
    for bucket, document in gram_buckets(column):
        if slot is not None:
            bucket = slot[bucket]
            some = bucket >= 0
            bucket, document = bucket[some], document[some]
        pairs.append((document << BUCKET_BITS) | bucket)
    found, _ = counted(np.concatenate(pairs))
    return found >> BUCKET_BITS, found & ((1 << BUCKET_BITS) - 1)


class Classifier:
    """Selected buckets, and the weight that each adds to a document's log-odds."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, bias: float):
        self.buckets, self.weights, self.bias = buckets, weights, bias

    def slots(self) -> np.ndarray:
        slot = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
        slot[self.buckets] = np.arange(len(self.buckets))
        return slot


def fit(labelled: DataFrame, features: int = 4096, steps: int = 300, penalty: float = 1e-3) -> Classifier:
    """Learn from ``labelled`` (columns ``text`` and ``toxic``, 0 or 1), a table of bounded size.

    Counts of documents with each n-gram are taken per class on the cluster;
    their log-count ratios scale the features of a logistic regression.  The
    ``features`` n-grams with the clearest difference take part, so the driver
    sees a short list of numbers for each document and no text.  With one
    class or no rows at all the result is the share of toxic rows.
    """
    rows = labelled.filter("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int32)
        for block in text_blocks(batches):
            toxic = block.column("toxic").to_numpy(zero_copy_only=False)
            document, bucket = present(block.column("text"))
            for label in (0, 1):
                total[label] += np.bincount(bucket[toxic[document] == label], minlength=1 << BUCKET_BITS).astype(np.int32)
        some = np.flatnonzero(total.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[0, some]), pa.array(total[1, some])], names=["bucket", "clean", "toxic"])

    sizes = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        share = (toxic + 0.5) / (clean + toxic + 1)
        return Classifier(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    ratio = F.log((F.col("toxic") + 1) / F.lit(toxic + 2)) - F.log((F.col("clean") + 1) / F.lit(clean + 2))
    # How far the toxic count is from what the clean share leads one to expect, in standard deviations.
    expected = (F.col("clean") + F.col("toxic")) * (toxic / (clean + toxic))
    clear = F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1)
    chosen = (
        rows.mapInArrow(count, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .select("bucket", ratio.alias("ratio"), clear.alias("clear"))
        .orderBy(F.desc("clear"), "bucket")
        .limit(features)
        .toPandas()
    )
    model = Classifier(chosen["bucket"].to_numpy(), chosen["ratio"].to_numpy(), 0.0)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = model.slots()
        for block in text_blocks(batches):
            document, found = present(block.column("text"), slot)
            ends = np.searchsorted(document, np.arange(block.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))
            yield pa.RecordBatch.from_arrays([block.column("toxic"), lists], names=["toxic", "found"])

    marked = rows.mapInArrow(mark, "toxic int, found array<int>").toArrow().combine_chunks()
    found = marked["found"].combine_chunks()
    ends = np.append(0, np.cumsum(np.array(found.value_lengths())))
    return _regress(model, np.array(found.flatten()), ends, marked["toxic"].to_numpy().astype(float), steps, penalty)


def _regress(model: Classifier, found: np.ndarray, ends: np.ndarray, toxic: np.ndarray, steps: int, penalty: float) -> Classifier:
    """Logistic regression over scaled presence features, by gradient steps with momentum scaled per weight."""
    document = np.repeat(np.arange(len(toxic)), np.diff(ends))
    scaled = model.weights[found]
    weights, bias = np.zeros(len(model.buckets)), float(np.log(toxic.mean() / (1 - toxic.mean())))
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        odds = np.bincount(document, weights=weights[found] * scaled, minlength=len(toxic)) + bias
        error = 1 / (1 + np.exp(-odds)) - toxic
        slope = np.bincount(found, weights=error[document] * scaled, minlength=len(weights)) / len(toxic) + penalty * weights
        slope = np.append(slope, error.mean())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Classifier(model.buckets, weights * model.weights, float(bias))


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) for each row of ``docs``.

    The whole text counts; null and empty texts get the score of a text in
    which nothing speaks for or against.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        slot = model.slots()
        for block in text_blocks(batches):
            document, found = present(block.column("text"), slot)
            odds = model.bias + np.bincount(document, weights=model.weights[found], minlength=block.num_rows)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))], names=["doc_id", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return docs.select("doc_id", "text").mapInArrow(apply, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> DataFrame:
    """Texts of at most ``rows`` rows of ``labels`` (``doc_id``, ``toxic``), chosen by a hash of the id.

    The bound is what lets the choice go to every task, so that no text moves
    but the chosen ones.
    """
    chosen = labels.filter("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
