"""Text likelihoods from a hidden Markov language model trained by Baum-Welch.

States emit symbols.  A frequent word is a symbol of its own; any other word
shares a symbol with all words of the same ending, and its share of that
symbol comes from its count.  Each training round adds up expected counts over
all partitions; scoring runs the scaled forward recursion over whole texts, so
a score is the exact log-probability of the word sequence under the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textblocks import Tally, Words, mix, stored, text_blocks

STATES = 8
#: Words with a symbol of their own, and symbols for the endings of the rest.
OWN, ENDINGS = 4096, 256
SYMBOLS = OWN + ENDINGS + 1
#: The last symbol ends every text.
END = OWN + ENDINGS
#: Words whose counts go to every task; the counts of rarer ones are joined.
SHARED_COUNTS = 200_000
SMOOTH = 0.1
#: Longest stretch of a text in training; a longer text is trained on as several.
STRETCH = 256

_LOW = np.uint64(ENDINGS - 1)


def word_ids(words: Words) -> np.ndarray:
    """64-bit ids of words: a hash whose low byte stands for the word's last two bytes."""
    last = words.flat[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.flat[words.ends - 2], 0).astype(np.uint64)
    return (words.hashes() & ~_LOW) | (mix(last | (before << np.uint64(8))) & _LOW)


def word_counts(texts: DataFrame) -> DataFrame:
    """``id`` and ``n`` of every word of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()

        def rows() -> pa.RecordBatch:
            keys, counts = tally.take()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["id", "n"])

        for block in text_blocks(batches):
            tally.add(word_ids(Words(block.column("text"))))
            if tally.full():
                yield rows()
        yield rows()

    return texts.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Counts of the most frequent words, in the order of their ids, and totals of each ending's other words."""

    def __init__(self, rows: list, texts: int, tokens: int, types: int, endings: dict[int, tuple[int, int]]):
        ids = np.array([row["id"] for row in rows], dtype=np.int64).view(np.uint64)
        counts = np.array([row["n"] for row in rows], dtype=np.int64)
        order = np.argsort(ids)
        self.ids, self.counts = ids[order], counts[order]
        rank = np.empty(len(rows), dtype=np.int64)
        rank[order] = np.arange(len(rows))
        self.symbol = OWN + (self.ids & _LOW).astype(np.int64)
        self.symbol[rank[:OWN]] = np.arange(min(OWN, len(rows)))
        self.texts, self.tokens, self.types = texts, tokens, types
        # What the words of an ending weigh together, one never seen among them.
        total = np.array([endings.get(k, (0, 0)) for k in range(ENDINGS)], dtype=np.float64)
        self.weight = total[:, 0] + SMOOTH * (total[:, 1] + 1)
        for row in rows[:OWN]:
            self.weight[row["id"] & (ENDINGS - 1)] -= row["n"] + SMOOTH
        self.weight = np.maximum(self.weight, SMOOTH)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as symbols, with what is known of its words' counts so far and
    the ids of words (``rare``) whose counts are not at hand."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for block in text_blocks(batches):
            words = Words(block.column("text"))
            ids, document = word_ids(words), words.documents()
            at = np.searchsorted(known.ids, ids).clip(max=max(len(known.ids) - 1, 0))
            here = known.ids[at] == ids if len(known.ids) else np.zeros(len(ids), bool)
            symbol = np.where(here, known.symbol[at], OWN + (ids & _LOW).astype(np.int64)) if len(known.ids) else OWN + (ids & _LOW).astype(np.int64)
            logs = np.where(here, np.log10(known.counts[at] + SMOOTH), 0.0) if len(known.ids) else np.zeros(len(ids))
            sharing = symbol >= OWN
            within = np.where(sharing, logs - np.log10(known.weight[np.where(sharing, symbol - OWN, 0)]), 0.0)
            rows = block.num_rows
            add = lambda values: pa.array(np.bincount(document, weights=values, minlength=rows))
            rare = np.flatnonzero(~here)
            rare_ends = np.append(0, np.cumsum(np.bincount(document[rare], minlength=rows)))
            data = pa.py_buffer(symbol.astype("<u2").tobytes())
            symbols = pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer((words.first * 2).astype(np.int32).tobytes()), data])
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("row"), block.column("doc_id"), block.column("training"), pa.array(words.counts, pa.int64()),
                    pa.array(np.bincount(document[here], minlength=rows), pa.int64()), add(logs), add(within), symbols,
                    pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(ids[rare].view(np.int64))),
                ],
                names=ENCODED_NAMES,
            )

    schema = (
        f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, training boolean, n_words long, n_here long, "
        "logs double, within double, symbols binary, rare array<long>"
    )
    return docs.select("row", "doc_id", "training", "text").mapInArrow(code, schema)


ENCODED_NAMES = ["row", "doc_id", "training", "n_words", "n_here", "logs", "within", "symbols", "rare"]


class Model:
    """Start, transition and emission probabilities."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.moves, self.emits = start, moves, emits

    @classmethod
    def guess(cls, seed: int = 7) -> Model:
        """A model whose states differ at random, from which training sets out."""
        rng = np.random.default_rng(seed)
        emits = rng.gamma(1.0, size=(STATES, SYMBOLS))
        moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Model:
        """Probabilities from expected counts, laid out as :meth:`expected` returns them."""
        start, moves, emits = np.split(counts, [STATES, STATES + STATES**2])
        share = lambda table, least: (table + least) / (table + least).sum(axis=-1, keepdims=True)
        emits = emits.reshape(STATES, SYMBOLS)
        # A little of the overall distribution keeps every symbol possible in every state.
        overall = share(emits.sum(axis=0), 0.01)
        return cls(share(start, 0.1), share(moves.reshape(STATES, STATES), 0.1), share(emits, 5 * overall))

    def expected(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Expected counts of starts, moves and emissions over ``sequences`` (forward-backward, scaled)."""
        sequences = sorted(sequences, key=len, reverse=True)
        lengths = np.array([len(s) for s in sequences])
        steps = int(lengths[0])
        live = np.searchsorted(-lengths, -np.arange(steps), side="left")
        symbols = np.zeros((steps, len(sequences)), dtype=np.int64)
        for k, s in enumerate(sequences):
            symbols[: len(s), k] = s
        by_symbol = np.ascontiguousarray(self.emits.T)
        forward = np.zeros((steps, len(sequences), STATES))
        scales = np.ones((steps, len(sequences)))
        for t in range(steps):
            n = live[t]
            now = (forward[t - 1, :n] @ self.moves if t else self.start) * by_symbol[symbols[t, :n]]
            scales[t, :n] = now.sum(axis=1)
            forward[t, :n] = now / scales[t, :n, None]
        backward = np.ones((len(sequences), STATES))
        moves = np.zeros((STATES, STATES))
        for t in range(steps - 1, 0, -1):
            n = live[t]
            ahead = backward[:n] * by_symbol[symbols[t, :n]] / scales[t, :n, None]
            moves += forward[t - 1, :n].T @ ahead
            forward[t, :n] *= backward[:n]
            backward[:n] = ahead @ self.moves.T
        forward[0] *= backward
        used = np.arange(len(sequences)) < live[:, None]
        flat, at = forward[used], symbols[used]
        emits = [np.bincount(at, weights=flat[:, k], minlength=SYMBOLS) for k in range(STATES)]
        return np.concatenate([forward[0].sum(axis=0), (moves * self.moves).ravel(), *emits])

    def log10(self, sequences: list[np.ndarray]) -> np.ndarray:
        """The log10-probability of each sequence, by the scaled forward recursion over its whole length."""
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        lengths = np.array([len(sequences[k]) for k in order])
        joined = np.concatenate([sequences[k] for k in order])
        first = np.cumsum(lengths) - lengths
        by_symbol = np.ascontiguousarray(self.emits.T)
        out, state = np.zeros(len(order)), np.tile(self.start, (len(order), 1))
        for t in range(int(lengths[0])):
            n = int(np.searchsorted(-lengths, -t, side="left"))
            state = (state[:n] @ self.moves if t else state) * by_symbol[joined[first[:n] + t]]
            scale = state.sum(axis=1)
            out[:n] += np.log10(scale)
            state /= scale[:, None]
        result = np.empty(len(order))
        result[order] = out
        return result


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.append(np.frombuffer(x, dtype="<u2"), np.uint16(END)) for x in column.to_pylist()]


def _stretches(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """Training sequences of a batch, some thousands at a time."""
    out = [s[k : k + STRETCH] for s in _sequences(column) for k in range(0, len(s), STRETCH)]
    for k in range(0, len(out), 2048):
        yield out[k : k + 2048]


def train(encoded: DataFrame, rounds: int = 3, warm_up: int = 30, warm_up_texts: int = 1000) -> Model:
    """Baum-Welch over all of ``encoded``; a bounded number of texts first gives the states a shape."""
    model = Model.guess()
    few = encoded.orderBy(F.xxhash64("row"), "row").select("symbols").limit(warm_up_texts).toArrow()["symbols"].combine_chunks()
    if not len(few):
        return model
    early = [part for part in _stretches(few)]
    for _ in range(warm_up):
        model = Model.from_counts(sum(model.expected(part) for part in early))

    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                for part in _stretches(batch.column("symbols")):
                    total = total + shared.value.expected(part)
            if isinstance(total, np.ndarray):
                some = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["entry", "n"])

        sums = encoded.select("symbols").mapInArrow(expect, "entry long, n double").groupBy("entry").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(STATES + STATES**2 + STATES * SYMBOLS)
        counts[sums["entry"]] = sums["n"]
        model = Model.from_counts(counts)
    return model


def score_texts(docs: DataFrame, training: str, rounds: int = 3) -> DataFrame:
    """The log10-probability of each text of ``docs`` under a model learned from the rows where ``training`` holds.

    Words are runs of non-space bytes with A-Z lower-cased; every text ends in
    one more token.  Returns per row ``doc_id``, ``training``, ``n_tokens``,
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (each token by its smoothed count alone) and ``score`` (the
    hidden Markov model).  Null and empty texts are the end token alone.  With
    nothing to learn from, scores rest on smoothing alone.  Other columns are
    ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.expr(training), F.lit(False)).alias("training"), "text")
    learned = rows.filter("training")
    counts = stored(word_counts(learned), "word_counts")
    texts = learned.count()
    words, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    endings = counts.groupBy(F.expr(f"cast(id & {ENDINGS - 1} as int)").alias("ending")).agg(F.sum("n"), F.count("*")).collect()
    top = counts.orderBy(F.desc("n"), "id").limit(SHARED_COUNTS).collect()
    vocabulary = Vocabulary(top, texts, words + texts, types + (texts > 0), {row[0]: (row[1], row[2]) for row in endings})
    encoded = stored(encode(rows, vocabulary), "encoded_texts")
    model = encoded.sparkSession.sparkContext.broadcast(train(encoded.filter("training"), rounds))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = pa.array(model.value.log10(_sequences(batch.column("symbols"))))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in KEPT), scores], names=[*KEPT, "path"])

    doc_id = encoded.schema["doc_id"].dataType.simpleString()
    scored = encoded.select(*KEPT, "symbols").mapInArrow(
        forward, f"row long, doc_id {doc_id}, training boolean, n_words long, n_here long, logs double, within double, path double"
    )
    rare = (
        encoded.select("row", F.explode("rare").alias("id"))
        .join(counts, "id", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("rare_logs"), F.count("n").alias("n_rare"))
    )
    total = float(np.log10(vocabulary.tokens + SMOOTH * (vocabulary.types + 1)))
    end = float(np.log10(texts + SMOOTH))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "training",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_here") + F.coalesce("n_rare", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs + end - (F.col("n_words") + 1) * total).alias("base_score"),
        (F.col("path") + F.col("within") + rare_logs).alias("score"),
    )


KEPT = ["row", "doc_id", "training", "n_words", "n_here", "logs", "within"]
