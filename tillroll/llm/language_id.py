"""Language identification with rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.textblocks import Tally, counted, flat_bytes, mix, stored, text_blocks

UNKNOWN = "und"
#: n-grams of one to this many letters; a space stands for the edge of a word.
LONGEST = 3
#: Entries of a profile, of a language as of a document.
PROFILE = 300
#: Bytes of text whose n-grams a task holds at once; they take a hundred times as much memory.
BLOCK = 1 << 18

_GRAM_BITS = np.uint64(29)

_LETTERS = np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else ord(c) * c.isalpha() for c in map(chr, range(0xD800))], dtype=np.uint32)


def letter_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of a block's texts as 29-bit codes, the document of each,
    and the number of letters of each document.  Letters are lower-cased; all
    else counts as one space."""
    raw, offsets = flat_bytes(column)
    points = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    if len(points) and len(points) != (starts := (raw & 0xC0) != 0x80).sum():
        return _one_by_one(column)
    firsts = np.concatenate([[0], np.cumsum(starts)])[offsets] if len(points) else offsets
    if len(points):
        high = points >= len(_LETTERS)
        letters = _LETTERS[np.where(high, 0, points)]
        for point in counted(points[high])[0]:
            letters[points == point] = point * chr(point).isalpha()
    else:
        letters = points
    documents = np.repeat(np.arange(len(column)), np.diff(firsts))
    n_letters = np.bincount(documents[letters > 0], minlength=len(column))
    # One space before each text, and no two in a row.
    keep = (letters > 0) | np.concatenate([[False], letters[:-1] > 0])
    heads = np.flatnonzero(np.diff(documents, prepend=-1))
    text = np.insert(letters, heads, 0)
    owner = np.insert(documents, heads, documents[heads])
    keep = np.insert(keep, heads, True)
    text, owner = text[keep].astype(np.uint64), owner[keep]
    grams, owners = [text[text > 0]], [owner[text > 0]]
    for size in range(2, LONGEST + 1):
        count = max(len(text) - size + 1, 0)
        code, whole = np.zeros(count, np.uint64), owner[:count] == owner[size - 1 :]
        for k in range(size):
            part = text[k : k + count]
            code = (code << np.uint64(21)) | part
            if 0 < k < size - 1:
                whole &= part > 0
        whole &= code > 0
        grams.append(code[whole] + np.uint64(size << 59))
        owners.append(owner[:count][whole])
    return mix(np.concatenate(grams)) >> (np.uint64(64) - _GRAM_BITS), np.concatenate(owners), n_letters


def _one_by_one(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block that holds broken UTF-8: each text is decoded by itself."""
    texts = [bytes(x or b"").decode("utf-8", "ignore") for x in column.cast(pa.binary()).to_pylist()]
    return letter_grams(pa.array(texts))


def profiles(training: DataFrame, size: int = PROFILE) -> DataFrame:
    """For each ``lang`` of ``training`` its ``size`` most frequent n-grams: ``gram`` and ``place`` from 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        tally = Tally()

        def rows() -> pa.RecordBatch:
            keys, counts = tally.take()
            langs = np.array([*names, ""], dtype=object)[(keys >> _GRAM_BITS).astype(np.int64)]
            gram = (keys & np.uint64((1 << 29) - 1)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(gram), pa.array(counts)], names=["lang", "gram", "n"])

        for block in text_blocks(batches, size=BLOCK):
            lang = np.array([names.setdefault(x, len(names)) for x in block.column("lang").to_pylist()], dtype=np.uint64)
            grams, owner, _ = letter_grams(block.column("text"))
            tally.add((lang[owner] << _GRAM_BITS) | grams)
            if tally.full():
                yield rows()
        yield rows()

    each = training.filter("lang is not null").select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        each.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(order) - 1)
        .filter(F.col("place") < size)
        .select("lang", "gram", "place")
    )


class Profiles:
    """The places of all profiled n-grams, a row for each n-gram and a column for each language."""

    def __init__(self, rows: list, size: int):
        self.langs = sorted({row["lang"] for row in rows})
        column = {lang: k for k, lang in enumerate(self.langs)}
        self.grams, _ = counted(np.array([row["gram"] for row in rows], dtype=np.int64))
        self.places = np.full((len(self.grams) + 1, len(self.langs)), size, dtype=np.int32)
        for row in rows:
            self.places[np.searchsorted(self.grams, row["gram"]), column[row["lang"]]] = row["place"]
        self.size = size

    def distances(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean out-of-place distance of each text to each language, from 0 to 1, and each text's letters."""
        grams, owner, n_letters = letter_grams(column)
        keys, counts = counted((owner.astype(np.uint64) << _GRAM_BITS) | grams)
        # Sorted by document, then frequency, then n-gram.
        rare = np.uint64((1 << 20) - 1) - np.minimum(counts, (1 << 20) - 1).astype(np.uint64)
        low = np.uint64((1 << 29) - 1)
        ranked = np.sort(((keys >> _GRAM_BITS) << np.uint64(49)) | (rare << _GRAM_BITS) | (keys & low))
        documents = (ranked >> np.uint64(49)).astype(np.int64)
        sizes = np.bincount(documents, minlength=len(column))
        place = np.arange(len(ranked)) - (np.cumsum(sizes) - sizes)[documents]
        top = place < self.size
        gram, documents, place = (ranked & low).astype(np.int64)[top], documents[top], place[top]
        row = np.searchsorted(self.grams, gram)
        row[self.grams[row.clip(max=len(self.grams) - 1)] != gram] = len(self.grams)
        theirs = self.places[row]
        apart = np.where(theirs == self.size, self.size, np.abs(theirs - place[:, None]))
        out = np.ones((len(column), len(self.langs)))
        heads = np.flatnonzero(np.diff(documents, prepend=-1))
        if len(heads):
            used = documents[heads]
            out[used] = np.add.reduceat(apart, heads, axis=0) / np.diff(np.append(heads, len(documents)))[:, None] / self.size
        return out, n_letters


def with_languages(batches: Iterator[pa.RecordBatch], known: Profiles) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``lang_pred``, ``score`` and ``n_letters`` of each text."""
    names = np.array([*known.langs, UNKNOWN], dtype=object)
    for block in text_blocks(batches, size=BLOCK):
        if known.langs:
            apart, letters = known.distances(block.column("text"))
            best = np.where(letters > 0, apart.argmin(axis=1), len(known.langs))
            score = np.where(letters > 0, 1 - apart.min(axis=1), 0.0)
        else:
            letters = letter_grams(block.column("text"))[2]
            best, score = np.zeros(block.num_rows, int), np.zeros(block.num_rows)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(letters, pa.int64())],
            names=["doc_id", "lang_pred", "score", "n_letters"],
        )


def identify(docs: DataFrame, training: DataFrame, size: int = PROFILE) -> DataFrame:
    """The language of each text of ``docs``: ``doc_id``, ``lang_pred`` and ``score``.

    A language's profile ranks the ``size`` most frequent n-grams of all
    ``training`` rows with that ``lang``.  A text takes the language whose
    profile has the text's own most frequent n-grams in the nearest places;
    an n-gram missing there counts as ``size`` places off.  ``score`` is 1
    minus the mean distance as a share of ``size``.  Null texts, texts without
    a letter, and all texts if nothing could be learned, are ``und`` with
    score 0.  Ties go to the first language by name.
    """
    return _identified(docs, training, size).drop("n_letters")


def _identified(docs: DataFrame, training: DataFrame, size: int) -> DataFrame:
    """The result of ``identify`` with the number of letters of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(Profiles(profiles(training, size).collect(), size))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return with_languages(batches, shared.value)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, n_letters long"
    return docs.select("doc_id", "text").mapInArrow(predict, schema)


def keep_identified(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` without the texts that have no recognisable language; rows without an id stay.

    A text is recognised if its score reaches half of what is usual (the
    median) among the texts of ``docs`` that are named the same language.  Texts
    without a letter never are.  If ``training`` names no language, nothing can
    be recognised, and all texts with a letter stay.
    """
    found = stored(_identified(docs, training, PROFILE), "languages")
    # One row per learned language.
    usual = found.filter("n_letters > 0").groupBy("lang_pred").agg(F.percentile_approx("score", 0.5).alias("usual"))
    unknown = found.join(F.broadcast(usual), "lang_pred", "left").filter("n_letters = 0 or score < usual / 2").select("doc_id")
    return docs.join(unknown, "doc_id", "left_anti")
