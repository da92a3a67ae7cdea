"""SentencePiece encoding as a word lattice, and the exact way back to text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.textblocks import mix, spread, text_blocks

SPACE = "▁"
#: Bytes of characters that have no piece stand in the lattice as these private-use characters.
BYTE = 0xF0000
#: Bytes of text whose new words are looked up at once.
BLOCK = 1 << 18
#: Words and pieces that a task remembers from earlier blocks.
WORDS_HELD, PIECES_HELD = 1 << 17, 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SIEVE_BITS = np.uint64(20)


class Pieces:
    """The piece table of a model: hash, id and score of each piece, by length."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        self.text: list[str | int] = []
        scores, usable = [], {}
        for piece in range(model.get_piece_size()):
            text = model.id_to_piece(piece)
            special = model.is_control(piece) or model.is_unknown(piece) or model.is_unused(piece)
            if model.is_byte(piece):
                text = chr(BYTE + int(text[3:-1], 16))
            self.text.append("" if special else text)
            scores.append(model.get_score(piece))
            if not special:
                usable.setdefault(text, piece)
        self.scores = np.array(scores, dtype=np.float64)
        if not (self.scores % 1).any():
            # A model of merges has ranks for scores; by Zipf's law their logarithms stand for probabilities.
            self.scores = -np.log(2 - np.minimum(self.scores, 0))
        known = {text for text in usable if len(text) == 1 and ord(text) < BYTE} - {SPACE}
        self.odd = re.compile(f"[^{re.escape(''.join(sorted(known)))}]")
        self.longest = max(map(len, usable))
        names = list(usable)
        points = np.frombuffer("".join(names).encode("utf-32-le"), dtype=np.uint32)
        lengths = np.array([len(x) for x in names])
        starts = np.cumsum(lengths) - lengths
        self.hashes = substring_hashes(points, starts, lengths)
        order = np.argsort(self.hashes)
        self.hashes, self.ids = self.hashes[order], np.array([usable[x] for x in names])[order]
        self.sieve = np.zeros(1 << int(_SIEVE_BITS), dtype=bool)
        self.sieve[self.hashes >> (np.uint64(64) - _SIEVE_BITS)] = True

    def spell(self, word: str) -> str:
        """A word as the lattice has it: a space mark first, and bytes for characters without a piece."""
        return SPACE + self.odd.sub(lambda m: "".join(chr(BYTE + b) for b in m[0].encode("utf-8", "surrogatepass")), word)


def substring_hashes(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    running, back = _running(points)
    return mix((running[starts + lengths] - running[starts]) * back[starts])


def _running(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    powers = np.full(len(points) + 1, _BASE, dtype=np.uint64)
    back = np.full(len(points) + 1, _INVERSE, dtype=np.uint64)
    powers[0] = back[0] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(back, out=back)
    running = np.zeros(len(points) + 1, dtype=np.uint64)
    np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=running[1:])
    return running, back


def lattice(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The edges of all words: nodes where they begin and end, and their
    pieces; and the first node of each word, with one more at the end.

    All substrings up to the longest piece are laid out and joined to the
    piece table by hash.  A word of n characters has n + 1 nodes.
    """
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    node = np.arange(len(points)) + np.repeat(np.arange(len(words)), lengths)
    running, back = _running(points)
    found = []
    for size in range(1, pieces.longest + 1):
        start = np.flatnonzero(np.arange(len(points) - size + 1) >= first[size - 1 :])
        keys = mix((running[start + size] - running[start]) * back[start])
        likely = pieces.sieve[keys >> (np.uint64(64) - _SIEVE_BITS)]
        start, keys = start[likely], keys[likely]
        at = np.searchsorted(pieces.hashes, keys).clip(max=len(pieces.hashes) - 1)
        same = pieces.hashes[at] == keys
        found.append(np.stack([node[start[same]], node[start[same]] + size, pieces.ids[at[same]]]))
    start, end, piece = np.concatenate(found, axis=1)
    return start, end, piece, np.append(0, np.cumsum(lengths + 1))


def best_paths(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of each word along its best path, one word after another, and where each word's begin.

    The fold over positions takes all words at once: first everything that
    ends after one character, then after two, and so on.
    """
    start, end, piece, nodes = lattice(words, pieces)
    depth = np.arange(nodes[-1]) - np.repeat(nodes[:-1], np.diff(nodes))
    order = np.lexsort((piece, end, depth[end]))
    start, end, piece = start[order], end[order], piece[order]
    score = pieces.scores[piece]
    best, through = np.zeros(nodes[-1]), np.zeros(nodes[-1], dtype=np.int64)
    steps = np.flatnonzero(np.diff(depth[end], prepend=-1, append=-1))
    for low, high in zip(steps[:-1], steps[1:]):
        total = best[start[low:high]] + score[low:high]
        heads = np.flatnonzero(np.diff(end[low:high], prepend=-1))
        most = np.maximum.reduceat(total, heads)
        winner = np.flatnonzero(total == np.repeat(most, np.diff(np.append(heads, high - low))))
        through[end[low + winner]] = low + winner
        best[end[low + heads]] = most

    at, word = nodes[1:] - 1, np.arange(len(words))
    path, owner = [], []
    while len(at):
        edge = through[at]
        path.append(piece[edge])
        owner.append(word)
        more = depth[start[edge]] > 0
        at, word = start[edge][more], word[more]
    owner, path = np.concatenate(owner[::-1]), np.concatenate(path[::-1])
    order = np.argsort(owner, kind="stable")
    return path[order], np.searchsorted(owner[order], np.arange(len(words) + 1))


def with_pieces(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, with the ids of each text's best pieces in ``pieces``."""
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    path, first = np.zeros(0, np.int32), np.zeros(1, np.int64)
    for block in text_blocks(batches, size=BLOCK):
        if len(numbers) > WORDS_HELD or len(path) > PIECES_HELD:
            numbers.clear()
            path, first = path[:0], first[:1]
        known = len(numbers)
        codes = [[] if text is None else [numbers[w] for w in text.split(" ")] for text in block.column("text").to_pylist()]
        ends = np.append(0, np.cumsum([len(c) for c in codes]))
        if len(numbers) > known:
            more, begins = best_paths([pieces.spell(w) for w in islice(numbers, known, None)], pieces)
            path, first = np.append(path, more.astype(np.int32)), np.append(first, begins[1:] + len(path))
        code = np.fromiter(chain.from_iterable(codes), dtype=np.int64, count=ends[-1])
        at, _ = spread(first[code], first[code + 1]) if len(code) else (code, None)
        bounds = np.append(0, np.cumsum(np.diff(first)[code]))[ends] if len(code) else ends
        missing = pa.array(np.append(np.array(block.column("text").is_null()), False))
        offsets = pa.array(bounds.astype(np.int32), mask=np.array(missing))
        found = pa.ListArray.from_arrays(offsets, pa.array(path[at], pa.int32()))
        yield pa.RecordBatch.from_arrays([*block.columns, found], names=[*block.schema.names, "pieces"])


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``pieces``: the ids of the best-scoring pieces of each whole text.

    ``model_path`` is a SentencePiece model file that the driver can read.  As
    that library does, a space is put before the text, and a character without
    a piece becomes its bytes.  Every space begins a word, and the path with
    the highest sum of scores wins in each word, for models of merges too;
    ties go to the larger id.  Null texts have null pieces, empty ones a single
    space.  A column of ``docs`` named ``pieces`` is replaced; all others stay.

    A task works on small blocks of texts and remembers a bounded number of
    words, so a common word is looked up once and memory doesn't grow with the
    texts.  Blocks never leave their task, so nothing is shuffled.
    """
    docs = docs.drop("pieces")
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(model_path))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return with_pieces(batches, shared.value)

    return docs.mapInArrow(split, T.StructType([*docs.schema.fields, T.StructField("pieces", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, model_path: str, into: str = "text") -> DataFrame:
    """``encoded`` with the text of ``pieces`` in column ``into``: exactly what was encoded."""
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces(model_path).text)

    @F.pandas_udf(T.StringType())
    def join(pieces: pd.Series) -> pd.Series:
        text = shared.value
        return pd.Series([None if x is None else plain_text("".join([text[k] for k in x.tolist()])) for x in pieces], dtype=object)

    return encoded.withColumn(into, join("pieces"))


_BYTES = re.compile(f"[{chr(BYTE)}-{chr(BYTE + 255)}]+")


def plain_text(pieces: str) -> str:
    """Text of joined pieces: bytes become characters, marks become spaces, and the space put first goes."""
    spaced = pieces.replace(SPACE, " ")[1:]
    return _BYTES.sub(lambda m: bytes(ord(c) - BYTE for c in m[0]).decode("utf-8", "surrogatepass"), spaced)
