"""Proposed spellings against a comparison of all pairs."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from tillroll.operators import spellings
from tillroll.operators.spellings import spelling_proposals


def plain(text):
    return re.sub(r"[^\w]+", " ", text.upper()).strip()


def alike(a, b):
    """One letter missing, added, wrong or misplaced: what differs between the common start and end shows it."""
    if re.sub(r"\D", "", a) != re.sub(r"\D", "", b):
        return False
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    return max(len(a), len(b)) <= 1 or a[1:] == b[:-1] or a[:-1] == b[1:]


def test_proposals_are_those_of_all_pairs(spark):
    """Made-up product names with random slips of the pen."""
    rng = random.Random(4)
    names = ["Red Retro Mug", "SET OF 4 CANDLES", "SET OF 6 CANDLES", "Christmas Tree", "tea towel", "ABCD"]
    rows = [name for name in names for _ in range(rng.randrange(5, 9))]
    for _ in range(150):
        text = list(rng.choice(names))
        for _ in range(rng.randrange(1, 3)):
            at = rng.randrange(len(text))
            text[at : at + 1] = rng.choice(([], [rng.choice("ABC -4")], [text[at], "E"], [text[at].swapcase()]))
        rows.append("".join(text))
    rows += ["Chirstmas Tree", "christmas  tree!", ""]
    counts = Counter(rows)
    expected = {}
    for text, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if min(len(plain(text)), len(plain(other))) >= 5 and alike(plain(text), plain(other))]
        if near and min(near)[1] != text:
            expected[text] = (n, min(near)[1], -min(near)[0])
    df = spark.createDataFrame([(text,) for text in [*rows, None]], "name string").repartition(4)
    found = {r["spelling"]: (r["n_rows"], r["proposed"], r["proposed_rows"]) for r in spelling_proposals(df, "name").collect()}
    assert found == expected and found["Chirstmas Tree"][1] == "Christmas Tree" and "SET OF 4 CANDLES" not in found
    assert spelling_proposals(df.limit(0), "name").count() == 0


def test_long_texts_take_little_memory():
    """Thousands of long texts (random letters made up for the test) in one batch."""
    letters = np.random.default_rng(1).integers(65, 91, (3000, 2000), dtype=np.uint8)
    batch = pa.RecordBatch.from_pydict({"place": range(3000), "digits": [0] * 3000, "plain": [row.tobytes().decode() for row in letters]})
    tracemalloc.start()
    n_forms = sum(part.num_rows for part in spellings.shortened(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 3000 * 1900 < n_forms <= 3000 * 2001 and peak < 16 << 20
