"""Periodic runs against a plain search on made-up texts."""

import random

import numpy as np

from tillroll.llm.periodic_runs import lyndon_lengths, periodic_runs


def plain_runs(words, least, copies):
    """All runs by trying every period; a period that has a smaller one below it is left out."""
    out = []
    for period in range(1, len(words) // copies + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                end = i + period
                smaller = any(words[start : end - q] == words[start + q : end] for q in range(1, period))
                if end - start >= max(least, copies * period) and not smaller:
                    out.append((start, end - start, period))
                start = i + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def without_repetitions(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_lyndon_words_are_the_longest():
    rng = random.Random(4)
    for _ in range(500):
        text = rng.choices(range(1, rng.choice([3, 4, 6])), k=rng.randrange(1, 30))
        smaller = [next((k for k in range(1, len(text) - i) if text[i + k :] < text[i:]), len(text) - i) for i in range(len(text))]
        assert lyndon_lengths(np.array([0, *text, 0])).tolist() == [0, *smaller, 0]


def test_runs_are_those_of_a_plain_search(spark):
    rng = random.Random(9)
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(6)):
            words += rng.choices("abcdefgh", k=rng.randrange(8))
            words += (rng.choices(["la", "La", "é", "b"], k=rng.randrange(1, 7)) * 30)[: rng.randrange(30)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += [None, "", " \n ", "one", "x " * 5, "x " * 6, "a b c " * 3000, texts[0]]
    table = spark.createDataFrame([(str(k), t, 1) for k, t in enumerate(texts)], "doc_id string, text string, runs int").repartition(3)
    for least, copies in ((6, 4), (2, 2)):
        found = {r["doc_id"]: r for r in periodic_runs(table, least, copies).collect()}
        assert len(found) == len(texts)
        for k, text in enumerate(texts):
            words = (text or "").split()
            runs = plain_runs(words, least, copies) if len(words) < 999 else [(0, len(words), 3)]
            row = found[str(k)]
            assert (row["n_words"], [tuple(r) for r in row["runs"]]) == (len(words), runs), text
            assert row["collapsed"] == without_repetitions(words, runs)


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
