"""The corpus queries over whole tables, column by column, against plain Python."""

import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from tillroll.llm import queries


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def rows_by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards(spark, sf0001, docs):
    found = rows_by_id(queries.document_shards(spark, sf0001))
    slots = {}
    for key, doc in docs.items():
        row, data = found[key], (doc["text"] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 1, crc32(data), "rows", None)
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert found.keys() == docs.keys() and slots.keys() == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def windows(text):
    """Ten-word windows with their places; a shorter text is one window."""
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [tuple(words[k : k + 10]) for k in range(max(1, len(words) - 9))] if words else []


def test_benchmark_leaks(spark, sf0001, docs):
    items = {}
    for item in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect():
        for window in windows(item["text"])[1]:
            items.setdefault(window, set()).add(str(item["item_id"]))
    sizes = {len(window) for window in items}
    found = rows_by_id(queries.benchmark_leaks(spark, sf0001))
    assert found.keys() == docs.keys()
    for key, doc in docs.items():
        words, _ = windows(doc["text"])
        hit, names = set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                here = items.get(tuple(words[k : k + size]))
                if here:
                    hit.update(range(k, k + size))
                    names |= here
        digest = sha256(",".join(sorted(names)).encode()).hexdigest()
        row = found[key]
        got = tuple(row[c] for c in ("n_words", "n_hit", "n_items", "items_sha256", "contaminated"))
        assert got == (len(words), len(hit), len(names), digest, bool(hit)), key


def test_repeated_lines(spark, sf0001, docs):
    found, first = rows_by_id(queries.documents_without_repeated_lines(spark, sf0001)), {}
    assert found.keys() == docs.keys()
    for key in sorted(docs):
        lines = [line.strip(" ") for line in (docs[key]["text"] or "").split("\n") if line.strip(" ")]
        covered = set()
        for k in range(len(lines) - 2):
            doc, place = first.setdefault(tuple(lines[k : k + 3]), (key, k))
            if doc != key or k >= place + 3:
                covered.update((k, k + 1, k + 2))
        left = [line.strip(" ") for line in (found[key]["text"] or "").split("\n") if line.strip(" ")]
        assert found[key]["n_removed"] == len(covered) and left == [line for k, line in enumerate(lines) if k not in covered], key


def test_held_out_languages_and_toxicity(spark, sf0001, docs):
    languages = rows_by_id(queries.document_languages(spark, sf0001))
    toxicity = rows_by_id(queries.toxicity_scores(spark, sf0001))
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    assert languages.keys() == toxicity.keys() == docs.keys()
    right, judged = Counter(), Counter()
    for key, doc in docs.items():
        held_out = crc32(str(key).encode()) % 5 == 0
        assert languages[key]["held_out"] == toxicity[key]["held_out"] == held_out
        assert 0 <= languages[key]["score"] <= 1 and 0 <= toxicity[key]["score"] <= 1
        assert toxicity[key]["predicted"] == (toxicity[key]["score"] >= 0.5)
        if held_out:
            for name, wanted, got in (("lang", doc["lang"], languages[key]["lang_pred"]), ("toxic", labels.get(key), toxicity[key]["predicted"])):
                if wanted is not None:
                    judged[name] += 1
                    right[name] += wanted == got
    assert right["lang"] >= 0.95 * judged["lang"] > 0 and right["toxic"] >= 0.9 * judged["toxic"] > 0
