"""The corpus operators against brute force on small made-up texts, odd rows among them."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (
    cover_tree,
    decontamination,
    language_id,
    line_dedup,
    lsh_forest,
    markov_model,
    piece_lattice,
    ring_sharding,
    suffix_passages,
    toxicity,
)
from tillroll.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, shard int"


def sentence(rng, n, size=4000):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, and null, empty, blank and one-word rows."""
    rng = random.Random(3)
    out = [sentence(rng, rng.randrange(60, 200)) for _ in range(60)]
    for k in range(12):
        words = out[k].split()
        for _ in range(1 + k // 2):
            words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    passage = sentence(rng, 70)
    out += [f"{sentence(rng, 30)} {passage} {sentence(rng, 25)}" for _ in range(5)]
    out += [out[0], out[0], None, "", " \n ", "one", "One", "été\tnaïve  x"]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "en", 1) for k, t in enumerate(texts)], DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def tokens(text):
    return (text or "").lower().split()


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 3), (7, 5), (8, 9)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(3, 3), (4, 3), (5, 3), (7, 3), (8, 8), (9, 8)}
    assert connected_components(links.limit(0)).count() == 0


@pytest.fixture
def one_task_each(spark):
    """Every file and every shuffle partition is a task of its own, as with large tables."""
    one_each = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.openCostInBytes": "1g", "spark.sql.shuffle.partitions": "4"}
    before = {key: spark.conf.get(key) for key in one_each}
    for key, value in one_each.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_components_of_chains_over_many_tasks(spark, one_task_each):
    rng = random.Random(5)
    names = rng.sample(range(1000), 90)
    chains = [names[k : k + 30] for k in range(0, 90, 30)]
    links = [link for chain in chains for link in zip(chain, chain[1:])]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    assert sorted(map(tuple, found)) == sorted((k, min(chain)) for chain in chains for k in chain)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_are_those_of_all_pairs(docs, texts, nothing, size):
    sets = [{tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if (w := tokens(t)) else set() for t in texts]
    least = list(range(len(texts)))
    for _ in range(len(texts)):
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = {r["doc_id"]: r for r in lsh_forest.near_duplicates(docs, size).collect()}
    assert [found[k]["component_id"] for k in range(len(texts))] == least
    assert [found[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    kept = lsh_forest.drop_near_duplicates(docs, size)
    assert kept.columns == docs.columns and kept.count() == len(set(least))
    assert lsh_forest.near_duplicates(nothing).count() == 0


def test_near_duplicates_in_a_crowd(spark):
    """Made-up texts that are almost similar enough to each other, and a few that are."""
    shared = [f"t{k}" for k in range(174)]
    own = [[f"o{k}x{i}" for i in range(26)] for k in range(1500)]
    for k in range(0, 60, 2):
        own[k + 1][:6] = own[k][:6]
    crowd = spark.createDataFrame([(k, " ".join(shared + words)) for k, words in enumerate(own)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in lsh_forest.near_duplicates(crowd.repartition(4), 1).collect()}
    assert found == {k: k - k % 2 if k < 60 else k for k in range(1500)}


def test_signatures_are_compared_in_one_python_step(docs, monkeypatch):
    plans, stored = {}, lsh_forest.stored

    def recorded(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(lsh_forest, "stored", recorded)
    lsh_forest.near_duplicates(docs)
    # The other step finds neighbours across partitions of the sorted trees.
    assert len(re.findall("MapInArrow|ArrowEvalPython", plans["likely_pairs"])) == 2


def test_repeated_passages_are_all_found(docs, texts, nothing):
    seen = {}
    for k, t in enumerate(texts):
        w = tokens(t)
        for i in range(len(w) - 49):
            seen.setdefault(tuple(w[i : i + 50]), []).append((k, i))
    true = {}
    for places in seen.values():
        if len(places) > 1:
            for k, i in places:
                true.setdefault(k, set()).update(range(i, i + 50))
    found = {r["doc_id"]: {i for s in r["spans"] for i in range(s["start"], s["end"])} for r in suffix_passages.repeated_passages(docs).collect()}
    assert found == true
    assert suffix_passages.repeated_passages(nothing).count() == 0


def repeated_words(spark, texts, parts=4):
    """For each text the words in repeated passages, as found and by a plain search."""
    seen = {}
    for k, t in enumerate(texts):
        w = tokens(t)
        for i in range(len(w) - 49):
            seen.setdefault(tuple(w[i : i + 50]), []).append((k, i))
    true = {}
    for places in seen.values():
        if len(places) > 1:
            for k, i in places:
                true.setdefault(k, {}).update(dict.fromkeys(range(i, i + 50)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(parts)
    found = {r["doc_id"]: {i for s in r["spans"] for i in range(s["start"], s["end"])} for r in suffix_passages.repeated_passages(table).collect()}
    return found, {k: set(words) for k, words in true.items()}


def test_short_shared_passages_do_not_count(spark):
    rng = random.Random(12)
    shared = sentence(rng, 45)
    texts = [f"{sentence(rng, 60)} {shared} {sentence(rng, 60)}" for _ in range(2)]
    assert repeated_words(spark, texts) == ({}, {})


def test_passages_are_found_in_a_crowd(spark, one_task_each):
    """Pairs share fifty words or more, and many other texts share 45 of those."""
    rng = random.Random(13)
    shared = sentence(rng, 45)
    texts = [f"{sentence(rng, 40)} {shared} {sentence(rng, 40)}" for _ in range(300)]
    for k in range(20):
        before, after = sentence(rng, k % 7), sentence(rng, 7 - k % 7)
        texts += [f"{sentence(rng, 40)} {before} {shared} {after} {sentence(rng, 40)}" for _ in range(2)]
    found, true = repeated_words(spark, texts)
    assert found == true and len(true) == 40


def test_rows_that_share_an_id(spark):
    rng = random.Random(14)
    passage = sentence(rng, 60)
    rows = [(1, f"{sentence(rng, 40)} {passage}"), (1, f"{passage} {sentence(rng, 90)}"), (1, sentence(rng, 80)), (2, passage), (2, passage), (None, passage)]
    found = suffix_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], [tuple(s) for s in r["spans"]], r["later"]) for r in found) == [
        (1, [(0, 60, 1)], False), (1, [(40, 100, 1)], False), (2, [(0, 60, 1)], True), (2, [(0, 60, 1)], True),
    ]


def test_all_later_copies_name_the_first(spark):
    rng = random.Random(8)
    passage = sentence(rng, 60)
    rows = [(k, f"{sentence(rng, 40)} {passage} {sentence(rng, 40)}") for k in range(600)]
    found = suffix_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {(r["doc_id"], r["later"], *(s["first_id"] for s in r["spans"])) for r in found} == {(k, k > 0, 0) for k in range(600)}


def test_benchmark_passages(spark, docs, texts, nothing):
    bench = [("a", " ".join(texts[3].split()[10:25]).upper()), ("b", "not anywhere at all"), ("c", "ONE"), ("d", None), ("a", ""), (None, "one")]
    items = spark.createDataFrame(bench, "item_id string, text string")
    for at_once in (1000, 3):
        found = {r["doc_id"]: r for r in decontamination.find_passages(docs, items, phrases_at_once=at_once).collect()}
        hits = {k: ([tuple(s) for s in r["spans"]], r["items"]) for k, r in found.items() if r["spans"]}
        assert len(found) == len(texts) and hits[3] == ([(10, 25)], ["a"])
        assert hits[texts.index("one")] == hits[texts.index("One")] == ([(0, 1)], ["c"])
    swapped = texts[3].split()[10:25]
    swapped[4], swapped[5] = swapped[5], swapped[4]
    near = spark.createDataFrame([("s", " ".join(swapped))], "item_id string, text string")
    count = lambda slop: decontamination.find_passages(docs, near, 15, slop).filter("size(spans) > 0 and doc_id = 3").count()
    assert (count(0), count(1)) == (0, 1)
    assert decontamination.find_passages(docs, items.limit(0)).filter("size(spans) > 0").count() == 0
    assert decontamination.drop_contaminated(nothing, items).count() == 0


def test_repeated_lines(spark, nothing):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\n\nb \nc\nd\ny"), (3, "a\nb"), (4, None), (5, ""), (None, "a\nb\nc"), (6, "p\nq\nr\np\nq\nr")]
    table = spark.createDataFrame([(i, t, "en", 1) for i, t in rows if i], DOCS)
    cut = line_dedup.remove_repeated_lines(table, "n")
    assert {r["doc_id"]: (r["text"], r["n"]) for r in cut.collect()} == {
        1: ("a\nb\nc\nd", 0), 2: ("x\ny", 4), 3: ("a\nb", 0), 4: (None, 0), 5: ("", 0), 6: ("p\nq\nr", 3),
    }
    assert cut.columns == [*table.columns, "n"]
    with_null = spark.createDataFrame([(i, t, "en", 1) for i, t in rows], DOCS)
    assert line_dedup.remove_repeated_lines(with_null).count() == len(rows)
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_shards_are_even_and_mostly_at_home(spark, nothing):
    rows = ring_sharding.assign_shards(spark.range(5003).select(F.col("id").alias("doc_id"), F.lit(9).alias("shard")), 16).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == 5003 and {len(s) for s in slots.values()} == {312, 313}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(r["shard"] != r["home_shard"] for r in rows) < 0.2 * len(rows)
    same = spark.range(40).select(F.lit(None).cast("long").alias("doc_id"))
    assert ring_sharding.assign_shards(same, 4).groupBy("shard").count().filter("count = 10").count() == 4
    assert ring_sharding.assign_shards(nothing).count() == 0


def test_embeddings(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(80, 16))
    near = [base[k % 20] + rng.normal(size=16) * s for k, s in enumerate(np.linspace(0, 0.4, 60))]
    data = [*base, *near, base[0], np.zeros(16), np.full(16, np.nan)]
    data = [np.float32(v).tolist() for v in data] + [None, [], [None] * 16, [1.0]]
    rows = [(k, v, None if k == 5 else k % 2 if k < 80 else (k - 80) % 20 % 2) for k, v in enumerate(data)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    ok = [k for k, v, label in rows if label is not None and v and len(v) == 16 and None not in v and 0 < np.linalg.norm(v)]
    links = {k: set() for k, _, _ in rows}
    for a in ok:
        for b in ok:
            x, y = np.array(rows[a][1], float), np.array(rows[b][1], float)
            if a != b and rows[a][2] == rows[b][2] and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                links[a].add(b)
    least = {k: k for k in links}
    for _ in links:
        for a, others in links.items():
            least[a] = min([least[a], *(least[b] for b in others)])
    for block in (4096, 9):
        found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in cover_tree.near_embeddings(table, block=block).collect()}
        assert found == {k: (len(links[k]), least[k]) for k in links}
    assert cover_tree.near_embeddings(table.limit(0)).count() == 0


def test_pieces_decode_to_the_text(spark, docs, nothing):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = ["  two  spaces ", "▁mark", "line\nbreak\ttab", "\U0001f600\U000f0041", "a" * 5000]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + k, t) for k, t in enumerate(odd)], "doc_id long, text string"))
    back = piece_lattice.decode(piece_lattice.encode(table, model), model, "back")
    assert back.filter("not (back <=> text) or (pieces is null) <> (text is null)").count() == 0
    assert piece_lattice.encode(nothing, model).count() == 0


def test_whole_pipeline(spark, sf0001, tmp_path):
    """Random letters, a copy and a benchmark passage are taken out of given documents; the other texts come back from their pieces."""
    given = spark.read.parquet(f"{sf0001}/documents.parquet").filter("doc_id < 60 and length(text) > 300").limit(30)
    rng = random.Random(3)
    first = given.orderBy("doc_id").first()
    noise = " ".join("".join(rng.choices("qxzjvwk0123456789", k=6)) for _ in range(80))
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").filter("size(split(text, ' ')) > 12").first()["text"]
    extra = [(901, noise), (902, first["text"]), (903, f"{sentence(rng, 5)} {item}")]
    rows = [first.asDict() | {"doc_id": k, "text": text, "lang": None} for k, text in extra]
    given.union(spark.createDataFrame(rows, given.schema)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{sf0001}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 901 not in out and 903 not in out and len(out) > 10
    assert 902 not in out or len(out[902]["text"]) < len(first["text"]) / 2  # what is left of a copy without its repeated lines
    assert all(r["exact"] and len(r["pieces"]) for r in out.values())


def test_encoding_stage_checks_the_texts(spark, docs, texts):
    out = corpus_pipeline.encode_pieces(spark, docs, "")
    assert out.columns[: len(docs.columns)] == docs.columns
    assert out.filter("exact").count() == len(texts)


def test_languages_take_little_memory():
    """Two megabytes of made-up text in one batch."""
    rng = random.Random(6)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(800), "text": [sentence(rng, 500) for _ in range(800)]})
    known = language_id.Profiles([{"lang": "en", "gram": 5, "place": 0}], 300)
    tracemalloc.start()
    n_rows = sum(part.num_rows for part in language_id.with_languages(iter([batch]), known))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_rows == 800 and peak < 30 << 20


def test_encoding_holds_little_beside_its_texts():
    """Megabytes of words that are all different (random letters made up for the test)."""
    pieces = piece_lattice.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=9)) for _ in range(400)) for _ in range(500)]
    batch = pa.RecordBatch.from_pydict({"text": [*texts, None, "", texts[0]]})
    tracemalloc.start()
    n_rows, first, last = 0, None, None
    for part in piece_lattice.with_pieces(iter([batch]), pieces):
        found = part["pieces"].to_pylist()
        n_rows, first, last = n_rows + len(found), first or found[0], found[-1]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_rows == len(texts) + 3 and first == last
    assert peak < 100 << 20


def test_best_paths_are_the_best_of_all():
    pieces = piece_lattice.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score = {t: pieces.scores[pieces.text.index(t)] for t in pieces.text if t}
    words = [pieces.spell(w) for w in ("the", "nation", "Ünder", "")]
    path, first = piece_lattice.best_paths(words, pieces)
    for k, word in enumerate(words):
        best = [0.0] + [-1e9] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max(best[s] + score[word[s:end]] for s in range(end) if word[s:end] in score)
        found = path[first[k] : first[k + 1]]
        assert "".join(pieces.text[p] for p in found) == word
        assert np.isclose(pieces.scores[found].sum(), best[-1])


def test_languages(spark, nothing):
    """Two invented languages with letters of their own."""
    rng = random.Random(1)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(k, text("abcdé" if k % 2 else "cdefg"), "aa" if k % 2 else "bb", 1) for k in range(60)]
    table = spark.createDataFrame(rows + [(90, None, "aa", 1), (91, "12 !", "bb", 1), (92, "", None, 1)], DOCS)
    found = {r["doc_id"]: r for r in language_id.identify(table, table.filter("doc_id < 40")).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang, _ in rows)
    assert {found[k]["lang_pred"] for k in (90, 91, 92)} == {"und"}
    assert language_id.keep_identified(table, table).count() == 60
    noise = spark.createDataFrame([(200 + k, text("qrstuvwxyz"), "aa", 1) for k in range(20)], DOCS)
    kept = language_id.keep_identified(table.union(noise), table)
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))
    assert {r["lang_pred"] for r in language_id.identify(table, nothing).collect()} == {"und"}


def test_texts_stay_if_no_language_is_named(spark):
    rows = spark.createDataFrame([(1, "some words", None, 1), (2, "12 34", None, 1), (3, None, None, 1), (4, "été", None, 1)], DOCS)
    assert {r["doc_id"] for r in language_id.keep_identified(rows, rows).collect()} == {1, 4}


def test_toxicity_of_unseen_texts(spark, nothing):
    """Made-up texts are toxic if they hold one of two words."""
    rng = random.Random(2)
    rows = [(k, f"{sentence(rng, 30, 50)} {'idiot' if k % 4 == 0 else 'moron' if k % 4 == 1 else 'friend'} {sentence(rng, 20, 50)}", int(k % 4 < 2)) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.filter("doc_id < 300"))
    right = toxicity.score(table, model).join(table, "doc_id").filter("doc_id >= 300 and (score >= 0.5) = (toxic = 1)").count()
    assert right >= 97
    odd = toxicity.score(spark.createDataFrame([(1, None), (2, ""), (3, "x")], "doc_id long, text string"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)
    assert toxicity.fit(table.limit(0)).bias == 0


def test_likelihoods(spark, docs, texts, nothing):
    found = {r["doc_id"]: r for r in markov_model.score_texts(docs, "doc_id % 10 <> 0", rounds=1).collect()}
    count = {}
    for k, t in enumerate(texts):
        for w in [*tokens(t), None]:
            count[w] = count.get(w, 0) + (k % 10 > 0)
    known = {w for w, n in count.items() if n}
    total = sum(count.values())
    for k, t in enumerate(texts):
        words = [*tokens(t), None]
        base = sum(np.log10((count[w] + 0.1) / (total + 0.1 * (len(known) + 1))) for w in words)
        assert np.isclose(found[k]["base_score"], base) and found[k]["score"] < 0
        assert (found[k]["n_tokens"], found[k]["n_known"]) == (len(words), sum(w in known for w in words))
    assert markov_model.score_texts(nothing, "true").count() == 0


def test_forward_recursion_is_the_sum_over_all_paths():
    rng = np.random.default_rng(4)
    model = markov_model.Model.guess()
    sequence = rng.integers(markov_model.SYMBOLS, size=4)
    state = model.start * model.emits[:, sequence[0]]
    paths = {(k,): p for k, p in enumerate(state)}
    for s in sequence[1:]:
        paths = {(*path, k): p * model.moves[path[-1], k] * model.emits[k, s] for path, p in paths.items() for k in range(markov_model.STATES)}
    assert np.isclose(model.log10([sequence])[0], np.log10(sum(paths.values())))
    before = model.log10([sequence])[0]
    assert markov_model.Model.from_counts(model.expected([sequence])).log10([sequence])[0] > before
