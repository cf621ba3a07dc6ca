"""Benchmark passages in documents, against a plain search (texts made up for the test)."""

import hashlib
import random
import re

from gemlytics.llm.benchmark_overlap import benchmark_overlap, benchmark_overlap_job, without_benchmark


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items):
    found, hit, ids = words(text), set(), set()
    starts = {}
    for i, w in enumerate(found):
        starts.setdefault(w, []).append(i)
    for item_id, item in items:
        own = words(item)
        n = min(13, len(own))
        for s in range(len(own) - n + 1) if own else ():
            for i in starts.get(own[s], ()):
                if found[i : i + n] == own[s : s + n]:
                    hit.update(range(i, i + n))
                    ids.add(str(item_id))
    return len(found), len(hit), sorted(ids)


def made_up():
    rng = random.Random(11)
    some = lambda n: [rng.choice(["the", "of", "Ünit", "a1", "x", "y", "zebra", "Q", "é", "Éa"]) for _ in range(n)]
    items = [(i, " ".join(some(rng.choice([1, 2, 5, 13, 20, 40])) if i % 7 else ["uncommon", "pair"])) for i in range(30)]
    items += [(99, ""), (98, None), (None, "the of x"), (97, items[3][1])]
    docs = []
    for i in range(80):
        text = some(rng.randint(0, 120))
        if i % 3 == 0:
            text[5:5] = items[i % 30][1].upper().replace("É", "É").split()
        docs.append((i, rng.choice([" ", ", ", "-"]).join(text)))
    return docs + [(200, None), (201, ""), (202, "..."), (5, docs[0][1]), (None, docs[3][1]), (203, docs[3][1] * 30)], items


def test_matches_a_plain_search(spark):
    docs, items = made_up()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = benchmark_overlap(table, spark.createDataFrame(items, "item_id long, text string"))
    want = []
    for doc_id, text in docs:
        n, hit, ids = search(text, [x for x in items if x[0] is not None])
        want.append((doc_id, n, hit, ids, hit > 0 and 20 * hit >= n))
    assert sorted(map(str, got.drop("text_key").rdd.map(tuple).collect())) == sorted(map(str, want))
    clean = without_benchmark(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(str, clean.rdd.map(tuple).collect())) == sorted(str(d) for d, w in zip(docs, want) if not w[4])


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[2:] for r in benchmark_overlap(docs, items).collect()] == [(2, 0, [], False)]
    assert benchmark_overlap(docs.limit(0), items).count() == 0


def test_documents_of_the_data_folder(spark, sf0001):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(
        "doc_id" if name == "documents" else "item_id", "text").collect()]
    items = read("benchmark")
    want = {}
    for doc_id, text in read("documents"):
        n, hit, ids = search(text, items)
        want[doc_id] = (n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0 and 20 * hit >= n)
    rows = benchmark_overlap_job(spark, sf0001).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == want
    assert any(r.contaminated for r in rows)
