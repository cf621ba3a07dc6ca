"""The lexicon automaton against edit distances, and held-out accuracy (texts made up for the test)."""

import os
import random

from gemlytics.llm.toxicity import Lexicon, hit_counts, is_quotation, learn_toxicity, score_toxicity, toxic_documents_job


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_gives_edit_distances():
    rng = random.Random(4)
    make = lambda low, high: "".join(rng.choice("abc") for _ in range(rng.randint(low, high)))
    terms = {make(3, 8): rng.random() < 0.7 for _ in range(12)}
    lexicon = Lexicon(terms)
    for _ in range(4000):
        word = make(1, 10)
        found = [d for term, fuzzy in terms.items() if (d := distance(word, term)) == 0 or fuzzy]
        assert lexicon.match(word)[0] == min(2, *found, 2), word


def test_misspelling_and_quotation():
    lexicon = Lexicon({"numbskull": True}, frozenset({"numskull"}))
    assert [lexicon.match(w)[0] for w in ("numbskull", "numbsku1l", "nu*bskull", "numskull", "skull")] == [0, 1, 1, 2, 2]
    assert hit_counts("You numbskull! You numbsku1l.", lexicon) == (1, 0, 1, 0)
    assert hit_counts('Then he wrote "numbskull" on the wall.', lexicon) == (0, 1, 0, 0)
    assert hit_counts(None, lexicon) == hit_counts("", lexicon) == (0, 0, 0, 0)
    assert not is_quotation("you numbskull", 4, 13)


def test_terms_with_many_neighbours_keep_their_misspellings(spark):
    clean = ["the crown was blown away", "birds have flown", "a clown1 joke", "she wore a crown", "grown and flown", "a cloun"]
    texts = [(f"{clean[i % 6]} {i}", 0) for i in range(120)] + [(f"you clown {i}", 1) for i in range(60)] + [(f"you cloun {i}", 1) for i in range(60)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    lexicon, _ = learn_toxicity(docs, docs)
    assert [lexicon.match(w)[0] for w in ("clown", "c1own", "clowm", "crown", "blown", "flown")] == [0, 1, 1, 2, 2, 2]


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxic_documents_job(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in rows if r.toxic == 1]
    assert len(toxic) > 50
    assert sum(r.predicted for r in toxic) >= 0.93 * len(toxic)
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.02 * len(rows)


def test_without_toxic_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (None, "b")], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(1, None)]):
        model = learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(r.score < 0.3 for r in score_toxicity(docs, *model).collect())
