"""Near copies against a comparison of all pairs, on texts made up for the test."""

import random
import re

import pytest

from gemlytics.llm.near_copies import near_copies


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
        sets[doc_id] = grams
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                a_root, b_root = sorted((root(a), root(b)))
                parent[b_root] = a_root
    return {d: (len(sets[d]), root(d)) for d in ids}


def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    rows, base = [], [word() for _ in range(120)]
    for i in range(60):  # one wide family, more and more edited
        text = list(base)
        for _ in range(i % 12):
            text[rng.randrange(len(text))] = word()
        rows.append(" ".join(text))
    for _ in range(40):
        rows.append(" ".join(word() for _ in range(rng.randint(1, 80))))
    rows += rows[:10] + [rows[0].upper().replace("É", "é"), "", None, " \t ", "one", "ONE", "one two", " ".join(base) * 40]
    rng.shuffle(rows)
    return list(enumerate(rows, 100))


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_components_match_all_pairs(spark, words, percent):
    rows = made_up_rows()
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    want = brute_force(rows, words, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "y"), (2, "A b c d", None), (None, "a b c d", "z"), (3, None, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in near_copies(docs, 3, 85).collect())
    assert got == [(0, 2, None, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]
    assert near_copies(docs.limit(0)).count() == 0
