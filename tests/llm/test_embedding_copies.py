"""Links between embeddings against a comparison of all pairs (vectors made up for the test)."""

import numpy as np
import pytest

from gemlytics.llm import embedding_copies as module
from gemlytics.llm.embedding_copies import BEAM, build_graph, embedding_copies, find_links


def all_pairs(vectors, min_cosine=0.95):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= min_cosine
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        if np.array_equal(low, root):
            return linked.sum(axis=1), root
        root = low


def made_up(n, seed=0):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, 24))
    vectors[: n // 4] = vectors[0] + rng.normal(size=(n // 4, 24)) * 0.05
    for start in range(n // 4, n // 2, 20):
        vectors[start : start + 20] = vectors[start] + rng.normal(size=(20, 24)) * rng.choice([0.1, 0.2, 0.3])
    return vectors[rng.permutation(n)].astype(np.float32).astype(float)


@pytest.mark.parametrize("shard_vectors", [20_000, 100])
def test_matches_all_pairs(spark, monkeypatch, shard_vectors):
    monkeypatch.setattr(module, "SHARD_VECTORS", shard_vectors)
    vectors = made_up(1600)
    vectors[7] = vectors[3]
    vectors[9] = vectors[3] * 1e30
    got = {r.vec_id: r for r in embedding_copies(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()}
    links, roots = all_pairs(vectors)
    assert [got[i].component_id for i in range(len(vectors))] == roots.tolist()
    assert sum(got[i].n_links for i in range(len(vectors))) >= 0.99 * links.sum()
    assert all(got[i].n_links <= links[i] for i in range(len(vectors)))


def test_search_recall():
    vectors = made_up(6000, seed=1).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = build_graph(vectors[:5500])
    ids, _ = graph.search(vectors[5500:], 64)
    best = (vectors[5500:] @ vectors[:5500].T).argmax(axis=1)
    assert (ids == best[:, None]).any(axis=1).mean() >= 0.9


def test_audit_does_not_count_a_vector_itself():
    vectors = np.eye(BEAM * 4)
    vectors[1] = vectors[0]

    class Narrow:
        """Finds only the query itself until the beam is widened."""

        def __init__(self):
            self.vectors = vectors.astype(np.float32)

        def search(self, queries, beam):
            cosines = queries @ self.vectors.T
            if beam == BEAM:
                own = np.arange(len(queries))[:, None]
                return own, np.ones(own.shape)
            ids = np.argsort(-cosines, axis=1, kind="stable")[:, :beam]
            return ids, np.take_along_axis(cosines, ids, axis=1)

    ids = np.arange(len(vectors))
    found = {pair for query, found in find_links(Narrow(), vectors, vectors, 0.95, ids, ids) for pair in zip(query.tolist(), found.tolist())}
    assert {(0, 1), (1, 0)} <= found


def test_a_group_that_fills_a_fifth_of_a_shard():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6400, 64))
    vectors[::5] = vectors[0] + rng.normal(size=(1280, 64)) * 0.05
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph, ids = build_graph(vectors.astype(np.float32)), np.arange(len(vectors))
    beams, search = [], graph.search
    graph.search = lambda queries, beam: beams.append(beam) or search(queries, beam)
    links = np.zeros(512, dtype=int)
    for query, _ in find_links(graph, vectors, vectors[:512], 0.95, ids, ids[:512]):
        links += np.bincount(query, minlength=512)
    true = (vectors[:512] @ vectors.T >= 0.95).sum(axis=1)
    assert links[::5].tolist() == true[::5].tolist() and links.sum() >= 0.999 * true.sum()
    assert beams == [BEAM]


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, []),
            (8, [2.0, 0.0]), (8, [2.0, 0.0]), (None, [1.0, 0.0]), (9, [1.0, 0.0, 0.0]), (10, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in embedding_copies(vectors).collect()}
    assert {g for g in got if g[0] in (1, 10)} == {(1, 3, 1, True), (10, 3, 1, False)}
    assert {g for g in got if g[0] not in (1, 8, 10)} == {(i, 0, i, True) for i in (2, 3, 4, 5, 6, 7, 9, None)}
    assert {g[2:] for g in got if g[0] == 8} == {(1, False)}
    assert embedding_copies(vectors.where("vec_id = 2")).count() == 1
    assert embedding_copies(vectors.limit(0)).count() == 0
