"""Near-identical embeddings, found with navigable small-world graphs.

Vectors are dealt over shards of bounded size and each shard gets a
hierarchical graph: sparse layers on top to come near a query, all vectors at
the bottom.  Every vector is searched for in every shard, many at a time.  A
sample of each block of queries is also compared with the whole shard, and the
beam is widened until the search finds what that comparison finds.  A vector of a large
group of copies fills any beam; such queries are compared with the whole shard outright.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.operators.components import connected_components
from gemlytics.llm.staging import staged
from gemlytics.sources.tables import read_table

SHARD_VECTORS = 20_000
MIN_SHARDS = 8
BLOCK = 512  # queries searched together
LAYER_RATIO = 8  # each layer has one vector in so many of the layer below
TOP_LAYER = 256
NEIGHBOURS = 16
CANDIDATES = 64
BEAM = 32
STEP = 4  # places of the beam expanded at once
AUDITED = 64
AUDIT_RECALL = 0.95
AUDIT_MARGIN = 0.05  # the audit asks for vectors down to so much below the wanted cosine
COMPARED = 64  # queries compared with a whole shard at a time


def embedding_copies(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    Two vectors are linked if their cosine, in double precision, is at least ``min_cosine``;
    a component is everything reachable over links, named by its smallest vec_id.  A vector that is
    null, empty or zero, or has a null or non-finite component, links with nothing, and vectors of
    different lengths never link.  Rows that repeat a vec_id count as one vertex; a row
    without vec_id has no links and no component and is kept.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    # Equal vectors are searched for once.
    classes = staged(
        vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("length", F.size("embedding")), "vectors")
    sizes = {r["length"]: r["n"] for r in classes.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        found = classes.select("node", F.lit(0).cast("long").alias("links"), F.lit(None).cast("long").alias("root"))
    else:
        count_of = {length: max(MIN_SHARDS, -(-n // SHARD_VECTORS)) for length, n in sizes.items()}
        count = F.create_map(*[F.lit(x) for pair in count_of.items() for x in pair])
        dealt = classes.withColumn("shards", count[F.col("length")]).withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))
        graphs = staged(dealt.groupBy("length", "shard").applyInArrow(_graph_rows, _GRAPH), "graphs")
        everywhere = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
        asked = graphs.select("length", "shards", F.explode("blocks").alias("block")).select("length", everywhere, "block.*", *[
            F.lit(None).cast(kind).alias(name) for name, kind in _ONLY_GRAPH.items()])
        # A shard's graph comes first in its partition, then all blocks of queries pass it.
        rows = graphs.select("length", "shard", "ids", "vectors", *_ONLY_GRAPH).union(asked).withColumn("asks", F.col("edges").isNull())
        found = staged(
            rows.repartitionById(max(count_of.values()), "shard").sortWithinPartitions("length", "shard", "asks").drop("asks").mapInArrow(
                partial(_search_rows, min_cosine=min_cosine), "node long, links long, root long"), "found")
    roots = connected_components(found.where("root is not null").select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        classes.join(links, "node", "left").join(roots, "node", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    joined = vectors.withColumn("usable", F.coalesce(usable, F.lit(False))).join(
        named.withColumn("usable", F.lit(True)), ["embedding", "usable"], "left")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


_ONLY_GRAPH = {"copies": "binary", "edges": "binary", "layers": "array<int>"}
_GRAPH = ("length int, shard int, shards int, ids binary, vectors binary, copies binary, edges binary, layers array<int>, "
          "blocks array<struct<ids:binary,vectors:binary>>")


@dataclass
class Graph:
    """Unit vectors and each layer's neighbour lists; layer ``k`` holds the first ``layers[k]`` vectors."""

    vectors: np.ndarray
    layers: list[int]
    edges: np.ndarray  # layer, vector, neighbour; -1 where there is none

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` vectors found for each query, with their cosines; -1 where there are fewer."""
        top = self.layers[-1]
        cosines = queries @ self.vectors[:top].T
        ids = np.argsort(-cosines, axis=1)[:, :beam]
        cosines = np.take_along_axis(cosines, ids, axis=1)
        for layer in range(len(self.layers) - 2, -1, -1):
            ids, cosines = self._spread(queries, ids, cosines, layer, beam if layer == 0 else max(8, beam // 4))
        return ids, cosines

    def _spread(self, queries: np.ndarray, ids: np.ndarray, cosines: np.ndarray, layer: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), self.layers[layer] + 1), dtype=bool)
        seen[:, -1] = True
        seen[rows, ids] = True
        done = np.zeros(ids.shape, dtype=bool)
        done[ids < 0] = True
        while True:
            turn = np.argsort(np.where(done, np.inf, -cosines), axis=1)[:, :STEP]
            fresh = ~np.take_along_axis(done, turn, axis=1)
            active = np.flatnonzero(fresh.any(axis=1))
            if not len(active):
                return ids, cosines
            done[rows, turn] = True
            from_ = np.where(fresh[active], np.take_along_axis(ids, turn, axis=1)[active], -1)
            near = np.where(from_[:, :, None] >= 0, self.edges[layer][from_], -1).reshape(len(active), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[active[:, None], near]] = -1
            seen[active[:, None], near] = True
            known = np.where(near >= 0, np.einsum("qnd,qd->qn", self.vectors[near], queries[active]), -np.inf).astype(np.float32)
            # Only queries that still move are merged; the others keep their beam.
            all_ids = np.full((len(ids), ids.shape[1] + near.shape[1]), -1)
            all_cosines = np.full(all_ids.shape, -np.inf, dtype=np.float32)
            all_done = np.ones(all_ids.shape, dtype=bool)
            all_ids[:, : ids.shape[1]], all_cosines[:, : ids.shape[1]], all_done[:, : ids.shape[1]] = ids, cosines, done
            all_ids[active, ids.shape[1] :], all_cosines[active, ids.shape[1] :] = near, known
            all_done[active, ids.shape[1] :] = near < 0
            keep = np.argpartition(-all_cosines, min(beam, all_ids.shape[1]) - 1, axis=1)[:, :beam]
            ids, cosines, done = (np.take_along_axis(x, keep, axis=1) for x in (all_ids, all_cosines, all_done))


def build_graph(vectors: np.ndarray) -> Graph:
    """A graph over unit vectors in random order; shards are small enough to compare all of a layer at once."""
    layers = [len(vectors)]
    while layers[-1] > TOP_LAYER:
        layers.append(-(-layers[-1] // LAYER_RATIO))
    edges = np.full((len(layers), len(vectors), 3 * NEIGHBOURS), -1, dtype=np.int32)
    for layer, size in enumerate(layers[:-1]):
        chosen = np.concatenate([_diverse(vectors[:size], start, min(size, start + BLOCK)) for start in range(0, size, BLOCK)])
        edges[layer, :size, :NEIGHBOURS] = chosen
        # Links lead back, too; a vector's closest neighbours come first if there are too many.
        rank, to = np.divmod(np.arange(chosen.size), size)
        ends = chosen.T.ravel()
        order = np.lexsort((rank[ends >= 0], ends[ends >= 0]))
        ends, to = ends[ends >= 0][order], to[chosen.T.ravel() >= 0][order]
        place = np.arange(len(ends)) - np.searchsorted(ends, ends)
        fits = place < 2 * NEIGHBOURS
        edges[layer, ends[fits], NEIGHBOURS + place[fits]] = to[fits]
    return Graph(vectors, layers, edges)


def _diverse(vectors: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Neighbours of ``vectors[start:stop]``: close ones, each closer to the vector than to those chosen before."""
    cosines = vectors[start:stop] @ vectors.T
    cosines[np.arange(stop - start), np.arange(start, stop)] = -np.inf
    near = np.argpartition(-cosines, min(CANDIDATES, len(vectors) - 1) - 1, axis=1)[:, :CANDIDATES]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosines, near, axis=1), axis=1), axis=1)
    own = np.take_along_axis(cosines, near, axis=1)
    between = np.matmul(vectors[near], vectors[near].transpose(0, 2, 1))
    kept, count = np.zeros(near.shape, dtype=bool), np.zeros(len(near), dtype=int)
    for k in range(near.shape[1]):
        closest = np.where(kept, between[:, k], -np.inf).max(axis=1)
        kept[:, k] = (closest < own[:, k]) & (count < NEIGHBOURS) & (own[:, k] > -np.inf)
        count += kept[:, k]
    order = np.argsort(~kept, axis=1, kind="stable")[:, :NEIGHBOURS]
    found = np.where(np.take_along_axis(kept, order, axis=1), np.take_along_axis(near, order, axis=1), -1)
    return np.pad(found, ((0, 0), (0, NEIGHBOURS - found.shape[1])), constant_values=-1)


def find_links(
    graph: Graph, exact: np.ndarray, queries: np.ndarray, min_cosine: float, ids_searched: np.ndarray, ids_asked: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, vector) of the cosines of at least ``min_cosine`` that the search finds, in ascending order of queries.

    ``exact`` and ``queries`` are doubles.  The ids tell the audit which vector is the query itself: finding
    that one proves nothing.
    """
    rough, close = queries.astype(np.float32), min_cosine - AUDIT_MARGIN
    sample = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    others = ids_asked[sample][:, None] != ids_searched
    wanted = ((rough[sample] @ graph.vectors.T >= close) & others).sum(axis=1)
    beam = BEAM
    while True:
        ids, cosines = graph.search(rough, beam)
        near = (ids >= 0) & (cosines >= close)
        # A full beam may have left some out, which says nothing about the search.
        full = near.sum(axis=1) >= beam
        judged = ~full[sample]
        hits = (near[sample] & np.take_along_axis(others, np.maximum(ids[sample], 0), axis=1)).sum(axis=1)
        if beam >= len(graph.vectors) or hits[judged].sum() >= AUDIT_RECALL * wanted[judged].sum():
            break
        beam *= 2
    query, place = np.nonzero(near & ~full[:, None] & (cosines >= min_cosine - 1e-5))
    found = ids[query, place]
    true = np.einsum("nd,nd->n", queries[query], exact[found]) >= min_cosine
    yield query[true], found[true]
    full = np.flatnonzero(full)
    for start in range(0, len(full), COMPARED):
        some = full[start : start + COMPARED]
        query, found = np.nonzero(queries[some] @ exact.T >= min_cosine)
        yield some[query], found


def _graph_rows(rows: pa.Table) -> pa.Table:
    """One shard: its graph, and its vectors in blocks to be searched for everywhere."""
    length, ids = rows["length"][0].as_py(), rows["node"].to_numpy()
    order = np.argsort((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(7), kind="stable")
    vectors = rows["embedding"].combine_chunks().values.to_numpy().reshape(-1, length)[order]
    # Scaling first keeps very large and very small components from overflowing.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, copies = ids[order], rows["copies"].to_numpy()[order]
    graph = build_graph(vectors.astype(np.float32))
    blocks = [{"ids": ids[i : i + BLOCK].tobytes(), "vectors": vectors[i : i + BLOCK].tobytes()} for i in range(0, len(ids), BLOCK)]
    values = {
        "length": length, "shard": rows["shard"][0].as_py(), "shards": rows["shards"][0].as_py(), "ids": ids.tobytes(), "vectors": vectors.tobytes(),
        "copies": copies.tobytes(), "edges": graph.edges.tobytes(), "layers": graph.layers, "blocks": blocks}
    ints, binary = [pa.int32()] * 3, [pa.binary()] * 4
    kinds = [*ints, *binary, pa.list_(pa.int32()), pa.list_(pa.struct([("ids", pa.binary()), ("vectors", pa.binary())]))]
    return pa.Table.from_arrays([pa.array([v], type=k) for v, k in zip(values.values(), kinds)], names=list(values))


class _Groups:
    """Which vectors of a shard are connected; each group is known by its first place."""

    def __init__(self, size: int):
        self.first = np.arange(size)

    def join(self, query: np.ndarray, found: np.ndarray) -> None:
        """Connect all vectors found for the same query; ``query`` is in ascending order."""
        opens = np.flatnonzero(np.diff(query, prepend=-1))
        sizes = np.diff(opens, append=len(query))
        while len(query):
            own = self.first[found]
            least = np.repeat(np.minimum.reduceat(own, opens), sizes)
            if np.array_equal(own, least):
                break
            towards = np.arange(len(self.first))
            np.minimum.at(towards, own, least)
            while not np.array_equal(towards, further := towards[towards]):
                towards = further
            self.first = towards[self.first]


def _search_rows(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Per query: how many vectors of the shard it links with, and one of them; per vector of the shard: another of its group."""
    names = ["node", "links", "root"]
    groups, ids, shard = None, None, None

    def grouped() -> Iterator[pa.RecordBatch]:
        if groups is not None:
            moved = np.flatnonzero(groups.first != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(np.zeros(len(moved), dtype=np.int64)), pa.array(ids[groups.first[moved]])], names=names)

    for batch in batches:
        for row in range(batch.num_rows):
            length, number, own, vectors, own_copies, edges, layers = (c[row].as_py() for c in batch.columns)
            own, vectors = np.frombuffer(own, dtype=np.int64), np.frombuffer(vectors).reshape(-1, length)
            if edges is not None:
                yield from grouped()
                shard, ids, exact, copies, groups = (length, number), own, vectors, np.frombuffer(own_copies, dtype=np.int64), _Groups(len(own))
                graph = Graph(exact.astype(np.float32), layers, np.frombuffer(edges, dtype=np.int32).reshape(len(layers), len(ids), -1))
                continue
            if (length, number) != shard:
                continue  # a shard without vectors has no graph
            links, one = np.zeros(len(own), dtype=np.int64), np.zeros(len(own), dtype=np.int64)
            for query, found in find_links(graph, exact, vectors, min_cosine, ids, own):
                groups.join(query, found)
                other = own[query] != ids[found]
                query, found = query[other], found[other]
                links += np.bincount(query, weights=copies[found], minlength=len(own)).astype(np.int64)
                one[query] = ids[found]
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(links[linked]), pa.array(one[linked])], names=names)
    yield from grouped()


def embedding_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is 0.95 or more."""
    return embedding_copies(read_table(spark, data_dir, "embeddings"))
