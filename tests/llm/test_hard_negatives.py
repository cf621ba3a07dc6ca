"""Hard negatives against scores of all pairs (vectors made up for the test)."""

import math

import numpy as np
from pyspark.sql import functions as F

from gemlytics.llm import hard_negatives as module
from gemlytics.llm.hard_negatives import hard_negatives


def expected(rows: list[tuple], is_anchor, positives=5, negatives=3, low=50, high=95) -> list[tuple]:
    known = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or not vector or any(x is None or not math.isfinite(x) or abs(x) > 16384 for x in vector):
            continue
        row = (label, [math.floor(x * 256) for x in vector])
        known[vec_id] = min(known.get(vec_id, row), row)
    out = []
    for anchor in filter(is_anchor, known):
        label, vector = known[anchor]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own == label) for i, (own, v) in known.items() if i != anchor and len(v) == len(vector))
        for ps, p, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and low * -ps <= 100 * -s[0] <= high * -ps]
            out += [(anchor, p, rank, n, -ps, -ns) for rank, (ns, n, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def made_up(size: int, count: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, size))
    vectors = centres[rng.integers(0, 12, count)] + rng.standard_normal((count, size)) * rng.choice([0.0, 0.3, 1.5], (count, 1))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return [(i, v, f"label {rng.integers(0, 4)}") for i, v in enumerate(vectors.astype(np.float32).tolist())]


def test_all_pairs_agree(spark, monkeypatch):
    odd = [(1000, [1.0, 2.0], "a"), (1001, [1.0, 1.0], "a"), (1002, [1.0, 1.5], "b"), (1005, [0.0] * 70, "label 1"), (1010, None, "a"), (1015, [None, 1.0], "a"),
           (1020, [math.nan, 1.0], "a"), (1025, [math.inf, 1.0], "a"), (1030, [1.0, 2.0], None), (1035, [], "a"), (None, [1.0, 2.0], "a"), (1040, [1e30, 1.0], "a"),
           (1045, [900.0, -16000.0], "a"), (1000, [1.0, 2.0], "a"), (1000, [3.0, 2.0], "b")]
    rows = made_up(70, 700, 1) + odd
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label string, shard int").repartition(5)
    want = expected(rows, lambda i: i % 5 == 0)
    got = sorted(tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect())
    assert len(want) > 500 and got == want
    monkeypatch.setattr(module, "MIN_SHARDS", 1)
    assert sorted(tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 5 == 0, 2, 1, 10, 70).collect()) == expected(rows, lambda i: i % 5 == 0, 2, 1, 10, 70)
    assert hard_negatives(vectors.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_intervals_hold_every_score_and_spare_most(spark):
    rows = [(i, v, label) for i, v, label in made_up(64, 4000, 2)]
    coded = module._whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")).mapInArrow(module._encode, module._CODED)
    shard = module._shard_of(coded.toArrow().to_batches(), 64)
    scored = 0
    for anchor in shard.vectors[:50]:
        low, high = shard.interval(anchor)
        scores = shard.vectors @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        scored += module._reaching(low, high, np.ones(len(low), dtype=bool), 5).sum()
    assert scored < 0.25 * 50 * len(shard.ids)
