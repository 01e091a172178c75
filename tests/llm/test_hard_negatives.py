import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import hard_negatives as module
from sensorlake.llm.hard_negatives import exact_scores, hard_negatives
from tests.llm.oracle import SCALE


def brute_force(rows, is_anchor, positives=5, negatives=3):
    vectors = {}
    for i, label, vector in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[1])):
        if all(x is not None and math.isfinite(x) for x in vector):
            vectors.setdefault(i, (label, [math.floor(256 * x) for x in vector]))
    out = []
    for anchor, (label, vector) in vectors.items():
        if is_anchor(anchor):
            scored = [(-sum(a * b for a, b in zip(vector, v)), i, lab == label) for i, (lab, v) in vectors.items() if i != anchor]
            scored.sort()
            for ps, positive, _ in [s for s in scored if s[2]][:positives]:
                near = [s for s in scored if not s[2] and 50 * -ps <= 100 * -s[0] <= 95 * -ps][:negatives]
                out += [(anchor, positive, rank, i, -ps, -ns) for rank, (ns, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [3, 300, 10**6, 10**9])
def test_scores_are_exact(size):
    rng = np.random.default_rng(size)
    a, c = (rng.integers(-size, size, (n, 7)) for n in (5, 11))
    assert (exact_scores(a.astype(float), c.astype(float)[:, :6]) == a[:, :6] @ c[:, :6].T).all()


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    # Made-up vectors with few different values, so that many scores are equal.
    rows = [(i, rng.randrange(4), [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(rng.choice([3, 6, 6]))]) for i in range(400)]
    rows += [rows[7]] * 50 + [(400, None, [1.0]), (401, 1, None), (402, 1, [1.0, None]), (403, 1, [float("nan")]), (404, 1, [float("-inf")])]
    rows += [(None, 1, [1.0]), (405, 1, []), (-10, 2, [1.0, 1.0, 1.0]), (406, 1, [3e6, 1.0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<float>, rank int")
    want = brute_force(rows, lambda i: i % 10 == 0)
    for limits in ({}, {"CELL_ANCHORS": 9, "TILE_SCORES": 50, "LEAST_SLICES": 3}):
        for name, value in limits.items():
            monkeypatch.setattr(module, name, value)
        assert sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == want
    assert hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_stored_vectors(spark):
    frame = spark.read.parquet(f"{SCALE}/embeddings.parquet")
    want = brute_force([(r.vec_id, r.label, r.embedding) for r in frame.collect()], lambda i: i % 50 == 0)
    assert sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 50 == 0).collect())) == want and want
