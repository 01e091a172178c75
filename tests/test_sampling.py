"""Samples of a join: every place on the line is found, and shares match the whole join."""

from collections import Counter

import pytest

from sensorlake.operators import sampling
from sensorlake.plans import model, zones
from tests.oracle import data_dir


@pytest.mark.parametrize("parts", [1, 3, 1000])
def test_every_place_falls_on_its_item(spark, monkeypatch, parts):
    monkeypatch.setattr(sampling, "PARTS", parts)
    weights = {("g", 1): 3, ("g", 2): 1, ("g", 5): 7, ("h", 2): 2}
    items = spark.createDataFrame([(g, i, w) for (g, i), w in weights.items()], "g string, item long, weight long")
    points = spark.createDataFrame([("g", n) for n in range(11)] + [("h", n) for n in range(2)], "g string, at long")
    found = [(r.g, r.item, int(r.into)) for r in sampling.items_at(items, points, "g").collect()]
    assert sorted(found) == sorted((g, i, n) for (g, i), w in weights.items() for n in range(w))


def test_all_pairs_are_equally_likely(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "b"), (3, "c"), (None, "d")], "k long, v string")
    right = spark.createDataFrame([(1.5, 1), (None, 1), (2.5, 2), (3.5, None)], "w double, t long")
    rows = sampling.sample_join(left, "k", right, "t", 7000, seed=1).collect()
    shares = Counter(map(tuple, rows))
    assert shares.keys() == {(1, "a", 1.5), (1, "a", None), (1, None, 1.5), (1, None, None), (2, "b", 2.5)}
    for row, n in shares.items():
        assert abs(n - 1000 * (2 if row[1] == "a" else 1)) < 200
    assert sampling.sample_join(left, "k", right.limit(0), "t", 10).count() == 0


def test_sample_looks_like_the_whole_table(spark):
    folder = data_dir("sf0.01")
    table = [tuple(r) for r in zones.machinelearning_curated_query(spark, folder).collect()]
    sample = [tuple(r) for r in model.machinelearning_uniform_sample(spark, folder, seed=3).collect()]
    assert len(sample) == 10_000 and set(map(repr, sample)) <= set(map(repr, table))
    for i in range(5):
        column, drawn = (sorted(r[i] for r in rows if r[i] is not None) for rows in (table, sample))
        for part in range(1, 10):
            value = column[len(column) * part // 10]
            assert abs(sum(v <= value for v in column) / len(table) - sum(v <= value for v in drawn) / len(sample)) < 0.03
