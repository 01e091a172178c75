import random

import numpy as np

from sensorlake.llm import near_dedup
from sensorlake.llm.near_dedup import estimated_similarity, near_duplicate_documents, near_duplicates, set_registers
from tests.llm.oracle import SCALE


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, part, whole):
    """{id: (set size, smallest id reached)}"""
    sets = {i: shingles(text, width) for i, text in rows}
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and whole * both >= part * len(sets[i] | sets[j]) and component[i] != component[j]:
                old, new = sorted((component[i], component[j]), reverse=True)
                component.update({k: new for k, c in component.items() if c == old})
    return {i: (len(sets[i]), component[i]) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def test_registers_estimate_similarity_and_merge():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**63, 3000).astype(np.uint64)
    b = np.concatenate([a[:2000], rng.integers(0, 2**63, 200).astype(np.uint64)])
    one, two, union = set_registers([a, b, np.concatenate([a, b])], 2048)
    assert abs(estimated_similarity(one, len(a), two[None], np.array([len(b)]))[0] - 2000 / 3200) < 0.05
    assert (np.maximum(one, two) == union).all()


def test_groups_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(8, 400))]
        rows += [(len(rows) + k, edited(rng, base, rng.randint(0, len(base) // 15))) for k in range(12)]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, kept boolean")
    assert found(near_duplicates(docs, words=3, similarity=(85, 100))) == brute_force(rows, 3, 85, 100)
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 4)
    assert found(near_duplicates(docs)) == brute_force(rows, 5, 4, 5)


def test_odd_rows(spark):
    long = "many words again " * 60_000
    rows = [(1, None), (2, ""), (3, "two Words"), (4, " two\twords\n"), (5, "words two"), (6, long), (7, long + "x"), (None, "a b c d e f"), (None, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute_force([r for r in rows if r[0]], 5, 4, 5)
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id} == want
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)] * 2
    assert near_duplicates(docs.limit(0)).count() == 0


def test_query_matches_brute_force(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{SCALE}/documents.parquet").select("doc_id", "text").collect()]
    want = brute_force(rows, 3, 85, 100)
    assert found(near_duplicate_documents(spark, SCALE)) == want
    assert any(i != c for i, (_, c) in want.items())
