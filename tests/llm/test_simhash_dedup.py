import random

import pytest
import xxhash

from sensorlake.llm.simhash_dedup import fingerprint, fingerprint_links, similar_documents, similar_fingerprints
from tests.llm.oracle import SCALE


def plain_fingerprint(text, width):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, distance):
    """{node: smallest node reached} by comparing all pairs."""
    reached = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and (a ^ b).bit_count() <= distance and reached[a] != reached[b]:
                old, new = max(reached[a], reached[b]), min(reached[a], reached[b])
                reached.update({k: new for k, v in reached.items() if v == old})
    return reached


def expected(rows, width, distance):
    prints = {i: plain_fingerprint(t, width) for i, t in rows}
    group = components(set(prints.values()), distance)
    least = {}
    for i in sorted(prints, reverse=True):
        least[group[prints[i]]] = i
    return {i: (f"{p:016x}", least[group[p]]) for i, p in prints.items()}


def found(frame):
    return {r[0]: (r.fingerprint, r.component_id) for r in frame.collect()}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_join_all_near_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) - 2**63 for _ in range(5)}
    for _ in range(60):  # chains and clusters around the first ones
        prints.add(rng.choice(sorted(prints)) ^ sum(1 << b for b in {rng.randrange(63) for _ in range(rng.randint(1, 3))}))
    links = [tuple(r) for r in fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long"), distance).collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in links)
    want, got = components({p % 2**64 for p in prints}, distance), {p % 2**64: p % 2**64 for p in prints}
    for a, b in links:
        old, new = sorted((got[a % 2**64], got[b % 2**64]), reverse=True)
        got.update({k: new for k, v in got.items() if v == old})
    assert got == want


def test_odd_rows(spark):
    rng = random.Random(1)
    base = [f"w{rng.randrange(200)}" for _ in range(400)]
    rows = [(1, None), (2, " \n"), (3, "two Words"), (4, "two\twords"), (5, "a b c d"), (6, "many words again " * 60_000)]
    rows += [(10 + i, " ".join(base[:i] + ["new"] + base[i:])) for i in range(30)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    assert found(similar_fingerprints(docs)) == expected(rows, 5, 2)
    twice = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [r.component_id for r in similar_fingerprints(twice).collect()] == [None, None]
    assert similar_fingerprints(docs.limit(0)).count() == 0


def test_blocks_of_shingles(monkeypatch):
    monkeypatch.setattr("sensorlake.llm.simhash_dedup.BLOCK", 3)
    assert fingerprint("a b c d e f g h", 2) % 2**64 == plain_fingerprint("a b c d e f g h", 2)


def test_query_matches_all_pairs(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{SCALE}/documents.parquet").select("doc_id", "text").collect()]
    want = expected(rows, 3, 2)
    assert found(similar_documents(spark, SCALE)) == want
    assert any(i != c for i, (_, c) in want.items())
