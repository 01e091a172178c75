import hashlib
from collections import defaultdict

from sensorlake.llm.line_dedup import deduplicated_lines, drop_repeated_lines
from tests.llm.oracle import SCALE

LINE = "Shared boilerplate line"


def key(line):
    line = line.strip(" \t\n\v\f\r")
    return "".join(c.lower() if c.isascii() else c for c in line)


def brute_force(rows):
    """{id: (lines, dropped lines, text left)}"""
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_first_document_keeps_shared_lines(spark):
    rows = [
        (3, f"own words of three\n {LINE.upper()} \nshort"),
        (2, f"{LINE}\n{LINE}\nshort\nÄhnliche Zeile hier"),
        (4, LINE),
        (5, None),
        (6, ""),
        (7, "\n".join([LINE] * 50_000)),
        (8, "twice in here only\ntwice in here only\nähnliche Zeile hier"),
    ]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, n_lines int")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got.collect()} == brute_force(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, LINE), (1, LINE), (None, LINE), (2, LINE)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.text) for r in drop_repeated_lines(docs).collect()))
    assert got == [(0, LINE), (1, LINE), (1, LINE), (2, "")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_query_matches_brute_force(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{SCALE}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in brute_force(rows).items()}
    assert {r[0]: tuple(r)[1:] for r in deduplicated_lines(spark, SCALE).collect()} == want
    assert sum(d for _, d, _ in want.values())
