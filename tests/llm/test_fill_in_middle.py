import hashlib
import random

from sensorlake.llm import fill_in_middle as fim
from sensorlake.llm.fill_in_middle import fill_in_middle, fill_in_middle_documents, with_restored_text
from tests.llm.oracle import SCALE


def expected(doc_id, text):
    """The same result by slicing one text at a time."""
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(frame, rows):
    made = with_restored_text(frame).collect()
    key = lambda r: (r[0] is None, r[0], r[-1])
    assert sorted((tuple(r)[:-1] for r in made), key=key) == sorted((expected(*r) for r in rows), key=key)
    assert sorted((r.restored for r in made)) == sorted(t or "" for _, t in rows)


def test_outputs_and_restored_texts(spark, monkeypatch):
    rng = random.Random(3)
    # Made-up texts of letters, wide characters and pieces of markers.
    pieces = ["a", "é", "漢", "😀", "<", "P>", "<S", ">", "\n", " ", "M", "\0"]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randrange(12)))) for i in range(600)]
    rows += [(None, "no id"), (None, "no id"), (601, None), (602, "<M>"), (603, "long 漢 " * 300_000), (604, "x"), (604, "x")]
    docs = spark.createDataFrame([(*r, "other", 1) for r in rows], "doc_id long, text string, form string, n int")
    check(fill_in_middle(docs), rows)
    assert with_restored_text(fill_in_middle(docs.limit(0))).count() == 0


def test_parts_longer_than_a_block(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(fim, "BLOCK", 7)
    texts = pa.array(["", "0123456789" * 3, "ab", "abcdefghij"])
    forms = np.array(["plain", "psm", "spm", "spm"])
    made = fim.rearranged(texts, forms, np.array([0, 9, 0, 3]), np.array([0, 11, 0, 7]))
    assert made.to_pylist()[2:] == ["<S>ab<P><M>", "<S><P>abc<M>defghij"]
    assert fim.restored(made, forms).to_pylist() == texts.to_pylist()


def test_query_restores_every_document(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{SCALE}/documents.parquet").select("doc_id", "text").collect()]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {d: (*rest, sha(out), sha(text or "")) for (d, *rest, out), (_, text) in zip((expected(*r) for r in rows), rows)}
    assert {r[0]: tuple(r)[1:] for r in fill_in_middle_documents(spark, SCALE).collect()} == want
