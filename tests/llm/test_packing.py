import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from sensorlake.llm.packing import fast_tokenizer, pack_pieces, packed_documents, packing_plan, token_pieces
from tests.llm.oracle import SCALE

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fast_tokenizer_gives_equal_ids():
    plain = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        fast = fast_tokenizer(file.read())
    rng = random.Random(1)
    signs = ["a", "The", "'s", "'ll", " ", "  ", "\n", "\t", "é", "Ü", "ß", "12", "٣", ".", "$$", "\xa0", "\u200b", "漢字", "😀", "<|endoftext|>", "e\u0301", "\r\n"]
    for text in ["".join(rng.choices(signs, k=rng.randint(0, 15))) for _ in range(500)] + ["keit" * 20_000]:
        assert list(fast.encode_to_numpy(text, allowed_special="all")) == plain.encode(text, add_special_tokens=False).ids


def test_plan_holds_every_piece_in_few_sequences():
    rng = np.random.default_rng(2)
    lengths = np.minimum(2048, rng.lognormal(6, 1, 200_000).astype(int) + 1)
    histogram = dict(Counter(lengths.tolist()))
    plan = packing_plan(histogram)
    held = Counter()
    for pattern, times in plan:
        assert sum(pattern) <= 2048 and times > 0
        held.update({n: k * times for n, k in Counter(pattern).items()})
    assert held == histogram
    assert sum(times for _, times in plan) <= 1.01 * lengths.sum() / 2048 + 1
    assert packing_plan({}) == [] and packing_plan({7: 1}) == [((7,), 1)]


def assert_packed(rows, texts):
    """Every document's tokens stand once in the sequences, without gaps."""
    tokenizer = Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for k, r in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == 2048)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    return len(sequences)


def test_stored_documents_are_packed(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{SCALE}/documents.parquet").collect()}
    rows = packed_documents(spark, SCALE).collect()
    assert assert_packed(rows, texts) <= 1.02 * sum(r.length for r in rows) / 2048 + 1


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (None, "a", 5), (None, "a", 5), (3, "a b " * 100_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    packed = pack_pieces(token_pieces(docs, FILE)).collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
    assert sorted(r.length for r in packed if r.doc_id != 3) == [1, 1, 2, 2]
    assert pack_pieces(token_pieces(docs.limit(0), FILE)).count() == 0


def test_very_long_runs_of_one_kind(spark):
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "x" * 1_000_000, "!?" * 500_000]
    pieces = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), FILE)
    ids = {}
    for row in pieces.orderBy("doc_id", "piece").collect():
        ids[row.doc_id] = ids.get(row.doc_id, []) + np.frombuffer(row.ids, "<u4").tolist()
    complete = Tokenizer.from_file(FILE)
    assert ids == {i: [*complete.encode(text, add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}
