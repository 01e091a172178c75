import random

from sensorlake.llm.license_scan import LICENSE_PHRASES_SQL, NoticeAutomaton, document_licenses, scan_licenses
from tests.llm.oracle import SCALE, assert_matches_sql


def test_longest_runs_match_brute_force():
    rng = random.Random(3)
    letters = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    for _ in range(60):
        notices = [(letters(rng.randint(1, 12)), str(k)) for k in range(3)]
        phrases = [(letters(2), "p"), (letters(3), "q")]
        machine = NoticeAutomaton(notices, phrases)
        text = letters(40).split()
        found, runs = machine.scan([w.encode() for w in text])
        want = [(k, i) for k, (p, _) in enumerate(phrases) for i in range(40) if text[i : i + len(p.split())] == p.split()]
        assert sorted(found) == sorted(want)
        known = [f" {t} " for t, _ in notices + phrases]
        stands = lambda i, j: any(f" {' '.join(text[i:j])} " in t for t in known)
        longest = [max(n for n in range(j + 1) if n == 0 or stands(j - n, j)) for j in range(41)]
        want = [(n, j - 1) for j, n in enumerate(longest) if n >= 3 and (j == 40 or longest[j + 1] != n + 1)]
        assert [(n, at) for _, n, at in runs] == want


def test_labels_and_odd_texts(spark):
    rows = [
        (1, "x. Released under the MIT License. all rights, Reserved", "own"),
        (2, "licensed under the Apache license version 2.0 see cc-by cc by", "own"),
        (3, None, "own"),
        (4, "", "own"),
        (5, "the public license of general interest under this version", "own"),
        (6, "word " * 200_000 + "general public license", "own"),
    ]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()}
    assert (got[1].labels, got[1].base_labels, got[1].first_word, got[1].n_base) == ("mit,reserved", "reserved", 6, 1)
    assert (got[2].labels, got[2].n_base, got[2].first_word, got[2].last_word) == ("apache,cc-by", 2, 9, 11)
    assert [(got[i].n_words, got[i].labels, got[i].first_word, got[i].score) for i in (3, 4)] == [(0, "", None, 0.0)] * 2
    assert got[5].labels == ""
    assert (got[6].n_words, got[6].last_word, got[6].labels) == (200_003, 200_000, "gpl")


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "text string")).count() == 0


def test_query_matches_sql(spark):
    frame = document_licenses(spark, SCALE)
    base = frame.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert_matches_sql(base, LICENSE_PHRASES_SQL, "documents")
    assert frame.where("labels not like '%' || base_labels || '%' or score < 0 or score > 1").count() == 0


def test_parts_of_a_notice_count_in_its_order_only():
    notice = "you may use copy and change this work you may sell and give this work away".split()
    machine = NoticeAutomaton([(" ".join(notice), "own")], [])

    def covered(words):
        spans = machine.spans(machine.scan([w.encode() for w in words])[1])
        return max(share for *_, share in spans), len(spans)

    assert covered(notice) == covered([*notice[:8], "indeed", *notice[8:]]) == (1.0, 1)
    share, chains = covered([*notice[8:], "indeed", *notice[:8]])
    assert share < 0.6 and chains > 1
