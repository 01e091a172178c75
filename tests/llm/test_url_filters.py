from sensorlake.llm.url_filters import PAGE_VERDICTS_SQL, judge_urls, page_verdicts, rule_table
from tests.llm.oracle import SCALE, assert_matches_sql

RULES = [("a.org", "/x", "block"), ("org", "/", "allow"), ("b.org", "", "block"), ("b.org", "", "allow")]


def judged(spark, rows, rules=RULES):
    pages = spark.createDataFrame(rows, "page_id long, url string, rule int")
    return sorted(map(tuple, judge_urls(pages, rule_table(spark, rules)).collect()), key=repr)


def test_longest_rule_wins_on_host_and_subdomains(spark):
    got = judged(spark, [(1, "http://W.A.org/xy?q", 0), (2, "http://za.org/x", 0), (3, "http://b.org", 0), (4, "http://a.org", 0)])
    assert got == [
        (1, "http://W.A.org/xy?q", "w.a.org", "/xy", "a.org/x", "block"),
        (2, "http://za.org/x", "za.org", "/x", "org/", "allow"),
        (3, "http://b.org", "b.org", "", "b.org", "block"),
        (4, "http://a.org", "a.org", "", None, "allow"),
    ]


def test_odd_rows_keep_their_number(spark):
    long = "http://" + "a." * 5000 + "org/" + "p" * 100_000
    got = judged(spark, [(None, None, 0), (None, None, 0), (5, "no scheme", 0), (6, long, 0), (6, long, 0), (7, "", 0)])
    assert [r[0] for r in got] == [5, 6, 6, 7, None, None]
    assert {r[2:] for r in got if r[0] != 6} == {("", "", None, "allow")}
    assert got[1][5] == "allow" and got[1][4] == "org/"


def test_empty_tables(spark):
    assert judged(spark, []) == []
    empty = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert judge_urls(pages, empty, default="block").first().verdict == "block"


def test_query_matches_sql(spark):
    assert_matches_sql(page_verdicts(spark, SCALE), PAGE_VERDICTS_SQL, "pages")
