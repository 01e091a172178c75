import re

from sensorlake.llm.decontamination import benchmark_leaks, contaminated_documents
from tests.llm.oracle import SCALE

# Questions made up for the tests.
ITEM = "If Anna buys 12 apples for 3 dollars and gives 12 apples to Paul, how many apples does Anna have left after 2 days?"
OTHER_VALUES = ITEM.replace("Anna", "Maria").replace("12", "31").replace("2 days", "9 weeks").replace("3 d", "7 d")


def leaks(spark, docs, items=((1, ITEM), (2, "No idea"), (3, None), (4, ""))):
    docs = spark.createDataFrame(docs, "doc_id long, text string, coverage string")
    items = spark.createDataFrame(list(items), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.same_values for r in contaminated_documents(docs, items).collect()}


def test_items_with_other_values_are_found(spark):
    mixed = OTHER_VALUES.replace("31 apples to", "44 apples to").replace("does Maria", "does Boris")
    docs = [
        (1, f"Some words. {ITEM} More words."),
        (2, f"Some words. {OTHER_VALUES}"),
        (3, mixed.replace("Maria buys", "Clara buys")),
        (4, ITEM[:60]),
        (5, "no, idea!"),
        (6, "no idea at all"),
        (7, None),
        (8, ""),
        (None, ITEM),
        (9, "filler words here " * 50_000 + ITEM),
        (9, "filler"),
    ]
    assert leaks(spark, [(*d, "own") for d in docs]) == {(1, 1): True, (2, 1): False, (5, 2): True, (9, 1): True}


def test_one_occurrence_is_enough(spark):
    series = "Zoe gave 3 apples to Bob, gave 5 apples to Cid, gave 7 apples to Dan and gave 9 apples to Eve."
    numbers = "2, 4, 8, 16, 32, 64, 128, 256, 512"
    docs = [
        (1, f"{ITEM} {OTHER_VALUES}"),
        (2, f"{OTHER_VALUES} {OTHER_VALUES.replace('31', '55').replace('Maria', 'Clara')}"),
        (3, f"Some words. {series}"),
        (4, f"The row is {numbers} and so on"),
        (5, "The row is 1, 2, 3, 4, 5, 6, 7, 8, 9 and so on"),
        (6, series.replace("3", "4").replace("Bob", "Kim").replace("7", "8")),
        (7, ITEM.replace("12", "31")),
        (7, ITEM.replace("12", "55")),
    ]
    found = leaks(spark, [(*d, "own") for d in docs], [(1, ITEM), (2, series), (3, numbers)])
    assert found == {(1, 1): True, (2, 1): False, (3, 2): True, (4, 3): True, (6, 2): False, (7, 1): False}


def test_case_and_place_do_not_matter(spark):
    short = "What do Anna and Paul pay for 7 red apples?"
    docs = [
        (1, f"Some words. {ITEM.upper()} More words."),
        (2, f"some words. {ITEM.lower()}"),
        (3, f"12) {short}"),
        (4, f"(a) {short.replace('7', '9').replace('Paul', 'Boris')}"),
        (5, ITEM.upper().replace("12", "31")),
        (6, "SOME OTHER WORDS IN UPPER CASE THAT BUY 12 APPLES FOR 3 DOLLARS"),
    ]
    found = leaks(spark, [(*d, "own") for d in docs], [(1, ITEM), (2, short)])
    assert found == {(1, 1): True, (2, 1): True, (3, 2): True, (4, 2): False, (5, 1): False}


def test_empty_tables(spark):
    assert leaks(spark, []) == {}
    assert leaks(spark, [(1, ITEM, "own")], []) == {}


def test_verbatim_items_are_found_in_stored_documents(spark):
    docs = spark.read.parquet(f"{SCALE}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{SCALE}/benchmark.parquet").collect()
    plain = lambda text: " ".join(re.findall(r"\w+", text.lower()))
    want = {(d.doc_id, i.item_id) for i in items for d in docs if plain(i.text) in plain(d.text)}
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, SCALE).collect()}
    assert want and want <= got
