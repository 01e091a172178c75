import pyarrow as pa
from pyspark.sql import functions as F

from sensorlake.llm.language_id import codewords, document_languages, fit_languages, identify_languages
from tests.llm.oracle import SCALE


def test_codewords_keep_their_distance():
    for n in (2, 3, 4, 5, 6, 30, 100):
        codes = codewords(n)
        assert codes.shape[0] == n and (abs(codes.sum(0)) < n).all()
        assert min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i)) >= max(1, codes.shape[1] // 5)


def test_odd_texts(spark):
    words = {"en": "the house and the garden with that thing", "de": "der Garten und das schöne Haus ist nicht groß"}
    rows = [(i, words[x], x, 7) for i in range(40) for x in words]
    rows += [(100, None, "en", 7), (101, "", "en", 7), (102, "12 + 3 = 15!", "en", 7), (103, "the garden", None, 7), (104, "schöne " * 100_000, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in identify_languages(docs).collect() if r.doc_id >= 100}
    assert [got[i].lang_pred for i in range(100, 105)] == ["und", "und", "und", "en", "de"]
    assert got[101].score == 0 and 0.5 < got[104].score <= 1


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs).first().lang_pred == "und"
    assert identify_languages(docs.limit(0)).count() == 0
    one = fit_languages(spark.createDataFrame([("a text", "en")], "text string, lang string"))
    assert one.languages == ["en"]


def test_held_out_accuracy(spark):
    truth = spark.read.parquet(f"{SCALE}/documents.parquet").select("doc_id", "lang")
    judged = document_languages(spark, SCALE).join(truth, "doc_id").where("held_out")
    right, rows = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 20 and right > 0.95


def test_neighbours_do_not_count(spark):
    rows = [(1, "the house and a garden", "en"), (2, "das Haus und der Garten", "de")]
    model = fit_languages(spark.createDataFrame(rows, "id long, text string, lang string"))
    together = model.decode(pa.array(["the", "das", "", "der Garten"]))[1]
    alone = [model.decode(pa.array([x]))[1][0] for x in ("the", "das", "", "der Garten")]
    assert list(together) == alone
