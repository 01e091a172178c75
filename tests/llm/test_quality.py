from pyspark.sql import functions as F

from sensorlake.llm.quality import document_grades, label_grades, select_by_grade, train_grades
from tests.llm.oracle import SCALE

# Texts and ratings made up for the tests.
TEXTS = {0: "what a horrid insult this is", 1: "SPAM SPAM !!! *** ###", 2: "this is a calm and useful text"}


def test_grades_are_ordered_and_odd_texts_are_graded(spark):
    docs = spark.createDataFrame([(i, f"{TEXTS[i % 3]} {i}", 5) for i in range(300)], "doc_id long, text string, kept int")
    model = train_grades(docs, docs.select("doc_id", (F.col("doc_id") % 3).alias("grade")))
    assert list(model.thresholds) == sorted(model.thresholds)
    odd = spark.createDataFrame([(0, TEXTS[0], 5), (1, TEXTS[1], 5), (2, TEXTS[2], 5), (3, None, 5), (4, "", 5), (5, "useful " * 100_000, 5)], docs.schema)
    got = {r.doc_id: r for r in select_by_grade(odd, model).collect()}
    assert [got[i].kept for i in range(3)] == [False, True, True]
    assert got[0].expected_grade < got[1].expected_grade < got[2].expected_grade
    assert got[3][2:] == got[4][2:]
    assert all(0 <= r.at_least[1] <= r.at_least[0] <= 1 for r in got.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    ratings = spark.createDataFrame([(1, None), (None, 2), (7, 1)], "doc_id long, grade int")
    model = train_grades(docs, ratings)
    assert select_by_grade(docs, model).first().kept
    assert select_by_grade(docs.limit(0), model).count() == 0


def test_held_out_toxic_documents(spark):
    folder = SCALE.replace("sf0.001", "sf0.1")
    grades = label_grades(spark.read.parquet(f"{folder}/labels.parquet"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    learn = F.crc32(F.col("doc_id").cast("string")) % 3 > 0
    judged = select_by_grade(docs, train_grades(docs, grades.where(learn))).join(grades.where(~learn), "doc_id")
    good = F.col("grade") > 0
    right, all_kept, caught, lost = judged.agg(
        F.avg((F.col("kept") == good).cast("int")), F.avg(good.cast("int")), F.avg(F.when(~good, (~F.col("kept")).cast("int"))), F.avg(F.when(good, (~F.col("kept")).cast("int")))
    ).first()
    assert right > all_kept + 0.02 and caught > 0.4 and lost < 0.02, (right, all_kept, caught, lost)
    assert document_grades(spark, SCALE).count() == spark.read.parquet(f"{SCALE}/documents.parquet").count()
