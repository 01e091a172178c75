import corpus_pipeline
from tests.llm.oracle import SCALE


def test_stages_take_effect(spark, scratch_dir):
    item = "which of the seven small rivers in this country carries the most water in spring"
    line = "a line that stands in two documents"
    text = " ".join(f"w{i}" for i in range(40))
    rows = [
        (1, f"plain words here\n{line}"),
        (2, f"other words there\n{line}"),
        (3, text),
        (4, text + " more"),
        (5, f"before {item} after"),
        (6, "12 34 !!"),
        (7, None),
        (None, "words without an id"),
    ]
    docs = spark.createDataFrame([(i, t, "en", None, 0, i) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, kept long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, scratch_dir)
        left[name] = {r.doc_id for r in docs.collect()}
        if name == "lines":
            assert docs.where("doc_id = 2").first().n_chars == len("other words there")
        assert docs.columns == columns or name == "packing"
    assert left["language"] == left["lines"] == {1, 2, 3, 4, 5, None}
    assert left["near duplicates"] == {1, 2, 3, 5, None}
    assert left["benchmark"] == left["packing"] == {1, 2, 3, None}


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.with_language(spark, docs, "").collect()] == [1]


def test_pipeline_runs_over_stored_documents(spark):
    packed = corpus_pipeline.run(spark, SCALE)
    assert packed.count() > 100 and packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_equal_rows_and_columns_named_like_counts(spark):
    text = "a line of its own\nsome more words that nobody else has"
    rows = [(1, text, "x")] * 3 + [(None, "no id", "y")] * 2 + [(2, text + " here", "z"), (3, "other words", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    assert sorted(r.n_lines for r in corpus_pipeline.without_repeated_lines(spark, docs, "").collect()) == sorted(r[2] for r in rows)
    left = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted({*rows} - {rows[5]}, key=str)
