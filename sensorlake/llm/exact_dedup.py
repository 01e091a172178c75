"""Exact duplicates of texts, found by refinement: length, then prefix hash, then full digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.storage import read_table, stored

#: Characters that don't count when texts are compared.
BLANKS = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 256

DUPLICATE_TEXTS_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", all_digests: bool = False) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Texts are equal when identical without blanks. Of a group, the row with the
    longest original text stays, then the smallest id. Returns ``id_col``,
    keep_id, group_size, kept and digest, the SHA-256 of the text without
    blanks. Rows that share one id are told apart only by their texts; a null
    id is kept apart from all others in sorting (nulls last).

    Rows are grouped by length first and by the hash of a prefix next. Only
    rows whose group still has company get a full digest; others have a null
    digest, unless ``all_digests`` asks for every row's. The first scan then
    computes it, which saves the second.
    """
    bare = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), BLANKS, "")
    rows = docs.select(
        F.col(id_col).alias("id"), F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"), bare.alias("bare")
    )
    key = ["length", "prefix"]
    measured = [F.length("bare").alias("length"), F.xxhash64(F.substring("bare", 1, PREFIX_CHARS)).alias("prefix")]
    if all_digests:
        found = stored(rows.select("id", "chars", *measured, F.sha2("bare", 256).alias("digest")), "text-digests")
        marked = found
    else:
        sizes = stored(rows.select("id", "chars", *measured), "text-sizes")
        lengths = sizes.groupBy("length").count().where("count > 1").select("length")
        shared = sizes.join(lengths, "length", "left_semi").groupBy(key).count().where("count > 1").select(key)
        shared = stored(shared, "text-prefixes")
        again = rows.select("id", "chars", "bare", *measured).join(shared, key, "left_semi")
        marked = stored(again.select("id", "chars", *key, F.sha2("bare", 256).alias("digest")), "text-digests")
        alone = sizes.join(shared, key, "left_anti").withColumn("digest", F.lit(None).cast("string"))
        found = marked.unionByName(alone)
    key = [*key, "digest"]
    order = F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("unnamed"), "id")
    groups = marked.groupBy(key).agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    groups = stored(groups.select(*key, F.col("first.id").alias("keep_id"), "group_size"), "text-groups")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.join(groups, key, "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        "digest",
    )


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its equals, and its text's digest."""
    found = exact_duplicates(read_table(spark, folder, "documents"), all_digests=True)
    return found.withColumnRenamed("digest", "text_sha256")
