"""From raw documents to packed training sequences, in five stages.

    run(spark, folder)

reads ``documents`` and ``benchmark`` in ``folder``. Every stage is stored
before the next one starts, so a failed run can be looked into stage by stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.decontamination import contaminated_documents
from sensorlake.llm.language_id import UNDETERMINED, fit_languages, has_letters, identified_language
from sensorlake.llm.line_dedup import drop_repeated_lines
from sensorlake.llm.near_dedup import near_duplicates
from sensorlake.llm.packing import pack_pieces, token_pieces
from sensorlake.llm.storage import FILTER_BITS, bit_filter, has_bits, read_table, stored


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which a language can be told; those without any letter go.

    Where no document has a language to learn from, all with letters stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(has_letters(F.col("text")))
    language = identified_language(model, F.col("text"))
    return docs.withColumn("__lang", language.getField("lang")).where(F.col("__lang") != UNDETERMINED).drop("__lang")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds. n_chars, if there is one, follows the new text."""
    others = F.struct(F.lit(0).alias("text"), *[c for c in docs.columns if c != "text"]).alias("others")
    kept = drop_repeated_lines(docs.select("doc_id", "text", others))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return kept.select(*[new.get(c, F.col(f"others.`{c}`")) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id. Equal rows count as one."""
    groups = stored(near_duplicates(docs).select("doc_id", "kept"), "near-duplicates")
    # Stored by themselves, the dropped ids are a small table while they are few, and documents stay where they are.
    dropped = stored(groups.where(~F.col("kept")).select("doc_id"), "dropped-documents")
    left = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    # Only rows that share their id can be equal. So no others are moved to be compared,
    # but for the few that a filter of fixed size takes for them.
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("bit")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select(bit).distinct()
    known = spark.sparkContext.broadcast(bit_filter(repeated))

    @F.arrow_udf("boolean")
    def may_repeat(bits: pa.Array) -> pa.Array:
        return pa.array(has_bits(known.value, bits.to_numpy()))

    return left.where(~may_repeat(bit)).union(left.where(may_repeat(bit)).distinct())


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = contaminated_documents(docs, read_table(spark, folder, "benchmark"))
    return docs.join(stored(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where the tokens of each document stand in the training sequences."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_pieces(pieces.drop("ids"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("language", with_language),
    ("lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all documents that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
