"""Near-duplicate texts by 64-bit fingerprints that differ in few bits.

A bit of a text's fingerprint is the majority of that bit in the hashes of its
word shingles. Two fingerprints at most ``distance`` bits apart meet halfway:
some number lies within half the distance of both. So every distinct
fingerprint emits all numbers in that ball around it, and those that meet in
one number are linked. The balls' size depends on the distance, not on the data,
and no more fingerprints than one ball holds can meet in one number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorlake.llm.components import connected_components
from sensorlake.llm.storage import read_table, stored
from sensorlake.llm.text import text_slices

BITS, SEED = 64, 42
#: Shingles whose bits a task counts at once.
BLOCK = 1 << 16


def fingerprint(text: str, width: int) -> int:
    """Majority bits of the hashes of the text's shingles of ``width`` words, repeats included.

    Words are what stands between blanks, A-Z in lower case. Fewer words than
    ``width`` are one shingle. Without words the fingerprint is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(width, len(words))
    starts = np.concatenate([[0], ends[:-width]]).tolist()
    ends = (ends[width - 1 :] - 1).tolist()
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), BLOCK):
        pairs = zip(starts[at : at + BLOCK], ends[at : at + BLOCK])
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in pairs], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts), bitorder="little").tobytes(), "little", signed=True)


def ball(radius: int) -> list[tuple[int, int]]:
    """All ways to change up to ``radius`` bits, as (bits changed, mask)."""
    masks = [(n, sum(1 << b for b in bits)) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [(n, mask - (mask >> BITS - 1 << BITS)) for n, mask in masks]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links, as (a, b), that join all of the distinct ``print`` values at most ``distance`` bits apart.

    Where fingerprints meet in a number, those within the smaller half of the
    distance are near all others there, so each one is linked to the least of them only.
    """
    near, far = distance // 2, distance - distance // 2
    masks = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(mask).cast("long").alias("mask")) for n, mask in ball(far)])
    variants = prints.select("print", F.inline(masks)).select(F.col("print").bitwiseXOR(F.col("mask")).alias("variant"), "n", "print")
    met = variants.groupBy("variant").agg(
        F.min(F.when(F.col("n") <= near, F.col("print"))).alias("b"), F.collect_set("print").alias("met")
    )
    links = met.where("size(met) > 1 AND b IS NOT NULL").select(F.explode("met").alias("a"), "b").distinct()
    return links.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, distance: int = 2) -> DataFrame:
    """Every row with its text's fingerprint and the smallest id that links reach.

    Texts are linked if their fingerprints differ in at most ``distance`` bits.
    Null texts count as empty; texts without words have fingerprint 0 and are
    linked like others. Repeated rows are copies. A null id is a component's id only if it
    has no other. Returns ``id_col``, fingerprint (16 hex digits) and component_id.
    """

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), words) for texts in text_slices(batch.column(1)) for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = stored(texts.mapInArrow(printed, f"id {texts.schema['id'].dataType.simpleString()}, print long"), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints, distance))
    grouped = prints.join(groups, F.col("print") == F.col("node"), "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    reached = stored(grouped.join(least, "component").select("print", "component_id"), "fingerprint-components")
    return rows.join(reached, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose fingerprints of three-word shingles differ in at most two bits."""
    return similar_fingerprints(read_table(spark, folder, "documents"), words=3)
