"""Lines that many documents share: all but the first document lose them.

Two Bloom filters are built over the line keys of all documents: bits seen at
least once, and bits seen by at least two documents. A line whose bits were all
seen twice is a suspected repeat. Only suspects are shuffled, as digests with
document ids, to confirm repeats exactly and choose the first holder.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.storage import FILTER_BITS, bit_filter, has_bits, read_table, stored

BLANKS = " \t\n\v\f\r"
MIN_CHARS = 10


def line_digest(line: str) -> bytes | None:
    """Digest of a line's key: stripped, A-Z in lower case; None for keys that are too short."""
    key = line.strip(BLANKS)
    return blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= MIN_CHARS else None


def _document_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Per batch: ids, each document's distinct line digests, and its bits in the filters."""
    for batch in batches:
        ids, digests = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = {line_digest(line) for line in text.split("\n")} - {None}
            ids += [doc_id] * len(own)
            digests += own
        halves = np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2)
        yield np.array(ids, dtype=np.int64), digests, (halves % np.uint64(FILTER_BITS)).astype(np.int64)


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, bits in _document_lines(batches):
        yield pa.RecordBatch.from_arrays([pa.array(bits.ravel())], ["bit"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that a document with a smaller id also holds.

    Texts are split at ``\\n``. A line's key is the line without blanks at both
    ends, A-Z in lower case. Keys of at least 10 characters that occur in two
    or more documents lose all their lines except in the document with the
    smallest id; there every copy stays. Rows with one id count as one
    document. Rows with a null id keep all lines and don't count as holders.
    A null text becomes one empty line. Ids are integers.

    Returns all columns with the new text, and n_lines (before) and n_dropped.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    seen = texts.mapInArrow(_bits, "bit long").groupBy("bit").count()
    twice = docs.sparkSession.sparkContext.broadcast(bit_filter(seen.where("count > 1")))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, digests, bits in _document_lines(batches):
            hit = has_bits(twice.value, bits).all(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[hit]), pa.array([digests[i] for i in np.flatnonzero(hit)], pa.binary())], ["id", "line"]
            )

    held = stored(texts.mapInArrow(suspects, "id long, line binary"), "suspected-lines")
    first = held.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    first = stored(first.select("line", "first"), "repeated-lines")
    lost = held.join(first, "line").where("id > first").groupBy("id").agg(F.collect_set("line").alias("__lost"))
    lost = stored(lost, "lines-to-drop").withColumnRenamed("id", "__id")

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, lost):
            lines = text.split("\n")
            gone = set() if gone is None else set(gone)
            kept = [x for x in lines if line_digest(x) not in gone] if gone else lines
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(lost, docs[id_col] == F.col("__id"), "left")
    new = joined.withColumn("__new", without(F.coalesce(F.col(text_col), F.lit("")), "__lost"))
    counts = {"n_lines": F.col("__new.n_lines"), "n_dropped": F.col("__new.n_dropped")}
    return new.withColumns({text_col: F.col("__new.text"), **counts}).drop("__new", "__lost", "__id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and the digest of the text that is left."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
