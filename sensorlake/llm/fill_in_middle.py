"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix at two places that its id decides.
Its output has the middle last, each part behind a marker. Within a batch every
byte of one part moves by the same distance. So a difference array that holds
the changes of distance at the parts' starts gives, summed up, every byte's new
place, and one scatter writes all outputs. Restoring gathers the other way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.storage import read_table
from sensorlake.llm.text import text_bytes, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
MARK = len(PREFIX)
#: Bytes that are moved at once.
BLOCK = 1 << 20


def new_places(starts: np.ndarray, distances: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Blocks of ``size`` bytes with the place that each byte goes to or comes from.

    Bytes from ``starts[i]`` to the next start are ``distances[i]`` away from it.
    Starts ascend. Of equal ones, which begin empty parts, the last one counts.
    """
    changes, distance = np.diff(distances, prepend=0), 0
    for first in range(0, size, BLOCK):
        block = slice(first, min(size, first + BLOCK))
        low, high = np.searchsorted(starts, [block.start, block.stop])
        moved = np.zeros(block.stop - first, np.int64)
        np.add.at(moved, starts[low:high] - first, changes[low:high])
        moved[0] += distance
        moved = np.cumsum(moved)
        distance = moved[-1]
        yield block, moved + np.arange(block.start, block.stop)


def _texts(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, buffers).cast(pa.string())


def rearranged(texts: pa.Array, forms: np.ndarray, prefix: np.ndarray, middle: np.ndarray) -> pa.Array:
    """The output of every text. ``prefix`` and ``middle`` are its parts' lengths in bytes."""
    data, at = text_bytes(texts)
    size = np.diff(at)
    cut = forms != PLAIN
    prefix, middle = np.where(cut, prefix, size), np.where(cut, middle, 0)
    suffix = size - prefix - middle
    first = np.where(forms == SUFFIX_FIRST, suffix, prefix)
    to = np.concatenate([[0], np.cumsum(size + 3 * MARK * cut)])
    marks = np.stack([to[:-1], to[:-1] + MARK + first, to[:-1] + 2 * MARK + prefix + suffix])
    behind = marks + MARK * cut
    prefix_to = np.where(forms == SUFFIX_FIRST, behind[1], behind[0])
    suffix_to = np.where(forms == SUFFIX_FIRST, behind[0], behind[1])
    starts = np.stack([at[:-1], at[:-1] + prefix, at[:-1] + prefix + middle], 1)
    ends = np.stack([prefix_to, behind[2], suffix_to], 1)

    out = np.zeros(to[-1], np.uint8)
    for block, places in new_places(starts.ravel(), (ends - starts).ravel(), len(data)):
        out[places] = data[block]
    for form, names in ((PREFIX_FIRST, (PREFIX, SUFFIX, MIDDLE)), (SUFFIX_FIRST, (SUFFIX, PREFIX, MIDDLE))):
        for name, places in zip(names, marks[:, forms == form]):
            out[places[:, None] + np.arange(MARK)] = np.frombuffer(name.encode(), np.uint8)
    return _texts(out, to)


def restored(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that :func:`rearranged` made ``outputs`` of, found by the markers in them."""
    data, at = text_bytes(outputs)
    cut = np.flatnonzero(forms != PLAIN)
    opening = np.flatnonzero(data[: -MARK + 1] == ord("<"))
    marks = opening[np.isin(data[opening + 1], [ord(x[1]) for x in (PREFIX, SUFFIX, MIDDLE)]) & (data[opening + 2] == ord(">"))]
    owner = np.searchsorted(at, marks, "right") - 1
    marks = marks[(forms[owner] != PLAIN) & (marks + MARK <= at[owner + 1])].reshape(len(cut), 3)

    parts = np.repeat(at[:-1, None], 3, 1)
    sizes = np.stack([np.diff(at), 0 * at[1:], 0 * at[1:]], 1)
    begin, end = marks + MARK, np.concatenate([marks[:, 1:], at[cut + 1, None]], 1)
    order = np.where((forms[cut] == SUFFIX_FIRST)[:, None], [1, 2, 0], [0, 2, 1])
    parts[cut], sizes[cut] = np.take_along_axis(begin, order, 1), np.take_along_axis(end - begin, order, 1)
    to = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(to[-1], np.uint8)
    for block, places in new_places(to[:-1], parts.ravel() - to[:-1], len(out)):
        out[block] = data[places]
    return _texts(out, to[::3])


def _by_slices(change: Callable[..., pa.Array]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces the first column, named text, by ``change`` of it and the columns after ``form``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, first = 0, batch.schema.get_field_index("form")
            for texts in text_slices(batch.column(0)):
                rows = batch.slice(at, len(texts))
                more = [c.to_numpy(zero_copy_only=False) for c in rows.columns[first:]]
                yield rows.set_column(0, "text", change(texts, more[0].astype(str), *more[1:]))
                at += len(texts)

    return run


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """Every row's training text: ``id_col``, n, form, prefix_chars, middle_chars and output.

    Form ``psm`` has the prefix first, ``spm`` the suffix; the middle is last in
    both. About ``plain_percent`` of the texts stay as they are (``plain``), and so do empty
    texts and those that hold a marker. Of the others, ``suffix_first_percent``
    are ``spm``. Lengths are in code points, null where the form is plain.

    Null texts count as empty, a null id as an empty one. Rows with equal ids are
    cut by the same numbers. Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)

    def drawn(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(id_col).alias("id"))
    rows = rows.select("*", F.length("text").cast("long").alias("n"), *[drawn(i).alias(f"h{i}") for i in range(4)])
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (
        F.when((F.col("n") == 0) | marked | (F.col("h2") % 100 >= 100 - plain_percent), PLAIN)
        .when(F.col("h3") % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    cuts = [F.col(f"h{i}") % (F.col("n") + 1) for i in range(2)]
    rows = rows.select("text", "id", "n", F.least(*cuts).alias("cut"), F.greatest(*cuts).alias("end"), form.alias("form"))
    part = [F.expr("octet_length(substring(text, 1, int(cut)))"), F.expr("octet_length(substring(text, int(cut) + 1, int(end - cut)))")]
    rows = rows.select("*", part[0].cast("long").alias("prefix"), part[1].cast("long").alias("middle"))
    kind = rows.schema["id"].dataType.simpleString()
    made = rows.mapInArrow(_by_slices(rearranged), f"text string, id {kind}, n long, cut long, end long, form string, prefix long, middle long")
    cut = F.col("form") != PLAIN
    lengths = [F.when(cut, F.col("cut")).alias("prefix_chars"), F.when(cut, F.col("end") - F.col("cut")).alias("middle_chars")]
    return made.select(F.col("id").alias(id_col), "n", "form", *lengths, F.col("text").alias("output"))


def with_restored_text(outputs: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """All columns of ``outputs`` and ``restored``, the text that an output was made of."""
    kept = F.struct(*[F.col(c) for c in outputs.columns if c != "restored"]).alias("kept")
    rows = outputs.select(F.col(output_col).alias("text"), kept, F.col(form_col).alias("form"))
    made = rows.mapInArrow(_by_slices(restored), rows.schema)
    return made.select("kept.*", F.col("text").alias("restored"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The form and cuts of every document, with digests of its output and of the text restored from it."""
    made = with_restored_text(fill_in_middle(read_table(spark, folder, "documents")))
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
