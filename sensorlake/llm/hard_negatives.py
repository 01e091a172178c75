"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products of whole numbers, and must be exact. Several
candidates share one wide number: their components, shifted up to zero or more,
lie in separate bit fields of it. One multiplication per component of the anchor then
serves all of them, and the sums are read back from the fields.

Every anchor meets every row in cells of a grid: one side is a group of
anchors, the other a slice of the table that passes by while only the best
rows for each anchor are held.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

#: Whole numbers up to 2**EXACT_BITS are exact in floating point.
EXACT_BITS = 53
#: A cell has about this many anchors and at most about this many rows.
CELL_ANCHORS, CELL_ROWS = 8192, 1 << 22
#: Small tables are cut into this many slices too, so that several tasks share the work.
LEAST_SLICES = 24
#: Scores that a task computes at once.
TILE_SCORES = 1 << 21
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def whole_vectors(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), max(1, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * scale)


def exact_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all anchors (rows) with all candidates (columns) of whole-number vectors."""
    width = min(anchors.shape[1], candidates.shape[1])
    anchors, candidates = anchors[:, :width], candidates[:, :width]
    low_a, low_c = anchors.min(), candidates.min()
    raised_a, raised_c = anchors - low_a, candidates - low_c
    largest = int(raised_a.max()) * int(raised_c.max()) * width
    bits = max(1, largest.bit_length())
    if max(bits, int(abs(anchors).max() * abs(candidates).max() * width).bit_length()) > EXACT_BITS:
        whole = np.frompyfunc(int, 1, 1)
        return (whole(anchors) @ whole(candidates).T).astype(np.int64)
    fields = EXACT_BITS // bits
    packed = np.pad(raised_c, ((0, -len(candidates) % fields), (0, 0))).reshape(-1, fields, width)
    packed = np.tensordot(2.0 ** (bits * np.arange(fields)), packed, (0, 1))
    sums = (raised_a @ packed.T).astype(np.int64)
    sums = (sums[:, :, None] >> (bits * np.arange(fields))) & ((1 << bits) - 1)
    raised = low_a * candidates.sum(1) + low_c * anchors.sum(1)[:, None] - low_a * low_c * width
    return sums.reshape(len(anchors), -1)[:, : len(candidates)] + raised.astype(np.int64)


class BestRows:
    """The best ``count`` rows for every range of scores that a group of anchors asks for.

    Candidates come in ascending order of id, so of equal scores the earlier one stays.
    """

    def __init__(self, asked: pa.Table, scale: int, same: bool, count: int):
        self.ids = asked["id"].to_numpy()
        self.labels = asked["label"].to_numpy()
        self.vectors = whole_vectors(asked["vector"].combine_chunks(), scale)
        ranges = asked["ranges"].combine_chunks()
        self.anchor = np.repeat(np.arange(len(self.ids)), ranges.value_lengths().to_numpy(zero_copy_only=False))
        self.key, self.least, self.most = (ranges.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
        self.least = self.least.copy()
        self.first = np.searchsorted(self.anchor, np.arange(len(self.ids) + 1))
        self.same, self.count = same, count
        self.held = np.zeros((3, 0), np.int64)  # range, score, id

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        step = max(1, TILE_SCORES // len(self.ids))
        for at in range(0, len(ids), step):
            self._add(ids[at : at + step], labels[at : at + step], vectors[at : at + step])

    def _add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = exact_scores(self.vectors, vectors)
        # What no range of an anchor takes is left out before ranges are looked at one by one.
        wanted = (labels == self.labels[:, None]) == self.same
        wanted &= (scores >= np.minimum.reduceat(self.least, self.first[:-1])[:, None]) & (ids != self.ids[:, None])
        wanted &= scores <= np.maximum.reduceat(self.most, self.first[:-1])[:, None]
        anchors, rows = np.nonzero(wanted)
        ranges = np.diff(self.first)[anchors]
        slot = np.repeat(self.first[anchors] - np.cumsum(ranges) + ranges, ranges) + np.arange(ranges.sum())
        score, row = np.repeat(scores[anchors, rows], ranges), np.repeat(ids[rows], ranges)
        fits = (score >= self.least[slot]) & (score <= self.most[slot])
        if not fits.any():
            return
        held = np.concatenate([self.held, np.stack([slot[fits], score[fits], row[fits]])], 1)
        held = held[:, np.lexsort((held[2], ~held[1], held[0]))]
        rank = np.arange(held.shape[1]) - np.searchsorted(held[0], held[0])
        self.held = held[:, rank < self.count]
        full = rank == self.count - 1
        self.least[held[0, full]] = held[1, full] + 1

    def result(self) -> pa.RecordBatch:
        slot, score, row = self.held
        columns = [self.ids[self.anchor[slot]], self.key[slot], row, score]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "key", "row", "score"])


def best_rows(rows: DataFrame, asked: DataFrame, same: bool, count: int, scale: int) -> DataFrame:
    """For every range of scores asked for, its ``count`` best rows: anchor, key, row, score and rank.

    ``rows`` has id, label and vector; ``asked`` has these of the anchors, and
    ``ranges``, a list of (key, least, most). Rows must have the anchor's label
    if ``same``, else another one. An anchor never finds itself.
    """
    slices = max(LEAST_SLICES, -(-rows.count() // CELL_ROWS))
    groups = max(1, -(-asked.count() // CELL_ANCHORS))

    def dealt(frame: DataFrame, own: int, others: int, cell: str) -> DataFrame:
        frame = frame.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(own)))
        return frame.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn("cell", F.expr(cell)).drop("own", "other")

    anchors = dealt(asked, groups, slices, f"own * {slices} + other")
    slices_ = dealt(rows.withColumn("ranges", F.lit(None).cast(asked.schema["ranges"].dataType)), slices, groups, f"other * {slices} + own")
    cells = anchors.unionByName(slices_).select("cell", F.col("ranges").isNull().alias("row"), "id", "label", "vector", "ranges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, asked, best = None, [], None
        for batch in batches:
            kinds = 2 * batch.column(0).to_numpy() + batch.column(1).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)]
            for start, stop in zip(cuts, cuts[1:]):
                part = batch.slice(start, stop - start)
                if kinds[start] // 2 != cell:
                    if best:
                        yield best.result()
                    cell, asked, best = kinds[start] // 2, [], None
                if kinds[start] % 2 == 0:
                    asked.append(part)
                elif asked:
                    best = best or BestRows(pa.Table.from_batches(asked), scale, same, count)
                    best.add(part["id"].to_numpy(), part["label"].to_numpy(), whole_vectors(part["vector"], scale))
        if best:
            yield best.result()

    found = cells.repartition(groups * slices, "cell").sortWithinPartitions("cell", "row", "id")
    found = found.mapInArrow(run, "anchor long, key long, row long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    share: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of another label just below.

    ``anchors`` is a condition on ``rows``. Components are multiplied by
    ``scale`` and rounded down; a score is the inner product. An anchor's
    positives are the ``positives`` best other rows of its label. A positive's
    negatives score between ``share`` percent of the positive's score. Higher scores come
    first, then smaller ids.

    Rows with a null id or label, or with a vector that is null or has null or
    infinite components or NaN, take no part. Of rows with one id, the one with
    the smallest label, then vector counts. Components that a shorter vector lacks are 0.
    Scores beyond 64 bits are an error. Other columns are left out. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    used = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
    used = used.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), anchors.alias("anchor"))
    used = used.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("kept")).select("id", "kept.*")
    used = stored(used, "vectors")
    asked, used = used.where("anchor").drop("anchor"), used.drop("anchor")

    everything = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(LOWEST).alias("least"), F.lit(HIGHEST).alias("most")))
    found = best_rows(used, asked.withColumn("ranges", everything), True, positives, scale)
    found = stored(found.select(F.col("anchor").alias("id"), F.col("row").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = (F.col("positive_score").cast("decimal(38,0)") * part / 100 for part in share)
    span = F.struct(F.col("positive_id").alias("key"), F.ceil(low).cast("long").alias("least"), F.floor(high).cast("long").alias("most"))
    ranges = found.groupBy("id").agg(F.collect_list(span).alias("ranges"))
    near = best_rows(used, asked.join(ranges, "id"), False, negatives, scale)
    near = near.select(F.col("anchor").alias("id"), F.col("key").alias("positive_id"), "rank", F.col("row").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(found, ["id", "positive_id"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
