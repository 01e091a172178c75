"""Near-duplicate texts by SetSketch registers over their word shingles.

A register holds, on an exponential scale, the smallest of the values that a
text's shingles drew for it. Registers of a union are the larger ones of both,
and two texts agree in a register about as often as their shingle sets overlap.

Texts that agree in a whole band of registers are candidates. The joint
likelihood of their registers, given the sets' sizes, estimates the overlap and
leaves out clear misses. What remains linked forms candidate groups, in which
full shingle sets decide. Copies of one set are a single node throughout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.storage import FILTER_BITS, bit_filter, has_bits, read_table, stored
from sensorlake.llm.text import WordCodes, mixed, text_slices, window_hashes

#: Two texts at the threshold meet in no band with a chance below MISS.
BANDS, MISS = 28, 1e-6
#: Registers count in steps of this factor.
BASE = 1.001
LARGEST_VALUE = 60.0
#: Nodes that one task compares; larger groups are compared in pairs of such blocks.
BLOCK_NODES = 4096


def band_rows(similarity: float) -> int:
    """Registers in a band."""
    return max(1, int(math.log(1 - MISS ** (1 / BANDS)) / math.log(similarity))) if similarity < 1 else 8


def shingle_set(text: str, width: int, codes: WordCodes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; of all its words if these are fewer than ``width``."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(window_hashes(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)), min(width, len(words))))


def set_node(shingles: np.ndarray) -> int:
    """A number that names a shingle set."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def set_registers(sets: list[np.ndarray], registers: int) -> np.ndarray:
    """A row of registers for each set.

    Every element draws points in ascending order, each for a random register.
    It stops once its points are beyond all of its set's registers.
    """
    least = np.full((len(sets), registers), np.inf)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    seed = np.concatenate([*sets, np.zeros(0, np.uint64)])
    at, turn, limit = np.zeros(len(seed)), 0, np.zeros(len(sets))
    while len(seed):
        turn += 1
        draw = mixed(seed + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        at = at - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / registers
        place = (mixed(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(least.reshape(-1), owner * registers + place, at)
        active = owner[np.flatnonzero(np.diff(owner, prepend=-1))]
        limit[active] = least[active].max(1)
        going = at < limit[owner]
        seed, at, owner = seed[going], at[going], owner[going]
    steps = np.floor(np.log(LARGEST_VALUE / np.clip(least, 1e-26, LARGEST_VALUE)) / math.log(BASE))
    return np.clip(steps, 0, 65_535).astype("<u2")


def estimated_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of a set to others, from registers and sizes.

    With ``u`` and ``v`` the sizes' shares and J the similarity, a register is
    larger on one side with probability u - vJ, on the other with v - uJ, and
    equal with J. The likelihood's maximum solves a quadratic equation.
    """
    equal, larger = (others == one).sum(1), (others < one).sum(1)
    smaller = len(one) - equal - larger
    u = size / (size + sizes)
    v = 1 - u
    middle = equal * (u * u + v * v) + larger * v * v + smaller * u * u
    root = np.sqrt(np.maximum(0, middle**2 - 4 * len(one) * equal * (u * v) ** 2))
    return (middle - root) / (2 * len(one) * u * v)


def linked_members(members: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[list[int]]:
    """Groups of two or more members that ``near`` links, directly or through others."""
    left = np.arange(members)
    while len(left):
        group, done, left = [int(left[0])], 0, left[1:]
        while done < len(group) and len(left):
            hit = near(group[done], left)
            group += left[hit].tolist()
            left = left[~hit]
            done += 1
        if len(group) > 1:
            yield group


def _near_registers(similarity: float) -> Callable[[dict], Callable]:
    def of(group: dict[str, list]) -> Callable:
        registers = np.frombuffer(b"".join(group["registers"]), "<u2").reshape(len(group["node"]), -1)
        sizes = np.array(group["size"], float)
        least = similarity - 5 * math.sqrt(similarity * (1 - similarity) / registers.shape[1])
        return lambda x, left: estimated_similarity(registers[x], sizes[x], registers[left], sizes[left]) >= least

    return of


def _near_sets(part: int, whole: int) -> Callable[[dict], Callable]:
    def of(group: dict[str, list]) -> Callable:
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        sizes = np.array([len(x) for x in sets])
        names, codes = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.split(codes, np.cumsum(sizes)[:-1])
        live = {"members": np.arange(len(sets)), "codes": codes}

        def near(x: int, left: np.ndarray) -> np.ndarray:
            if 2 * len(left) < len(live["members"]):
                live.update(members=left, codes=np.concatenate([own[i] for i in left]))
            inside = np.zeros(len(names), np.int32)
            inside[own[x]] = 1
            members = live["members"]
            starts = np.concatenate([[0], np.cumsum(sizes[members])[:-1]])
            both = np.add.reduceat(inside[live["codes"]], starts)[np.searchsorted(members, left)]
            return whole * both >= part * (sizes[x] + sizes[left] - both)

        return near

    return of


def _links(near: Callable[[dict], Callable]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links the near members of each run of rows with one ``task`` to the first of them."""

    def compared(group: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(group).to_pydict()
        nodes, a, b = rows["node"], [], []
        for members in linked_members(len(nodes), near(rows)):
            a += [nodes[members[0]]] * (len(members) - 1)
            b += [nodes[i] for i in members[1:]]
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, task = [], None
        for batch in batches:
            tasks = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(tasks)) + 1).tolist(), len(tasks)]
            for start, stop in zip(cuts, cuts[1:]):
                if stop > start:
                    if held and tasks[start] != task:
                        yield compared(held)
                        held = []
                    task = tasks[start]
                    held.append(batch.slice(start, stop - start))
        if held:
            yield compared(held)

    return run


def _linked_within(grouped: DataFrame, details: DataFrame, near: Callable[[dict], Callable]) -> DataFrame:
    """Links between the near nodes of each group, as (a, b).

    ``grouped`` has columns group and node, ``details`` what ``near`` needs of a node.
    Groups of more than ``BLOCK_NODES`` are dealt into blocks, and each pair of
    blocks is a task of its own, so a task's memory is bounded and no pair is left out.
    """
    sizes = stored(grouped.groupBy("group").count().where("count > 1"), "group-sizes")
    blocks = F.ceil(F.col("count") / BLOCK_NODES).cast("int")
    dealt = grouped.join(sizes, "group").select("group", "node", blocks.alias("blocks"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("block")) | (F.col("blocks") == 1))
    dealt = dealt.withColumn("other", F.explode(others))
    task = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("task")
    rows = dealt.select(task, "node").join(details, "node").select("task", *details.columns)
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(_links(near), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: tuple[int, int] = (4, 5)
) -> DataFrame:
    """Every row with the group of near-duplicates that its text belongs to.

    Two texts are linked if the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``similarity``, a fraction as (part, whole). Words are
    what stands between blanks, A-Z in lower case. Texts of fewer words have
    one shingle; texts without words have none and are linked with nothing.

    Returns ``id_col``, n_shingles, component_id, the smallest id that links
    reach, and kept, true where that is the row's own id. Repeated rows are
    copies. A null id is never a component's id unless it has no other.
    """
    part, whole = similarity
    registers = BANDS * band_rows(part / whole)
    texts = docs.select(F.col(id_col).alias("id"), F.pmod(F.xxhash64(id_col), F.lit(FILTER_BITS)).alias("bit"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            at = 0
            for chunk in text_slices(batch.column(2)):
                sets = [shingle_set(x.as_py(), words, codes) for x in chunk]
                sketches = [x.tobytes() for x in set_registers(sets, registers)]
                columns = [pa.array(map(set_node, sets), pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(sketches, pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(chunk)), *columns], ["id", "node", "size", "registers"])
                at += len(chunk)

    kind = texts.schema["id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(sketched, f"id {kind}, node long, size long, registers binary"), "text-sketches")
    nodes = rows.where("size > 0").groupBy("node").agg(F.min("id").alias("first"), F.first("size").alias("size"), F.first("registers").alias("registers"))
    nodes = stored(nodes, "text-nodes")
    wide = 2 * band_rows(part / whole)
    bands = [F.xxhash64(F.lit(i), F.substring("registers", 1 + i * wide, wide)) for i in range(BANDS)]
    met = _linked_within(nodes.select("node", F.explode(F.array(*bands)).alias("group")), nodes.select("node", "size", "registers"), _near_registers(part / whole))
    groups = connected_components(met)

    # Full sets are only made of the first document of each node in a group.
    firsts = groups.join(nodes, "node").select(F.pmod(F.xxhash64("first"), F.lit(FILTER_BITS)).alias("bit")).distinct()
    wanted = docs.sparkSession.sparkContext.broadcast(bit_filter(firsts))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            own = batch.column(2).filter(pa.array(has_bits(wanted.value, batch.column(1).to_numpy())))
            for chunk in text_slices(own):
                sets = [shingle_set(x.as_py(), words, codes) for x in chunk]
                yield pa.RecordBatch.from_arrays([pa.array(map(set_node, sets), pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "shingles"])

    sets = texts.mapInArrow(full_sets, "node long, shingles binary")
    grouped = groups.select(F.col("component").alias("group"), "node")
    links = connected_components(_linked_within(grouped, sets, _near_sets(part, whole)))

    joined = nodes.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    reached = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    reached = stored(joined.join(reached, "component").select("node", "component_id"), "text-components")
    component = F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id"))
    return rows.select("id", "node", "size").join(reached, "node", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: 85 % of three-word shingles in common."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, similarity=(85, 100))
