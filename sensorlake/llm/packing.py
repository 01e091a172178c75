"""Best-fit packing of tokenised documents into training sequences.

How many pieces of each length there are decides how to pack; the histogram has
at most as many entries as a sequence has tokens. A configuration linear
program over it asks for the fewest sequences, each filled by some pattern of
lengths. Multiplicative weights price the lengths, a knapsack dynamic program
finds the best pattern at those prices, and the solution is rounded. Pieces
then find their place by the rank within their length.
"""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm.storage import read_table, stored

CAPACITY = 2048
END_ID = 0
#: Share of a length's pieces that a round of the linear program covers, and how near to the best a pattern must be.
STEP, NEARLY = 0.1, 0.9
ROUNDS = 30

#: How the tokenizer splits a text into words before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def fast_tokenizer(definition: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a ``tokenizer.json`` text, in a library that encodes several times faster.

    Both give equal ids where, as usual, a vocabulary's ids follow the order of its merges.
    """
    model = json.loads(definition)
    # Such files write bytes as characters: printable ones as themselves, others from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): n for token, n in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("from definition", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The tokens of every row's text and an end token, cut into pieces that fit a sequence.

    Returns ``id_col``, piece (from 0), start (tokens before it), length and
    ids (unsigned 32-bit numbers, little-endian). Only documents longer than a
    sequence are cut; their first piece takes what doesn't fill one. A null
    text is the end token alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = fast_tokenizer(definition.value)
        complete = cache(lambda: Tokenizer.from_str(definition.value))

        def encoded(text: str) -> np.ndarray:
            try:
                return tokenizer.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # many thousands of blanks in a row are too much for its pattern
                return np.array(complete().encode(text, add_special_tokens=False).ids)

        for batch in batches:
            rows: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoded(text.as_py()), END_ID).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, start in enumerate((0, *range(first, len(ids), capacity))):
                    own = ids[start : start + capacity if piece else first]
                    for column, value in zip(rows, (doc_id.as_py(), piece, start, len(own), own.tobytes())):
                        column.append(value)
            kinds = (batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(rows, kinds)], ["id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


Pattern = tuple[int, ...]


def _best_patterns(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> list[Pattern]:
    """For every length the pattern with it that is worth most, of those nearly worth the most of all.

    One knapsack table over the room in a sequence has them all; lengths may repeat.
    """
    worth, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = int(np.searchsorted(lengths, room, "right"))
        totals = worth[room - lengths[:fits]] + prices[:fits]
        best = int(totals.argmax())
        worth[room], taken[room] = totals[best], best
    patterns = []
    totals = prices + worth[capacity - lengths]
    for at in np.argsort(-totals, kind="stable"):
        if totals[at] < NEARLY * worth[capacity]:
            break
        pattern, room = [int(lengths[at])], capacity - int(lengths[at])
        while taken[room] >= 0:
            pattern.append(int(lengths[taken[room]]))
            room -= pattern[-1]
        patterns.append(tuple(sorted(pattern, reverse=True)))
    return patterns


def fractional_patterns(histogram: dict[int, int], capacity: int = CAPACITY) -> dict[Pattern, float]:
    """A nearly optimal solution of the linear program: how often to use each pattern.

    Each round adds patterns that are worth most at the present prices, until
    the lengths in them have gained a step. What is covered less keeps a higher price.
    """
    lengths = np.array(sorted(histogram))
    wanted = np.array([histogram[n] for n in lengths], float)
    place = {int(n): i for i, n in enumerate(lengths)}
    covered, use = np.zeros(len(lengths)), Counter()
    for _ in range(ROUNDS):
        weights = np.exp((covered.min() - covered) / STEP)
        room = STEP * wanted
        # A length's price is its weight for one piece; longer pieces start dearer.
        for pattern in _best_patterns(weights * lengths, lengths, capacity):
            own = Counter(place[n] for n in pattern)
            times = min(room[i] / k for i, k in own.items())
            if times > 0:
                use[pattern] += times
                for i, k in own.items():
                    room[i] -= times * k
        covered += STEP - room / wanted
    return {pattern: times / max(covered.min(), STEP) for pattern, times in use.items()}


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Pattern, int]]:
    """Patterns and how many sequences follow each; together they hold every piece once.

    The linear program's patterns come first, the fullest of them before others,
    each rounded up as long as there are pieces. What this leaves is packed best-fit: the longest piece
    left, then each time the longest that still fits. Both work on numbers of
    pieces, so the effort doesn't grow with them.
    """
    left = Counter({n: c for n, c in histogram.items() if c})
    plan = [((capacity,), left.pop(capacity))] if left[capacity] else []
    left = +left
    solution = fractional_patterns(left, capacity) if left else {}
    for pattern in sorted(solution, key=lambda p: (-sum(p), p)):
        own = Counter(pattern)
        times = min(math.ceil(solution[pattern]), *(left[n] // k for n, k in own.items()))
        if times:
            plan.append((pattern, times))
            left.subtract({n: k * times for n, k in own.items()})
    left = +left
    while left:
        pattern, room = [], capacity
        for n in sorted(left, reverse=True):
            number = min(left[n], room // n)
            pattern += [n] * number
            room -= n * number
        times = min(left[n] // k for n, k in Counter(pattern).items())
        plan.append((tuple(pattern), times))
        left = +(left - Counter({n: k * times for n, k in Counter(pattern).items()}))
    return plan


def _places(plan: list[tuple[Pattern, int]]) -> np.ndarray:
    """The plan as rows (length, first rank, copies, first sequence, offset), sorted for a search.

    Rank r of a length stands in sequence ``first sequence + (r - first rank) // copies``.
    """
    rows, ranks, sequence = [], Counter(), 0
    for pattern, times in plan:
        offset = 0
        for n, copies in sorted(Counter(pattern).items(), reverse=True):
            rows.append((n, ranks[n], copies, sequence, offset))
            ranks[n] += copies * times
            offset += n * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, length_col: str = "length", key_cols: tuple[str, ...] = ("doc_id", "piece"), capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset, in nearly as few sequences as can be.

    ``key_cols`` tell the pieces apart; rows that share them get places of their own.
    Offsets of a sequence's pieces leave no gap.
    """
    spark = pieces.sparkSession
    # Ranks are counted within groups of a length, so a very common length stays in many tasks.
    groups = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = stored(pieces.withColumn("__group", F.pmod(F.xxhash64(*key_cols), F.lit(groups))), "token-pieces")
    length = F.col(length_col).alias("__length")
    numbers = stored(held.groupBy(length, "__group").agg(F.count("*").alias("__n")), "piece-numbers")
    histogram = {r[0]: r[1] for r in numbers.groupBy("__length").agg(F.sum("__n")).collect()}
    places = spark.sparkContext.broadcast(_places(packing_plan(histogram, capacity)))
    before = Window.partitionBy("__length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    numbers = numbers.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    own = Window.partitionBy(length_col, "__group").orderBy(*key_cols)
    ranked = held.withColumn("__rank", F.row_number().over(own)).withColumn("__length", F.col(length_col))
    ranked = ranked.join(numbers, ["__length", "__group"]).withColumn("__rank", F.col("__rank") + F.col("__before") - 1)

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        table, n, rank = places.value, lengths.to_numpy(), ranks.to_numpy()
        order = table[:, 0] << 48 | table[:, 1]
        _, first, copies, sequence, offset = table[np.searchsorted(order, n << 48 | rank, "right") - 1].T
        row = rank - first
        return pa.StructArray.from_arrays([pa.array(sequence + row // copies), pa.array(offset + row % copies * n)], ["sequence_id", "offset"])

    placed = ranked.withColumn("__place", place(F.col("__length").cast("long"), F.col("__rank").cast("long")))
    placed = placed.withColumns({"sequence_id": F.col("__place.sequence_id"), "offset": F.col("__place.offset")})
    return placed.drop("__place", "__rank", "__before", "__length", "__group")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document stands in the packed sequences.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the folder in TOKENIZER_DIR.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, folder, "documents"), file)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
