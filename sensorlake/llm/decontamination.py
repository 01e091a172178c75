"""Benchmark decontamination by templates.

Numbers, names and units in a text become typed placeholders. Windows of five
such words are matched with those of the benchmark items, so a question asked
again with other values still matches. The values behind the placeholders must
then correspond: wherever the text asks the question, one value of the item
stands for one value there. An item's own words need no such proof.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.storage import FILTER_BITS, bit_filter, has_bits, read_table, stored
from sensorlake.llm.text import mixed, text_slices

WIDTH = 5
LEAST_SHARE = 0.8
#: Text that is taken apart at once. More would not fit a processor's cache.
SLICE_BYTES = 1 << 17

STOPS = ".!?:\n"
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ton tons ml l liter liters "
    "litre litres second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars "
    "euro euros percent degrees meter meters metre metres kilometer kilometers kilometre kilometres kmh mph".split()
)
NUMBER, NAME, UNIT = 8, 16, 24
_CAPITAL, _UNIT, _NUMBER = 1, 2, 4


_LETTER, _STOP, _DIGIT = 1, 2, 3
#: Characters from here on, mostly rare ideographs, count as letters.
_TABLE = 0x20000
_BASE = 0x9E3779B97F4A7C15


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """The kind of every character, and its small letter."""
    signs = list(map(chr, range(_TABLE)))
    kinds = [_DIGIT if c.isdecimal() else _LETTER if c.isalnum() else _STOP if c in STOPS else 0 for c in signs]
    small = [ord(low) if len(low := c.lower()) == 1 else ord(c) for c in signs]
    return np.array([*kinds, _LETTER], np.uint8), np.array([*small, _TABLE], np.uint32)


def _word_codes(signs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the characters from each start to its end, from one running sum over all characters."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(signs), base, np.uint64))

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(signs.astype(np.uint64) * powers(_BASE))])
    return mixed((sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 2**64))[starts]) & ~np.uint64(7)


@cache
def _unit_codes() -> np.ndarray:
    signs = np.frombuffer(" ".join(UNITS).encode("utf-32-le"), np.uint32)
    gaps = np.flatnonzero(signs == ord(" "))
    return _word_codes(signs, np.concatenate([[0], gaps + 1]), np.append(gaps, len(signs)))


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of all words, numbers and stops of some texts, and where each starts and ends in the texts joined by newlines.

    A code's lowest bits tell capitalised words, units and numbers; 0 is a stop. A newline
    comes before each text, so that its first word follows no other text.
    """
    signs = np.frombuffer("\n".join(["", *texts]).encode("utf-32-le"), np.uint32)
    kinds, small = _characters()
    kind = kinds[np.minimum(signs, _TABLE)]
    low = np.where(signs < _TABLE, small[np.minimum(signs, _TABLE)], signs)
    # A point or comma between digits belongs to the number.
    inner = np.flatnonzero((kind[:-2] == _DIGIT) & (kind[2:] == _DIGIT) & np.isin(signs[1:-1], [ord("."), ord(",")])) + 1
    kind[inner] = _DIGIT
    changes = np.flatnonzero(np.diff(kind)) + 1
    starts, ends = np.concatenate([[0], changes]), np.append(changes, len(signs))
    held = kind[starts] > 0
    starts, ends = starts[held], ends[held]
    codes, kind = _word_codes(low, starts, ends), kind[starts]
    codes |= (_CAPITAL * (low[starts] != signs[starts]) | _UNIT * np.isin(codes, _unit_codes()) | _NUMBER * (kind == _DIGIT)).astype(np.uint64)
    codes[kind == _STOP] = 0
    return codes, starts, ends


def template(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens' codes with placeholders and without, and which of the tokens these are (stops are left out).

    A name is a capitalised word that doesn't follow a stop; a unit follows a number.
    """
    before = np.concatenate([np.zeros(1, np.uint64), raw[:-1]])[: len(raw)]
    plain = raw & ~np.uint64(7)
    out = plain.copy()
    out[(raw & np.uint64(_CAPITAL) > 0) & (before > 0)] = NAME
    out[(raw & np.uint64(_UNIT) > 0) & (before & np.uint64(_NUMBER) > 0)] = UNIT
    out[raw & np.uint64(_NUMBER) > 0] = NUMBER
    places = np.flatnonzero(raw)
    return out[places], plain[places], places


def _hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A hash of each row of codes."""
    out = np.uint64(0)
    for k, codes in enumerate(columns):
        out = mixed(codes + out + np.uint64(k + 1))
    return out


def _forms(words: np.ndarray, plain: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The forms in which windows are matched: where these start, and their codes by place.

    Capitals don't prove a name: a text may be in upper or lower case, or a
    question may start in the middle of a line. So windows with names are also
    matched with all of them, or only the first word, as they are.
    Placeholders alone say nothing, so a window without other words is matched by its values.
    """
    across = lambda codes: [codes[i : len(codes) - width + 1 + i] for i in range(width)]
    names = words == NAME
    named = np.where(names, plain, words)
    first, *later = across(names)
    later = np.logical_or.reduce(later) if later else np.zeros(len(first), bool)
    forms = (
        (~np.logical_and.reduce(across(words <= UNIT)), words, words),
        (first & later, named, words),
        (first | later, named, named),
        (np.logical_and.reduce(across(named <= UNIT)), plain, plain),
    )
    for chosen, start, rest in forms:
        starts = np.flatnonzero(chosen)
        if len(starts):
            yield starts, [(rest if i else start)[starts + i] for i in range(width)]


def _wanted_windows(ids: np.ndarray, texts: list[str], wanted: Callable, width: int | None = None) -> dict[str, list]:
    """Columns of ``WINDOWS`` for the wanted windows of some texts, which are taken apart together.

    Texts of fewer than five words follow one by one, each as a window of its own ``width``.
    """
    codes, begins, ends = tokens(texts)
    words, plain, places = template(codes)
    begins, ends = begins[places], ends[places]
    joined = np.cumsum([1, *[len(text) + 1 for text in texts]])
    owner = np.searchsorted(joined, begins, "right") - 1
    begins, ends = begins - joined[owner], ends - joined[owner]
    counts = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(counts) - counts
    rows: dict[str, list] = {name: [] for name in WINDOW_TYPES.names}
    for starts, columns in _forms(words, plain, width or WIDTH) if len(words) >= (width or WIDTH) else ():
        hashes = _hashes(columns)
        met = np.flatnonzero(wanted(hashes) & (owner[starts] == owner[starts + len(columns) - 1]))
        if not len(met):
            continue
        own = starts[met]
        text = owner[own]
        # Texts that share an id keep their windows apart.
        base = {i: crc32(texts[i].encode()) << 31 for i in np.unique(text).tolist()}
        slots = np.array([column[met] <= UNIT for column in columns]).T
        rows["id"] += ids[text].tolist()
        rows["window"] += [base[i] + at for i, at in zip(text.tolist(), (own - first[text]).tolist())]
        rows["hash"] += hashes[met].view(np.int64).tolist()
        rows["plain"] += _hashes(plain[own + i] for i in range(len(columns))).view(np.int64).tolist()
        rows["worded"] += np.logical_or.reduce([words[own + i] > UNIT for i in range(len(columns))]).tolist()
        rows["slots"] += [
            [texts[i][begins[k + j] : ends[k + j]].lower() for j in np.flatnonzero(held)] for i, k, held in zip(text.tolist(), own, slots)
        ]
        rows["windows"] += (counts[text] - len(columns) + 1).tolist()
    if width is None:
        for i in np.flatnonzero((counts > 0) & (counts < WIDTH)).tolist():
            short = _wanted_windows(ids[i : i + 1], texts[i : i + 1], wanted, int(counts[i]))
            for name in rows:
                rows[name] += short[name]
    return rows


def _windows(wanted: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes rows of the texts' windows whose hash is wanted.

    A text of fewer than five words is one window. ``plain`` is a hash of the
    window's own words, ``worded`` tells whether some of them are no placeholders.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0).to_numpy(), 0
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                rows = _wanted_windows(ids[at : at + len(texts)], texts.to_pylist(), wanted)
                yield pa.RecordBatch.from_pydict(rows, WINDOW_TYPES)
                at += len(texts)

    return run


WINDOWS = "id long, window long, hash long, plain long, worded boolean, slots array<string>, windows long"
WINDOW_TYPES = pa.schema(
    [(name, pa.int64()) for name in ("id", "window", "hash", "plain")]
    + [("worded", pa.bool_()), ("slots", pa.list_(pa.string())), ("windows", pa.int64())]
)


JUDGED = pa.struct([("coverage", pa.float64()), ("consistency", pa.float64()), ("same_values", pa.bool_())])


def _agreement(pairs: list[tuple[dict, dict]], least: float) -> float:
    """The share of an item's values that each stand for one value in the text."""
    values: dict[str, Counter] = defaultdict(Counter)
    for match, place in pairs:
        for asked, given in zip(place["slots"], match["slots"]):
            values[asked][given] += 1
    return sum(max(given.values()) >= least * given.total() for given in values.values()) / len(values) if values else 1.0


def _occurrences(matches: list[dict], length: int) -> Iterator[list[tuple[dict, dict]]]:
    """Pairs of a text's window and the item's window that it stands for, for each place where the item may stand.

    A window that the item repeats is taken as the one that fits the place best.
    The last occurrence is the whole text, for items that other text interrupts.
    """
    matches = sorted(matches, key=lambda m: m["window"])
    at = [m["window"] for m in matches]
    begins = Counter(m["window"] - p["window"] for m in matches for p in m["places"])
    for begin, _ in begins.most_common():
        near = matches[bisect_left(at, begin - length // 2) : bisect_right(at, begin + length + length // 2)]
        off = lambda m, p: abs(m["window"] - p["window"] - begin)
        pairs = [(m, min(m["places"], key=lambda p: off(m, p))) for m in near]
        yield [(m, p) for m, p in pairs if off(m, p) <= length // 2]
    yield [(m, min(m["places"], key=lambda p: (p["slots"] != m["slots"], p["window"]))) for m in matches]


def _judged(matches: list[dict], asked: int, worded: int, length: int, least: float) -> dict | None:
    """How a text contains an item, or None."""
    coverage = len({p["plain"] for m in matches for p in m["places"]}) / asked
    if len({m["plain"] for m in matches if any(p["plain"] == m["plain"] for p in m["places"])}) >= least * asked:
        return {"coverage": coverage, "consistency": 1.0, "same_values": True}
    if 2 * worded < asked:
        return None
    for pairs in _occurrences(matches, length):
        if len({p["plain"] for _, p in pairs if p["worded"]}) >= least * worded and (agreed := _agreement(pairs, least)) >= least:
            return {"coverage": coverage, "consistency": agreed, "same_values": False}
    return None


def _texts(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return table.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", least: float = LEAST_SHARE
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    A document contains an item if it has at least ``least`` of the item's
    distinct five-word windows, either in the item's own words or with other
    values. Other values must correspond in one place where the document asks
    the question: at least that share of the item's values each stand for one
    value there. Items that are mostly numbers and names are found in their own
    words only. An item of fewer words is contained only in
    a document with no other words. Rows without an id or text match nothing;
    rows that share an id count as one document. Ids are integers.

    Returns ``id_col``, ``item_col``, coverage, consistency and same_values,
    which is false where the item was asked with other values.
    """
    every = lambda hashes: np.ones(len(hashes), bool)
    items = stored(_texts(benchmark, item_col, text_col).mapInArrow(_windows(every), WINDOWS), "benchmark-windows")
    items = items.withColumnRenamed("id", "item")
    bit = F.pmod("hash", F.lit(FILTER_BITS)).alias("bit")
    known = docs.sparkSession.sparkContext.broadcast(bit_filter(items.select(bit).distinct()))
    suspected = lambda hashes: has_bits(known.value, (hashes.astype(np.int64) % FILTER_BITS))
    # Of all documents' windows only those that an item may have leave their task.
    held = _texts(docs, id_col, text_col).mapInArrow(_windows(suspected), WINDOWS).select("id", "window", "hash", "plain", "slots")
    asked = items.groupBy("item").agg(
        F.count_distinct("plain").alias("asked"), F.count_distinct(F.when(F.col("worded"), F.col("plain"))).alias("worded"), F.max("windows").alias("length")
    )
    # An item's windows count from its start.
    place = F.struct((F.col("window") % (1 << 31)).alias("window"), "plain", "worded", "slots")
    item_windows = items.groupBy("item", "hash").agg(F.collect_list(place).alias("places"))
    met = stored(held.join(item_windows, "hash").select("id", "item", F.struct("window", "plain", "slots", "places").alias("match")), "benchmark-matches")
    pairs = met.groupBy("id", "item").agg(F.collect_list("match").alias("matches")).join(asked, "item")
    found = F.size(F.array_distinct(F.flatten(F.transform("matches", lambda m: m.places.plain))))

    @F.arrow_udf("coverage double, consistency double, same_values boolean")
    def judge(matches: pa.Array, asked: pa.Array, worded: pa.Array, length: pa.Array) -> pa.Array:
        rows = zip(matches, asked.to_pylist(), worded.to_pylist(), length.to_pylist())
        return pa.array([_judged(m.as_py(), *counts, least) for m, *counts in rows], JUDGED)

    judged = pairs.where(found >= least * F.col("worded")).select("id", "item", judge("matches", "asked", "worded", "length").alias("judged"))
    return judged.where("judged is not null").select(F.col("id").alias(id_col), F.col("item").alias(item_col), "judged.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
