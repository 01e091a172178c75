"""A uniform sample of an equi-join's rows without the join.

A key with ``s`` rows on one side and ``a`` on the other has ``s * a`` rows in the
join. Laid end to end, these products make one long line. A random point on it falls
on a key, and within it on one row of either side. Only the points' own keys
are then looked up.
"""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.joins import shared_key_counts

#: A line is cut into this many parts, so that no task adds up all of it.
PARTS = 16_384
#: Products of row counts can have more than 64 bits.
POSITION = "decimal(38,0)"


def _falls_on(starts: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """``points`` with ``found`` of the last start at or before each, of those with equal ``keys``.

    Both have a ``place``; ``at`` tells points from starts. Of a start and a
    point at one place, the start comes first.
    """
    line = starts.unionByName(points, allowMissingColumns=True)
    order = Window.partitionBy(*keys).orderBy("place", F.col("at").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return line.withColumn("found", F.last("found", ignorenulls=True).over(order)).where("at IS NOT NULL")


def items_at(items: DataFrame, points: DataFrame, group: str) -> DataFrame:
    """``points`` with the ``item`` on which each falls, and how far ``into`` it.

    ``items`` has group, item and weight; laid end to end, a group's items form a line of
    the length of its weights. ``points`` has group and ``at``, a place on that line from 0.
    """
    items = items.select(group, "item", F.col("weight").cast(POSITION).alias("weight"), F.pmod(F.xxhash64("item"), F.lit(PARTS)).alias("part"))
    parts = items.groupBy(group, "part").agg(F.sum("weight").cast(POSITION).alias("weight"))

    def start(keys: list[str], order: str) -> Column:
        return (F.sum("weight").over(Window.partitionBy(*keys).orderBy(order)) - F.col("weight")).cast(POSITION).alias("place")

    parts = parts.select(group, start([group], "part"), "part").withColumn("found", F.struct("part", "place")).drop("part")
    placed = _falls_on(parts, points.withColumn("place", F.col("at").cast(POSITION)), [group])
    placed = placed.select(*points.columns, "found.part", (F.col("place") - F.col("found.place")).cast(POSITION).alias("place"))

    wanted = items.join(placed.select(group, "part").distinct(), [group, "part"], "left_semi")
    wanted = wanted.select(group, "part", start([group, "part"], "item"), "item").withColumn("found", F.struct("item", "place")).drop("item")
    found = _falls_on(wanted, placed, [group, "part"])
    return found.select(*points.columns, "found.item", (F.col("place") - F.col("found.place")).cast(POSITION).alias("into"))


def sample_join(left: DataFrame, left_key: str, right: DataFrame, right_key: str, size: int, seed: int | None = None) -> DataFrame:
    """``size`` rows of the inner join, each drawn independently and with equal chances.

    Columns are those of ``left``, then those of ``right`` without its key. An
    empty join gives an empty sample. The driver holds ``size`` random numbers.
    """
    sides = [side.where(side[key].isNotNull()).withColumnRenamed(key, "key") for side, key in ((left, left_key), (right, right_key))]
    counts = shared_key_counts(sides[0], "key", sides[1], "key").toDF("key", "rows", "others")
    weight = F.col("rows").cast("decimal(19,0)") * F.col("others").cast("decimal(19,0)")
    keys = counts.select(F.lit(0).alias("all"), F.struct("key", "others").alias("item"), weight.cast(POSITION).alias("weight"))
    keys = keys.checkpoint()
    total = int(keys.agg(F.sum("weight")).first()[0] or 0)
    draw = random.Random(seed)
    places = [(0, i, Decimal(draw.randrange(total))) for i in range(size if total else 0)]
    points = left.sparkSession.createDataFrame(places, f"all int, draw long, at {POSITION}")
    # How far a point lies into its key tells the row of either side.
    points = items_at(keys, points, "all").select(
        "draw", "item.key", F.expr("into div item.others").alias("left_at"), F.expr("into % item.others").alias("right_at")
    )
    points = points.checkpoint()
    for side, name in zip(sides, ("left", "right")):
        values = F.struct(*[c for c in side.columns if c != "key"])
        held = side.join(points.select("key").distinct(), "key", "left_semi")
        # Rows are told apart by their text, since 0.0 and -0.0 would be one group.
        held = held.groupBy("key", F.to_json(values).alias("text")).agg(F.first(values).alias("row"), F.count("*").alias("weight"))
        found = items_at(held.withColumn("item", F.struct("text", "row")), points.withColumn("at", F.col(f"{name}_at").cast(POSITION)), "key")
        points = found.withColumn(name, F.col("item.row")).drop("at", "into", "item")
    return points.select(
        *[F.col("key" if c == left_key else f"left.{c}").alias(c) for c in left.columns], *[f"right.{c}" for c in right.columns if c != right_key]
    )
