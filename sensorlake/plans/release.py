"""Curated customers for other researchers, only in groups of at least k people.

People are points: birth year by registration time. Groups come from cutting the points
at medians again and again until no cut leaves k people on both sides. A histogram
of registration times first cuts all people into stretches of a bounded number of
points, each of which one task can finish.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.joins import key_counts
from sensorlake.plans import zones
from sensorlake.session import checkpoint_dir
from sensorlake.sources.landing import Landing

#: People in a stretch, about. People with equal years and times are one point.
STRETCH = 200_000
GROUPS = "birth_year_from int, birth_year_to int, registered_from long, registered_to long, people long, readings long"


def people(landing: Landing) -> DataFrame:
    """(email, birth_year, registered, readings) of every curated customer that has a birth year and a registration.

    A record's birth year is the only run of exactly four digits in ``birthDay``.
    Of several records the least year and the least time count.
    """
    runs = F.regexp_extract_all("birthDay", F.lit(r"(?<![0-9])([0-9]{4})(?![0-9])"), F.lit(1))
    year = F.when(F.size(runs) == 1, F.get(runs, F.lit(0)).cast("int"))
    counts = key_counts(landing.accelerometer, "user").toDF("email", "readings")
    persons = zones.customer_trusted(landing.customer).groupBy("email").agg(F.min(year).alias("birth_year"), F.min("registrationDate").alias("registered"))
    return persons.dropna().join(counts, "email")


def best_cut(values: np.ndarray, counts: np.ndarray) -> tuple[int, int]:
    """The value after which to cut for the most even halves, and the people in the smaller one."""
    order = np.argsort(values, kind="stable")
    values, below = values[order], np.cumsum(counts[order])
    ends = np.flatnonzero(np.diff(values))
    if not len(ends):
        return 0, 0
    smaller = np.minimum(below[ends], below[-1] - below[ends])
    at = int(smaller.argmax())
    return int(values[ends[at]]), int(smaller[at])


def groups_of(points: np.ndarray, k: int) -> Iterator[tuple[int, ...]]:
    """Groups of points (year, registration, people, readings) that no cut can divide any further."""
    left = [points]
    while left:
        points = left.pop()
        cuts = [(*best_cut(points[:, axis], points[:, 2])[::-1], axis) for axis in (0, 1)]
        smaller, value, axis = max(cuts)
        if smaller >= k:
            low = points[:, axis] <= value
            left += [points[low], points[~low]]
        else:
            (years, times), sums = points[:, :2].T, points[:, 2:].sum(0)
            yield years.min(), years.max(), times.min(), times.max(), *sums


def _bounds(points: DataFrame, k: int, stretch: int) -> list[float]:
    """Registration times that cut the points into stretches of about ``stretch``, each of at least ``k`` people."""
    parts = -(-points.count() // stretch)
    if parts < 2:
        return []
    shares = [i / parts for i in range(1, parts)]
    marks = sorted({float(m) for m in points.select(F.percentile_approx("registered", shares, 100 * parts)).first()[0]})
    sizes = dict(_in_stretches(points, marks).groupBy("stretch").agg(F.sum("people")).collect())
    kept, held, ahead = [], 0, sum(sizes.values())
    for i, mark in enumerate(marks):
        held, ahead = held + sizes.get(i, 0), ahead - sizes.get(i, 0)
        if min(held, ahead) >= k:
            kept.append(mark)
            held = 0
    return kept


def _in_stretches(points: DataFrame, bounds: list[float]) -> DataFrame:
    # At least three splits are needed, also for a single stretch.
    splits = [-float("inf"), *bounds, sys.float_info.max, float("inf")]
    numbered = Bucketizer(splits=splits, inputCol="at", outputCol="stretch").transform(points.withColumn("at", F.col("registered").cast("double")))
    return numbered.withColumn("stretch", F.col("stretch").cast("int")).drop("at")


def release_groups(persons: DataFrame, k: int, stretch: int = STRETCH) -> DataFrame:
    """Groups of at least ``k`` people each; fewer than ``k`` people give none.

    ``persons`` has birth_year, registered and readings. No two groups overlap in both
    ranges, and none could be cut at a year or a time into two of ``k`` people.
    """
    checkpoint_dir(persons.sparkSession)
    points = persons.groupBy("birth_year", "registered").agg(F.count("*").alias("people"), F.sum("readings").alias("readings")).checkpoint()

    def grouped(rows: pd.DataFrame) -> pd.DataFrame:
        columns = rows[["birth_year", "registered", "people", "readings"]].to_numpy(np.int64)
        return pd.DataFrame(list(groups_of(columns, k)), columns=[c.split()[0] for c in GROUPS.split(", ")])

    found = _in_stretches(points, _bounds(points, k, stretch)).groupBy("stretch").applyInPandas(grouped, GROUPS)
    return found.where(F.col("people") >= k)


def curated_customer_release(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Age, registration time and activity of curated customers, so that nobody stands out."""
    return release_groups(people(Landing.from_folder(spark, folder)), k)
