"""Rows whose time lies in a period of their key, by an equi-join on bins of time.

A period can span any number of bins, so it is not copied into each of them. It is
joined where it starts, and where rows ask for it later: every bin with rows gets the last
period that started in an earlier bin. A key's rows are spread over its bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.columns import floor_div

BIN_MS = 86_400_000


def keep_within_periods(rows: DataFrame, key: str, time: str, periods: DataFrame, bin_ms: int = BIN_MS) -> DataFrame:
    """Rows of ``rows`` with ``start <= time < end`` for a period of their key, each row once.

    ``periods`` has columns key, start and end, where a null end never comes.
    Periods of one key do not overlap. Null keys and times match nothing.
    """
    period = F.struct("start", "end").alias("period")
    starts = periods.select("key", floor_div(F.col("start"), bin_ms).alias("bin"), period)
    asked = rows.where(rows[key].isNotNull() & rows[time].isNotNull())
    asked = asked.select(F.col(key).alias("key"), floor_div(F.col(time), bin_ms).alias("bin"), F.lit(None).alias("period"))
    bins = starts.unionByName(asked.distinct()).groupBy("key", "bin").agg(F.max("period").alias("period"))
    earlier = Window.partitionBy("key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    carried = bins.select("key", "bin", F.last("period", ignorenulls=True).over(earlier).alias("period"))
    carried = carried.where("period IS NOT NULL").where(
        F.col("period.end").isNull() | (floor_div(F.col("period.end"), bin_ms) >= F.col("bin"))
    )
    left, right = rows.alias("l"), starts.unionByName(carried).alias("r")
    at = F.col(f"l.`{time}`")
    met = (F.col(f"l.`{key}`") == F.col("r.key")) & (floor_div(at, bin_ms) == F.col("r.bin"))
    inside = (at >= F.col("r.period.start")) & (F.col("r.period.end").isNull() | (at < F.col("r.period.end")))
    return left.join(right, met & inside).select("l.*")
