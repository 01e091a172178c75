"""One device with all readings: work along time is shared by all tasks and equals a plain scan."""

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.intervals import keep_within_periods

ROWS = 40_000


@pytest.fixture()
def series(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    value = F.when(F.col("id") % 5_000 == 7, F.col("id")).alias("value")
    yield spark.range(ROWS).select(F.lit("s").alias("key"), F.col("id").alias("time"), value, F.lit(2).alias("n"))
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def spread_rows(frame):
    """The rows, after making sure that no task had more than a third of them."""
    rows = frame.withColumn("task", F.spark_partition_id()).collect()
    tasks = [r.task for r in rows]
    assert max(map(tasks.count, set(tasks))) < len(rows) / 3
    return rows


def test_periods_of_one_long_series(spark, series):
    periods = spark.createDataFrame([("s", 10, 30_000), ("s", 35_000, None)], "key string, start long, end long")
    rows = spread_rows(keep_within_periods(series, "key", "time", periods, bin_ms=100))
    assert sorted(r.time for r in rows) == [*range(10, 30_000), *range(35_000, ROWS)]
