"""Active people per day and span of days, from one stored summary a day.

A summary is a sketch of the day's distinct users. Sketches of several days merge into
that of the whole span, so readings are read once, when they arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.columns import epoch_ms_day
from sensorlake.operators.consent import with_consent
from sensorlake.operators.joins import keep_matching_keys
from sensorlake.session import checkpoint_dir, scratch_path
from sensorlake.sources.files import path_exists
from sensorlake.sources.landing import Landing

#: 2**14 registers: estimates are off by about 1 %. A summary takes at most 8 KB.
LOG_REGISTERS = 14
SUMMARY = "day date, users binary"


class DailyUsers:
    """Stored summaries of each day's users, in a Parquet table at ``path`` with one partition a day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def summaries(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], SUMMARY)
        return self.spark.read.schema(SUMMARY).parquet(self.path).select("day", "users")

    def add(self, readings: DataFrame, customers: DataFrame) -> None:
        """Add accelerometer readings of people with consent. Only the days of these readings are written.

        Adding the same readings again changes nothing. Readings without a time count nowhere.
        """
        checkpoint_dir(self.spark)
        seen = readings.where("timeStamp IS NOT NULL").select("user", epoch_ms_day(F.col("timeStamp")).alias("day")).distinct()
        seen = keep_matching_keys(seen, "user", with_consent(customers), "email")
        new = seen.groupBy("day").agg(F.hll_sketch_agg("user", LOG_REGISTERS).alias("users")).checkpoint()
        both = self.summaries().join(new.select("day"), "day", "left_semi").unionByName(new)
        merged = both.groupBy("day").agg(F.hll_union_agg("users").alias("users")).checkpoint()
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path)

    def active(self, spans: Sequence[int]) -> DataFrame:
        """For every day with readings and every span, the users active in the ``span_days`` days up to it."""
        days = self.summaries()
        ends = days.select("day", F.explode(F.array(*map(F.lit, spans))).alias("span_days"))
        reach = days.select("users", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago"), F.date_add("day", F.col("ago")).alias("day"))
        met = ends.join(reach, "day").where("ago < span_days")
        return met.groupBy("day", "span_days").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"))


def active_users_by_span(spark: SparkSession, folder: str, spans: Sequence[int] = (1, 7, 30), path: str | None = None) -> DataFrame:
    """People active in the last 1, 7 and 30 days, for every day with readings."""
    landing = Landing.from_folder(spark, folder)
    users = DailyUsers(spark, path or scratch_path(spark, "daily-users"))
    users.add(landing.accelerometer, landing.customer)
    return users.active(spans)


#: Exact numbers, which the estimates are close to.
ACTIVE_USERS_BY_SPAN_SQL = """
WITH seen AS (
  SELECT DISTINCT "user", DATE '1970-01-01' + floor(timeStamp / 86400000)::INT AS day FROM accelerometer_landing
  WHERE timeStamp IS NOT NULL AND "user" IN (SELECT email FROM customer_landing WHERE shareWithResearchAsOfDate IS NOT NULL)
)
SELECT d.day, span_days, count(DISTINCT "user") AS active_users
FROM (SELECT DISTINCT day FROM seen) d CROSS JOIN (VALUES (1), (7), (30)) s(span_days)
JOIN seen ON seen.day BETWEEN d.day - span_days + 1 AND d.day
GROUP BY ALL
"""
