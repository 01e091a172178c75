"""Consent as it stood when a reading was made, from the history of customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.operators.consent import RESEARCH_CONSENT
from sensorlake.operators.intervals import keep_within_periods
from sensorlake.operators.timeline import with_neighbours
from sensorlake.sources.landing import Landing

LOWEST = -(2**63)
VERSION_BLOCK_MS = 30 * 86_400_000


def consent_periods(customers: DataFrame) -> DataFrame:
    """Periods in which each e-mail's consent is in force: key, start, end; none overlap.

    A consenting record counts from its consent time until the next record
    without consent, by ``lastUpdateDate``. A null end means that consent still holds.
    A consenting record without ``lastUpdateDate`` comes before all others;
    a withdrawing one without it has no effect.
    """
    updated, consent = F.col("lastUpdateDate"), F.col(RESEARCH_CONSENT)
    known = customers.where("email IS NOT NULL").withColumnRenamed("email", "key")
    given = known.where(consent.isNotNull()).select(
        "key", F.coalesce(updated, F.lit(LOWEST)).alias("time"), consent.alias("start"), F.lit(None).cast("long").alias("withdrawn")
    )
    # A withdrawal ends earlier versions only, so it is looked for one step before its own time.
    withdrawn = known.where(consent.isNull() & (updated > LOWEST)).select(
        "key", (updated - 1).alias("time"), F.lit(None).cast("long").alias("start"), updated.alias("withdrawn")
    )
    versions = given.unionByName(withdrawn).groupBy("key", "time").agg(F.min("start").alias("start"), F.max("withdrawn").alias("withdrawn"))
    versions = with_neighbours(versions, "key", "time", ["withdrawn"], VERSION_BLOCK_MS).where("start IS NOT NULL")
    periods = versions.groupBy("key", F.col("withdrawn_after").alias("end")).agg(F.min("start").alias("start"))
    # Before an end and after the one before it, consent holds from the earliest start among all later ends.
    latest_first = Window.partitionBy("key").orderBy(F.desc_nulls_first("end"))
    start = F.greatest(F.min("start").over(latest_first), F.lead("end").over(latest_first))
    return periods.select("key", start.alias("start"), "end").where("end IS NULL OR start < end")


def readings_under_consent(landing: Landing) -> DataFrame:
    """Accelerometer readings made while their person's consent was in force, repeats included."""
    return keep_within_periods(landing.accelerometer, "user", "timeStamp", consent_periods(landing.customer))


def accelerometer_trusted_consent_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that were covered by consent at their own time, whatever was agreed before or after."""
    return readings_under_consent(Landing.from_folder(spark, folder))


ACCELEROMETER_TRUSTED_CONSENT_IN_FORCE_SQL = """
WITH periods AS (
  SELECT DISTINCT email, shareWithResearchAsOfDate AS starts,
         (SELECT min(w.lastUpdateDate) FROM customer_landing w
          WHERE w.email = c.email AND w.shareWithResearchAsOfDate IS NULL
            AND (c.lastUpdateDate IS NULL OR w.lastUpdateDate > c.lastUpdateDate)) AS ends
  FROM customer_landing c WHERE email IS NOT NULL AND shareWithResearchAsOfDate IS NOT NULL
)
SELECT a."user", timeStamp, x, y, z FROM accelerometer_landing a
WHERE EXISTS (SELECT 1 FROM periods p WHERE p.email = a."user" AND timeStamp >= starts AND (ends IS NULL OR timeStamp < ends))
"""
