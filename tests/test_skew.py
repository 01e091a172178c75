"""A hot key (one e-mail with a third of all readings) is split by AQE, and results stay whole."""

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import graph, joins
from sensorlake.plans import audits, profiles, zones
from sensorlake.sources.landing import Landing

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _landing(spark):
    # Made-up customers and readings: user0 (a bench rig) holds a third of all readings.
    customers = spark.range(200).select(
        F.lit("name").alias("customerName"),
        F.concat(F.lit("user"), F.col("id").cast("string"), F.lit("@example.com")).alias("email"),
        F.lit(None).cast("string").alias("phone"),
        F.lit(None).cast("string").alias("birthDay"),
        F.concat(F.lit("SN-"), F.col("id").cast("string")).alias("serialNumber"),
        F.lit(1).cast("long").alias("registrationDate"),
        F.lit(1).cast("long").alias("lastUpdateDate"),
        F.lit(5).cast("long").alias("shareWithResearchAsOfDate"),
        F.lit(None).cast("long").alias("shareWithPublicAsOfDate"),
    )
    n = 30000
    readings = spark.range(n).select(
        F.concat(
            F.lit("user"), F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 200).cast("string"), F.lit("@example.com")
        ).alias("user"),
        (F.col("id") * 10).alias("timeStamp"),
        F.lit(1.0).cast("float").alias("x"),
        F.lit(2.0).cast("float").alias("y"),
        F.lit(3.0).cast("float").alias("z"),
    )
    steps = spark.range(1000).select(
        (F.col("id") * 10).alias("sensorReadingTime"), F.lit("SN-0").alias("serialNumber"), F.lit(7).alias("distanceFromObject")
    )
    return Landing(customers, readings, steps), n


def test_hot_email_join_is_split_and_complete(spark, skew_conf):
    landing, n = _landing(spark)
    trusted = zones.Zones(landing).accelerometer_trusted
    assert len(trusted.collect()) == n
    plan = trusted._jdf.queryExecution().executedPlan().toString()
    assert "isSkewJoin=true" in plan or "skew=true" in plan.lower(), plan


def test_salting_spreads_a_hot_key_without_aqe(spark):
    from sensorlake.operators import joins

    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        landing, n = _landing(spark)
        hot = dict(joins.hot_keys(landing.accelerometer, "user", 8))
        assert set(hot) == {"user0@example.com"} and hot["user0@example.com"] >= 3
        trusted = zones.Zones(landing).accelerometer_trusted
        per_task = trusted.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert sum(r["count"] for r in per_task) == n
        assert max(r["count"] for r in per_task) < n / 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)


def test_every_key_above_a_partition_is_hot(spark):
    # Key -1 holds 3.6 of 4,000 partitions' worth of rows, far below a thousandth of all.
    rows = spark.range(400_000).select(F.when(F.col("id") < 360, -1).otherwise(F.col("id")).alias("k"))
    assert joins.find_hot_keys(rows, "k", 4000) == [(-1, 4)]


def test_emails_on_one_serial_are_spread(spark, skew_conf):
    # Made-up e-mails, all registered with one placeholder serial.
    links = spark.range(20_000).select(F.concat(F.lit("user"), "id").alias("email"), F.lit("SN-0").alias("serialNumber"))
    labels, _ = graph.bipartite_components(links, links, "email", "serialNumber")
    assert [tuple(r) for r in labels.groupBy("label").count().collect()] == [("user0", 20_000)]
    sizes = labels.groupBy(F.col("label").alias("group_id")).count()
    sized = joins.join_unique(labels, "label", sizes, "group_id", "inner")
    per_task = [r["count"] for r in sized.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert sum(per_task) == 20_000 and max(per_task) < 10_000


def test_equal_rows_of_a_hot_key_are_spread(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # Half of the rows are equal, as from a device with a stuck clock.
        rows = spark.range(0, 100_000, 1, 64).select(F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("k"))
        kept = joins.join_unique(rows, "k", rows.distinct().withColumnRenamed("k", "r"), "r", "inner")
        per_task = [r["count"] for r in kept.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        assert sum(per_task) == 100_000 and max(per_task) < 40_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_readings_before_consent_spread_one_person(spark, scratch_dir, skew_conf):
    readings = spark.range(4000).selectExpr("'a@example.org' AS user", "id AS timeStamp", "0F AS x", "0F AS y", "0F AS z")
    readings.write.parquet(f"{scratch_dir}/accelerometer_landing.parquet")
    customers = [(None, "a@example.org", None, None, None, None, None, consent, None) for consent in (1000, 4000, None)]
    spark.createDataFrame(customers, schemas.CUSTOMER_LANDING).write.parquet(f"{scratch_dir}/customer_landing.parquet")
    spark.createDataFrame([], schemas.STEPTRAINER_LANDING).write.parquet(f"{scratch_dir}/steptrainer_landing.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = audits.readings_before_consent(spark, scratch_dir)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 5000 and max(sizes) < 4000


def test_times_are_counted_in_small_parts(spark):
    parts = profiles._in_small_parts(spark.range(5000), "id", rows=1000)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 6 and max(sizes) < 1200
