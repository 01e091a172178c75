"""Profiles of the landing and machine-learning tables for sizing and planning.

The exact-time join multiplies rows per millisecond, so everything about its
output (row count, feature statistics and quartiles, per-time fan-out) is computed from
per-time aggregates of its two inputs instead of from the join product: the
cost is linear in the inputs even where the product is quadratic.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.columns import epoch_ms_day
from sensorlake.operators import joins
from sensorlake.plans import zones
from sensorlake.session import checkpoint_dir
from sensorlake.sources.landing import Landing

FEATURES = ("distanceFromObject", "x", "y", "z")

# Rows of a column with hardly any repeats that one task counts by value.
ROWS_COUNTED_TOGETHER = 1_000_000

# Key columns of the landing tables that joins use.
JOIN_KEYS = (
    ("customer_landing", "email"),
    ("customer_landing", "serialNumber"),
    ("accelerometer_landing", "user"),
    ("accelerometer_landing", "timeStamp"),
    ("steptrainer_landing", "serialNumber"),
    ("steptrainer_landing", "sensorReadingTime"),
)


def _landing_table(landing: Landing, name: str) -> DataFrame:
    return {
        "customer_landing": landing.customer,
        "accelerometer_landing": landing.accelerometer,
        "steptrainer_landing": landing.steptrainer,
    }[name]


def time_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per shared reading time: rows on each side of the time join and the pairs they make."""
    z = zones.Zones.from_folder(spark, folder)
    return _fanout(z.steptrainer_trusted, z.accelerometer_trusted)


def _fanout(step: DataFrame, accel: DataFrame) -> DataFrame:
    counts = joins.shared_key_counts(step, "sensorReadingTime", accel, "timeStamp").toDF("reading_time", "step_rows", "accel_rows")
    return counts.withColumn("pairs", F.col("step_rows") * F.col("accel_rows"))


def approx_time_join_size(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the exact-time join will produce, without running it.

    Computed exactly from per-time counts of both sides (a pre-aggregated
    equi-join on distinct times), so it is linear in the inputs and well
    within any estimate's tolerance.
    """
    z = zones.Zones.from_folder(spark, folder)
    fan = _fanout(z.steptrainer_trusted, z.accelerometer_trusted)
    return fan.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("double").alias("estimated_pairs"))


def ml_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, nulls, range, mean and sample standard deviation of each feature of the ML table.

    The ML table holds, per time ``t``, every step row paired with every
    accelerometer row. A step feature's value is therefore counted
    ``accel_rows(t)`` times and an accelerometer feature's ``step_rows(t)``
    times, so sums, squares, extremes and counts are weighted per-time
    aggregates of the inputs joined on distinct times.
    """
    z = zones.Zones.from_folder(spark, folder)
    return feature_profile_from_sides(z.steptrainer_trusted, z.accelerometer_trusted)


def _moments(df: DataFrame, time_col: str, cols: tuple[str, ...], prefix: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(f"{prefix}rows")]
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.sum(v).alias(f"{c}__s"),
            F.var_pop(v).alias(f"{c}__v"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    return df.where(F.col(time_col).isNotNull()).groupBy(F.col(time_col).alias(f"{prefix}t")).agg(*aggs)


def feature_profile_from_sides(step: DataFrame, accel: DataFrame) -> DataFrame:
    s = _moments(step, "sensorReadingTime", ("distanceFromObject",), "s_")
    a = _moments(accel, "timeStamp", ("x", "y", "z"), "a_")
    checkpoint_dir(step.sparkSession)
    per_time = s.join(a, s["s_t"] == a["a_t"], "inner").checkpoint()
    weights = {"distanceFromObject": "a_rows", "x": "s_rows", "y": "s_rows", "z": "s_rows"}
    # Deviations are taken from the mean of all rows, which has to be known first:
    # the difference of large sums of squares would lose them.
    shares = [F.try_divide(F.sum(F.col(f"{f}__s") * F.col(w)), F.sum(F.col(f"{f}__n") * F.col(w))).alias(f) for f, w in weights.items()]
    means = per_time.agg(*shares).first()
    aggs = [F.sum(F.col("s_rows") * F.col("a_rows")).alias("row_count")]
    for feature, weight in weights.items():
        w, n = F.col(weight), F.col(f"{feature}__n")
        squares = F.col(f"{feature}__v") + F.pow(F.col(f"{feature}__s") / n - F.lit(means[feature]).cast("double"), 2)
        aggs += [
            F.sum(F.col(f"{feature}__n") * w).alias(f"{feature}__n"),
            F.sum(F.col(f"{feature}__s") * w).alias(f"{feature}__s"),
            F.sum(F.when(n > 0, squares * n * w)).alias(f"{feature}__q"),
            F.min(F.col(f"{feature}__min")).alias(f"{feature}__min"),
            F.max(F.col(f"{feature}__max")).alias(f"{feature}__max"),
        ]
    totals = per_time.agg(*aggs)
    rows = []
    for feature in FEATURES:
        n = F.coalesce(F.col(f"{feature}__n"), F.lit(0)).cast("long")
        total = F.col(f"{feature}__s")
        mean = F.when(n > 0, total / n)
        var = F.when(n > 1, F.col(f"{feature}__q") / (n - 1))
        rows.append(
            F.struct(
                F.lit(feature).alias("feature"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                n.alias("non_null"),
                F.when(n > 0, F.col(f"{feature}__min")).alias("min_value"),
                F.when(n > 0, F.col(f"{feature}__max")).alias("max_value"),
                mean.alias("mean_value"),
                F.sqrt(var).alias("stddev_value"),
            )
        )
    return unpivot_rows(totals, rows)


def unpivot_rows(one_row: DataFrame, rows: list) -> DataFrame:
    """Turn one aggregate row into several output rows, each built from a struct.

    A single generator over the aggregate (instead of a union of selects)
    evaluates the aggregate once.
    """
    return one_row.select(F.inline(F.array(*rows)))


QUARTILES = (0.25, 0.5, 0.75)


def ml_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of each ML feature, exact, without forming the ML rows.

    In the ML table a step-trainer value at time ``t`` occurs once per
    accelerometer row at ``t`` and vice versa, so each feature is a weighted
    multiset of the inputs' values (:func:`weighted_feature_values`). Its
    quantiles come from :func:`weighted_quantiles`: linear in the inputs,
    even where the time join is quadratic.
    """
    z = zones.Zones.from_folder(spark, folder)
    values = weighted_feature_values(z.steptrainer_trusted, z.accelerometer_trusted)
    found = weighted_quantiles(values, QUARTILES)
    names = spark.createDataFrame([(f,) for f in FEATURES], "feature string")
    per_feature = found.groupBy("feature").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(c) for p, c in zip(QUARTILES, ("q25", "q50", "q75"))]
    )
    return names.join(per_feature, "feature", "left").select("feature", "q25", "q50", "q75")


def weighted_feature_values(step: DataFrame, accel: DataFrame) -> DataFrame:
    """``(feature, v, w)``: each non-null feature value with its number of ML rows.

    Each side's rows are joined to the other side's per-time row counts (one
    salted join per side, all of a side's features at once), then summed per
    feature and value with map-side partial aggregation.
    """

    def per_time(df: DataFrame, time_col: str) -> DataFrame:
        return df.where(F.col(time_col).isNotNull()).groupBy(F.col(time_col).alias("t")).agg(
            F.count(F.lit(1)).alias("other")
        )

    parts = []
    for df, time_col, cols, other in (
        (step, "sensorReadingTime", ("distanceFromObject",), per_time(accel, "timeStamp")),
        (accel, "timeStamp", ("x", "y", "z"), per_time(step, "sensorReadingTime")),
    ):
        rows = df.where(F.col(time_col).isNotNull()).select(time_col, *cols)
        joined = joins.join_unique(rows, time_col, other, "t", "inner")
        entries = F.array(
            *[F.struct(F.lit(c).alias("feature"), F.col(f"__l.{c}").cast("double").alias("v")) for c in cols]
        )
        parts.append(joined.select(F.inline(entries), F.col("__r.other").alias("w")))
    out = parts[0].unionByName(parts[1])
    return out.where(F.col("v").isNotNull()).groupBy("feature", "v").agg(F.sum("w").alias("w"))


def weighted_quantiles(values: DataFrame, probs: tuple[float, ...]) -> DataFrame:
    """Exact quantiles of weighted values ``(feature, v, w)``: ``(feature, p, value)``.

    The value at quantile ``p`` is the smallest ``v`` whose cumulative weight
    reaches ``ceil(p * W)`` (at least 1), ``W`` the feature's total weight.
    Values are range-partitioned by ``(feature, v)``; one pass collects the
    weight per partition and feature (at most partitions x features rows),
    the driver finds the partition holding each target rank, and a second
    pass accumulates weights (a window within one range partition) only in
    those partitions. The result has one row per feature and probability.
    """
    spark = values.sparkSession
    ranged = values.repartitionByRange("feature", "v").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pid = F.spark_partition_id()
        sums = ranged.groupBy(pid.alias("pid"), "feature").agg(F.sum("w").alias("w")).collect()
        targets = _rank_targets(sums, probs)
        rows = [(p_id, feature, p, residual) for p_id, wanted in targets.items() for feature, p, residual in wanted]
        schema = "feature string, p double, value double"
        if not rows:
            return spark.createDataFrame([], schema)
        wanted = F.broadcast(spark.createDataFrame(rows, "pid int, feature string, p double, residual long"))
        running = Window.partitionBy("pid", "feature").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        local = ranged.withColumn("pid", pid).where(F.col("pid").isin(list(targets)))
        cum = local.withColumn("cum", F.sum("w").over(running))
        reached = cum.join(wanted, ["pid", "feature"]).where(F.col("cum") >= F.col("residual"))
        found = reached.groupBy("feature", "p").agg(F.min("v").alias("value")).collect()
        return spark.createDataFrame([tuple(r) for r in found], schema)
    finally:
        ranged.unpersist()


def _rank_targets(sums, probs) -> dict[int, list[tuple[str, float, int]]]:
    """Per partition: (feature, p, rank within the partition) of each target rank."""
    by_feature: dict[str, list[tuple[int, int]]] = {}
    for r in sums:
        by_feature.setdefault(r.feature, []).append((r.pid, int(r.w)))
    targets: dict[int, list[tuple[str, float, int]]] = {}
    for feature, pieces in by_feature.items():
        pieces.sort()
        total = sum(w for _, w in pieces)
        for p in probs:
            rank = max(1, math.ceil(p * total))
            before = 0
            for pid, w in pieces:
                if before + w >= rank:
                    targets.setdefault(pid, []).append((feature, p, rank - before))
                    break
                before += w
    return targets


def daily_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accelerometer rows per UTC day in the landing and trusted zones.

    A landing reading appears in the trusted zone once per consenting record
    of its e-mail, so readings are first counted per (user, day), then joined
    to per-e-mail consent counts: the join sees distinct (user, day) pairs,
    not readings.
    """
    landing = Landing.from_folder(spark, folder)
    acc = landing.accelerometer.where(F.col("timeStamp").isNotNull())
    per_user_day = acc.groupBy(F.col("user").alias("u"), epoch_ms_day(F.col("timeStamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    trusted = zones.customer_trusted(landing.customer)
    k = joins.key_counts(trusted, "email")
    joined = per_user_day.join(k, per_user_day["u"] == k[joins._KEY], "left")
    return joined.groupBy("day").agg(
        F.sum("n").alias("landing_rows"),
        F.coalesce(F.sum(F.col("n") * F.col(joins._COUNT)), F.lit(0)).cast("long").alias("trusted_rows"),
    )


def top_reading_users(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` users by landing readings, with their share of all readings.

    Per-user counts are a partial aggregate; the top rows are a
    ``TakeOrderedAndProject`` (per-partition top-k, then merge), and the total
    row count is a scalar subquery, so nothing is sorted globally.
    """
    acc = Landing.from_folder(spark, folder).accelerometer
    counts = acc.where(F.col("user").isNotNull()).groupBy("user").agg(F.count(F.lit(1)).alias("readings"))
    best = counts.orderBy(F.col("readings").desc(), F.col("user").asc()).limit(top)
    return spark.sql(
        """
        SELECT CAST(row_number() OVER (ORDER BY readings DESC, user ASC) AS INT) AS rank,
               user, readings,
               CAST(readings AS DOUBLE) / (SELECT count(*) FROM {acc}) AS share
        FROM {best}
        """,
        best=best,
        acc=acc,
    )


def _in_small_parts(values: DataFrame, column: str, rows: int = ROWS_COUNTED_TOGETHER) -> DataFrame:
    """``values`` dealt by ``column``, with about ``rows`` rows in each partition."""
    return values.repartition(values.count() // rows + 1, column)


def join_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value of every join key column, its rows and share of the table.

    Per table, one aggregate counts rows and each key column's nulls; per key
    column, a partial aggregate counts values and a per-partition top-1
    (``TakeOrderedAndProject``) picks the most frequent, ties to the smallest.
    Times hardly repeat, so they are dealt out in small parts before counting.
    """
    landing = Landing.from_folder(spark, folder)
    stats = None
    tops = None
    for table in ("customer_landing", "accelerometer_landing", "steptrainer_landing"):
        df = _landing_table(landing, table)
        cols = [c for t, c in JOIN_KEYS if t == table]
        agg = df.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        part = unpivot_rows(
            agg,
            [F.struct(F.lit(f"{table}.{c}").alias("key_column"), F.col("total_rows"), F.col(c).alias("null_rows")) for c in cols],
        )
        stats = part if stats is None else stats.unionByName(part)
        for column in cols:
            values = df.select(column).where(F.col(column).isNotNull())
            if isinstance(df.schema[column].dataType, T.LongType):
                values = _in_small_parts(values, column)
            top = (
                values.groupBy(F.col(column).alias("v"))
                .agg(F.count(F.lit(1)).alias("top_rows"))
                .orderBy(F.col("top_rows").desc(), F.col("v").asc())
                .limit(1)
                .select(F.lit(f"{table}.{column}").alias("k"), F.col("v").cast("string").alias("top_value"), "top_rows")
            )
            tops = top if tops is None else tops.unionByName(top)
    joined = stats.join(tops, stats["key_column"] == tops["k"], "left")
    top_rows = F.coalesce(F.col("top_rows"), F.lit(0)).cast("long")
    return joined.select(
        "key_column",
        "top_value",
        top_rows.alias("top_rows"),
        "total_rows",
        "null_rows",
        F.when(F.col("total_rows") > 0, top_rows / F.col("total_rows")).cast("double").alias("share"),
    )


def approx_distinct_entities(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values of the key columns (``rsd`` relative error)."""
    landing = Landing.from_folder(spark, folder)
    out = None
    for table in ("customer_landing", "accelerometer_landing", "steptrainer_landing"):
        cols = [c for t, c in JOIN_KEYS if t == table]
        df = _landing_table(landing, table)
        agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
        rows = [
            F.struct(F.lit(f"{table}.{c}").alias("column_name"), F.col(c).cast("double").alias("approx_distinct"))
            for c in cols
        ]
        part = unpivot_rows(agg, rows)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Total, distinct and repeated rows of each landing table (whole-row equality)."""
    landing = Landing.from_folder(spark, folder)
    out = None
    for table in ("customer_landing", "accelerometer_landing", "steptrainer_landing"):
        df = _landing_table(landing, table)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        row = groups.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select("table_name", "total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"))
        out = row if out is None else out.unionByName(row)
    return out


def readings_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted readings per user e-mail and their time range.

    Landing readings are aggregated per user first; the per-user totals are
    then multiplied by the number of consenting records of that e-mail, which
    is how often the trusted zone repeats each reading.
    """
    landing = Landing.from_folder(spark, folder)
    per_user = landing.accelerometer.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("n"), F.min("timeStamp").alias("first_time"), F.max("timeStamp").alias("last_time")
    )
    k = joins.key_counts(zones.customer_trusted(landing.customer), "email")
    joined = per_user.join(k, per_user["user"] == k[joins._KEY], "inner")
    return joined.select(
        "user", (F.col("n") * F.col(joins._COUNT)).alias("readings"), "first_time", "last_time"
    )


def readings_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Step-trainer landing readings per serial: count, distinct times, range, mean distance.

    Two-level aggregation (per serial and time, then per serial) counts
    distinct times without a separate distinct pass.
    """
    step = Landing.from_folder(spark, folder).steptrainer.where(F.col("serialNumber").isNotNull())
    level1 = step.groupBy("serialNumber", "sensorReadingTime").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("distanceFromObject").cast("long")).alias("dsum"),
        F.count("distanceFromObject").alias("dn"),
    )
    level2 = level1.groupBy("serialNumber").agg(
        F.sum("n").alias("readings"),
        F.count("sensorReadingTime").alias("distinct_times"),
        F.min("sensorReadingTime").alias("first_time"),
        F.max("sensorReadingTime").alias("last_time"),
        F.sum("dsum").alias("dsum"),
        F.sum("dn").alias("dn"),
    )
    return level2.select(
        "serialNumber",
        "readings",
        "distinct_times",
        "first_time",
        "last_time",
        F.when(F.col("dn") > 0, F.col("dsum").cast("double") / F.col("dn")).alias("mean_distance"),
    )


_FANOUT_CTE = zones._CURATED_CTE + """,
s_counts AS (SELECT sensorReadingTime AS t, count(*) AS step_rows FROM step_trusted
             WHERE sensorReadingTime IS NOT NULL GROUP BY 1),
a_counts AS (SELECT timeStamp AS t, count(*) AS accel_rows FROM accel_trusted
             WHERE timeStamp IS NOT NULL GROUP BY 1)
"""

# Reference SQL of each profile over the landing tables.
TIME_JOIN_FANOUT_SQL = _FANOUT_CTE + """
SELECT s.t AS reading_time, s.step_rows, a.accel_rows, s.step_rows * a.accel_rows AS pairs
FROM s_counts s JOIN a_counts a ON s.t = a.t
"""

APPROX_TIME_JOIN_SIZE_SQL = zones.MACHINELEARNING_CURATED_SQL.replace(
    "SELECT st.sensorReadingTime, st.distanceFromObject, acc.x, acc.y, acc.z",
    "SELECT CAST(count(*) AS DOUBLE) AS estimated_pairs",
)

ML_FEATURE_PROFILE_SQL = (
    "WITH ml AS (" + zones.MACHINELEARNING_CURATED_SQL + ")\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{f}' AS feature, count(*) AS row_count, count({f}) AS non_null,
       min(CAST({f} AS DOUBLE)) AS min_value, max(CAST({f} AS DOUBLE)) AS max_value,
       avg(CAST({f} AS DOUBLE)) AS mean_value, stddev_samp(CAST({f} AS DOUBLE)) AS stddev_value FROM ml"""
        for f in FEATURES
    )
)

DAILY_READING_COUNTS_SQL = """
WITH landing AS (
  SELECT DATE '1970-01-01' + CAST(floor(timeStamp / 86400000.0) AS INTEGER) AS day, count(*) AS n
  FROM accelerometer_landing WHERE timeStamp IS NOT NULL GROUP BY 1),
trusted AS (
  SELECT DATE '1970-01-01' + CAST(floor(a.timeStamp / 86400000.0) AS INTEGER) AS day, count(*) AS n
  FROM accelerometer_landing a JOIN customer_landing c ON a.user = c.email
  WHERE c.shareWithResearchAsOfDate IS NOT NULL AND a.timeStamp IS NOT NULL GROUP BY 1)
SELECT l.day, l.n AS landing_rows, coalesce(t.n, 0) AS trusted_rows
FROM landing l LEFT JOIN trusted t ON l.day = t.day
"""

TOP_READING_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY readings DESC, user ASC) AS INTEGER) AS rank, user, readings,
       readings / (SELECT count(*) FROM accelerometer_landing)::DOUBLE AS share
FROM (SELECT user, count(*) AS readings FROM accelerometer_landing WHERE user IS NOT NULL GROUP BY user)
ORDER BY readings DESC, user ASC LIMIT 10
"""

JOIN_KEY_SKEW_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}.{c}' AS key_column,
       (SELECT CAST({c} AS VARCHAR) FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1), 0) AS top_rows,
       (SELECT count(*) FROM {t}) AS total_rows,
       (SELECT count(*) FROM {t} WHERE {c} IS NULL) AS null_rows,
       coalesce((SELECT count(*) FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1), 0)
         / (SELECT count(*) FROM {t})::DOUBLE AS share"""
    for t, c in JOIN_KEYS
)

DUPLICATE_LANDING_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"""
    for t in ("customer_landing", "accelerometer_landing", "steptrainer_landing")
)

READINGS_PER_CUSTOMER_SQL = """
SELECT a.user, count(*) AS readings, min(a.timeStamp) AS first_time, max(a.timeStamp) AS last_time
FROM accelerometer_landing a JOIN customer_landing c ON a.user = c.email
WHERE c.shareWithResearchAsOfDate IS NOT NULL
GROUP BY a.user
"""

READINGS_PER_DEVICE_SQL = """
SELECT serialNumber, count(*) AS readings, count(DISTINCT sensorReadingTime) AS distinct_times,
       min(sensorReadingTime) AS first_time, max(sensorReadingTime) AS last_time,
       avg(distanceFromObject)::DOUBLE AS mean_distance
FROM steptrainer_landing WHERE serialNumber IS NOT NULL GROUP BY serialNumber
"""
