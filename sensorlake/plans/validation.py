"""Validation reports over the zones: row counts and the laws between tables.

Counts of joined tables are computed from key counts rather than by running
the joins: a reading appears in the trusted zone once per consenting record of
its e-mail, a step reading once per curated record of its serial, and the
machine-learning table has, per time, the product of both sides' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import joins
from sensorlake.plans import zones
from sensorlake.plans.audits import CUSTOMER_CURRENT_VERSION_SQL, current_versions
from sensorlake.sources.landing import Landing
from sensorlake.plans.profiles import _fanout

# (zone, check name, table) of the nine validation counts, in report order.
ZONE_COUNTS = (
    ("landing", "customer_count", "customer_landing"),
    ("landing", "accelerometer_count", "accelerometer_landing"),
    ("landing", "step_trainer_count", "steptrainer_landing"),
    ("landing", "no_consent_count", "no_consent"),
    ("trusted", "consent_customers", "customer_trusted"),
    ("trusted", "trusted_accel", "accelerometer_trusted"),
    ("trusted", "trusted_step", "steptrainer_trusted"),
    ("curated", "customer_curated_count", "customer_curated"),
    ("curated", "machinelearning_curated_count", "machinelearning_curated"),
)


def _matched_count(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Row count of ``left`` inner-joined to ``right`` on the keys, from key counts only."""
    lk = joins.key_counts(left, left_key).withColumnRenamed(joins._COUNT, "ln").withColumnRenamed(joins._KEY, "lk")
    rk = joins.key_counts(right, right_key)
    joined = lk.join(rk, lk["lk"] == rk[joins._KEY], "inner")
    return joined.agg(F.coalesce(F.sum(F.col("ln") * F.col(joins._COUNT)), F.lit(0)).cast("long").alias("n"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def zone_count_frames(z: zones.Zones) -> dict[str, DataFrame]:
    """Single-row frames of counts, keyed by counted table.

    The three customer counts come from one pass over the customer table;
    the frame with column ``n`` for each other table.
    """
    landing = z.landing
    share = F.col("shareWithResearchAsOfDate")
    customers = landing.customer.agg(
        F.count(F.lit(1)).alias("customer_landing"),
        F.count_if(share.isNull()).alias("no_consent"),
        F.count_if(share.isNotNull()).alias("customer_trusted"),
    )
    return {
        "customers": customers,
        "accelerometer_landing": _count(landing.accelerometer),
        "steptrainer_landing": _count(landing.steptrainer),
        "accelerometer_trusted": _matched_count(landing.accelerometer, "user", z.customer_trusted, "email"),
        "steptrainer_trusted": _matched_count(landing.steptrainer, "serialNumber", z.customer_curated, "serialNumber"),
        "customer_curated": _count(z.customer_curated),
        "machinelearning_curated": _fanout(z.steptrainer_trusted, z.accelerometer_trusted).agg(
            F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("n")
        ),
    }


def zone_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The nine validation counts: landing, trusted and curated tables, and customers without consent."""
    z = zones.Zones.from_folder(spark, folder)
    frames = zone_count_frames(z)
    customer_tables = ("customer_landing", "no_consent", "customer_trusted")
    customer_rows = [
        F.struct(F.lit(zone).alias("zone"), F.lit(check).alias("check_name"), F.col(table).alias("row_count"))
        for zone, check, table in ZONE_COUNTS
        if table in customer_tables
    ]
    out = frames["customers"].select(F.inline(F.array(*customer_rows)))
    for zone, check, table in ZONE_COUNTS:
        if table in customer_tables:
            continue
        row = frames[table].select(F.lit(zone).alias("zone"), F.lit(check).alias("check_name"), F.col("n").alias("row_count"))
        out = out.unionByName(row)
    return out


def zone_invariant_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Five laws between the zone tables, one pass/fail row each."""
    z = zones.Zones.from_folder(spark, folder)
    landing = z.landing
    curated = z.customer_curated
    ml = z.machinelearning_curated.select(F.lit(1).alias("one"))
    return spark.sql(
        """
        SELECT 'trusted_plus_no_consent' AS check_name,
               (SELECT count(*) FROM {trusted}) + (SELECT count(*) FROM {landing} WHERE shareWithResearchAsOfDate IS NULL)
                 = (SELECT count(*) FROM {landing}) AS passed
        UNION ALL
        SELECT 'curated_in_trusted', NOT EXISTS (SELECT * FROM {curated} EXCEPT SELECT * FROM {trusted})
        UNION ALL
        SELECT 'curated_no_repeats',
               (SELECT count(*) FROM {curated}) = (SELECT count(*) FROM (SELECT DISTINCT * FROM {curated}))
        UNION ALL
        SELECT 'accel_users_consent',
               NOT EXISTS (SELECT user FROM {accel} EXCEPT SELECT email FROM {trusted})
        UNION ALL
        SELECT 'ml_pair_count', (SELECT count(*) FROM {ml}) = (SELECT coalesce(sum(pairs), 0) FROM {fanout})
        """,
        trusted=z.customer_trusted,
        landing=landing.customer,
        curated=curated,
        accel=z.accelerometer_trusted,
        ml=ml,
        fanout=_fanout(z.steptrainer_trusted, z.accelerometer_trusted),
    )


# Reference SQL over the landing tables.
ZONE_ROW_COUNTS_SQL = zones._CURATED_CTE + """,
ml AS (SELECT st.sensorReadingTime FROM step_trusted st JOIN accel_trusted acc ON st.sensorReadingTime = acc.timeStamp)
SELECT 'landing' AS zone, 'customer_count' AS check_name, (SELECT count(*) FROM customer_landing) AS row_count
UNION ALL SELECT 'landing', 'accelerometer_count', (SELECT count(*) FROM accelerometer_landing)
UNION ALL SELECT 'landing', 'step_trainer_count', (SELECT count(*) FROM steptrainer_landing)
UNION ALL SELECT 'landing', 'no_consent_count',
  (SELECT count(*) FROM customer_landing WHERE shareWithResearchAsOfDate IS NULL)
UNION ALL SELECT 'trusted', 'consent_customers',
  (SELECT count(*) FROM customer_landing WHERE shareWithResearchAsOfDate IS NOT NULL)
UNION ALL SELECT 'trusted', 'trusted_accel', (SELECT count(*) FROM accel_trusted)
UNION ALL SELECT 'trusted', 'trusted_step', (SELECT count(*) FROM step_trusted)
UNION ALL SELECT 'curated', 'customer_curated_count', (SELECT count(*) FROM cust_curated)
UNION ALL SELECT 'curated', 'machinelearning_curated_count', (SELECT count(*) FROM ml)
"""

ZONE_INVARIANT_CHECKS_SQL = """
SELECT * FROM (VALUES ('trusted_plus_no_consent', true), ('curated_in_trusted', true),
                      ('curated_no_repeats', true), ('accel_users_consent', true),
                      ('ml_pair_count', true)) AS t(check_name, passed)
"""


def withdrawn_emails(customers: DataFrame) -> DataFrame:
    """E-mails whose current record (latest ``lastUpdateDate``, ties by whole row) has no research consent."""
    return current_versions(customers).where(F.col("shareWithResearchAsOfDate").isNull()).select("email")


def consent_withdrawal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each zone table holds only because consent is judged per record.

    The zone jobs admit every consenting record, so an e-mail whose current
    record withdraws consent keeps its older, consenting versions and their
    data. Judged on current records instead, the customer side drops every
    record of such an e-mail (records without an e-mail are kept as they
    are), and all five zone tables are rebuilt from that. One row per zone
    table: ``rows_all_versions``, ``rows_current_consent`` and their difference
    ``rows_removed``. Counts come from key counts, as in :func:`zone_row_counts`.
    """
    landing = Landing.from_folder(spark, folder)
    kept = joins.drop_matching_keys(landing.customer, "email", withdrawn_emails(landing.customer), "email")
    before = zone_count_frames(zones.Zones(landing))
    after = zone_count_frames(zones.Zones(Landing(kept, landing.accelerometer, landing.steptrainer)))
    frames = {}
    selects = []
    for i, table in enumerate(("customer_trusted", "accelerometer_trusted", "customer_curated", "steptrainer_trusted", "machinelearning_curated")):
        col = table if table == "customer_trusted" else "n"
        src = "customers" if table == "customer_trusted" else table
        frames[f"b{i}"] = before[src]
        frames[f"a{i}"] = after[src]
        selects.append(
            f"SELECT '{table}' AS table_name, (SELECT {col} FROM {{b{i}}}) AS rows_all_versions, "
            f"(SELECT {col} FROM {{a{i}}}) AS rows_current_consent"
        )
    both = spark.sql("\nUNION ALL\n".join(selects), **frames)
    return both.select(
        "table_name", "rows_all_versions", "rows_current_consent",
        (F.col("rows_all_versions") - F.col("rows_current_consent")).alias("rows_removed"),
    )


def _zone_ctes(customers: str, tag: str) -> str:
    """SQL CTEs of the five zone tables over the customer relation ``customers``."""
    return f"""
ct_{tag} AS (SELECT * FROM {customers} WHERE shareWithResearchAsOfDate IS NOT NULL),
at_{tag} AS (SELECT a.* FROM accelerometer_landing a JOIN ct_{tag} c ON a.user = c.email),
cc_{tag} AS (SELECT DISTINCT c.* FROM ct_{tag} c WHERE c.email IN (SELECT user FROM at_{tag})),
st_{tag} AS (SELECT s.sensorReadingTime, s.distanceFromObject
             FROM steptrainer_landing s JOIN cc_{tag} cc ON s.serialNumber = cc.serialNumber),
ml_{tag} AS (SELECT st.sensorReadingTime FROM st_{tag} st JOIN at_{tag} acc ON st.sensorReadingTime = acc.timeStamp)"""


def _impact_sql() -> str:
    rows = "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {short}_all) AS rows_all_versions, "
        f"(SELECT count(*) FROM {short}_cur) AS rows_current_consent, "
        f"(SELECT count(*) FROM {short}_all) - (SELECT count(*) FROM {short}_cur) AS rows_removed"
        for table, short in (
            ("customer_trusted", "ct"),
            ("accelerometer_trusted", "at"),
            ("customer_curated", "cc"),
            ("steptrainer_trusted", "st"),
            ("machinelearning_curated", "ml"),
        )
    )
    return f"""
WITH cur AS ({CUSTOMER_CURRENT_VERSION_SQL}),
withdrawn AS (SELECT email FROM cur WHERE shareWithResearchAsOfDate IS NULL),
kept AS (SELECT * FROM customer_landing c WHERE c.email IS NULL OR c.email NOT IN (SELECT email FROM withdrawn)),
{_zone_ctes("customer_landing", "all")},
{_zone_ctes("kept", "cur")}
{rows}
"""


# Reference SQL over the landing tables.
CONSENT_WITHDRAWAL_IMPACT_SQL = _impact_sql()
