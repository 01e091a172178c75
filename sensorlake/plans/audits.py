"""Audits of what the zone jobs keep, drop or multiply.

The consent test, exact e-mail matching, join multiplication and the serial
number check all have consequences a data team has to see: records admitted
by consent ``0``, readings lost to an e-mail's case, devices registered to
several people, readings of unknown users. Each audit here is one function of
the landing folder, built from semi-, anti- and equi-joins against distinct
keys and from pre-aggregated counts, so no audit materialises a join product
it does not report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.columns import normalized_email
from sensorlake.operators import consent, graph, joins, rows
from sensorlake.plans import zones
from sensorlake.sources.landing import Landing


def no_consent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Landing customer records without research consent (null only; 0 is consent)."""
    return consent.without_consent(Landing.from_folder(spark, folder).customer)


def consent_zero_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Landing customer records whose consent time is 0, admitted by the null test."""
    return consent.with_zero_consent(Landing.from_folder(spark, folder).customer)


def orphan_accelerometer_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose user is null or equals no customer e-mail at all, exactly."""
    landing = Landing.from_folder(spark, folder)
    return joins.drop_matching_keys(landing.accelerometer, "user", landing.customer, "email")


def orphan_steptrainer_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Step-trainer readings whose serial is null or registered to no customer record."""
    landing = Landing.from_folder(spark, folder)
    return joins.drop_matching_keys(landing.steptrainer, "serialNumber", landing.customer, "serialNumber")


def consenting_customers_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Consenting records left out of the curated zone: no trusted reading has their e-mail.

    A consenting e-mail has a trusted reading exactly when a landing reading
    carries it, so this is an anti-join against the distinct landing users.
    """
    landing = Landing.from_folder(spark, folder)
    trusted = zones.customer_trusted(landing.customer)
    return joins.drop_matching_keys(trusted, "email", landing.accelerometer, "user")


def steptrainer_without_time_match(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted step-trainer rows whose time is null or matches no trusted accelerometer time."""
    z = zones.Zones.from_folder(spark, folder)
    trusted_times = joins.keep_matching_keys(z.landing.accelerometer, "user", z.customer_trusted, "email")
    return joins.drop_matching_keys(z.steptrainer_trusted, "sensorReadingTime", trusted_times, "timeStamp")


def readings_before_consent(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted pairs whose reading predates the matched record's consent time.

    Each e-mail's consent times are gathered first, so that a person with very
    many readings can be spread over several tasks.
    """
    landing = Landing.from_folder(spark, folder)
    records = zones.customer_trusted(landing.customer).where("email IS NOT NULL")
    consents = records.groupBy("email").agg(F.collect_list("shareWithResearchAsOfDate").alias("consents"))
    pairs = joins.join_unique(landing.accelerometer, "user", consents, "email", "inner")
    later = F.filter("__r.consents", lambda consent: consent > F.col("__l.timeStamp"))
    return pairs.select("__l.user", "__l.timeStamp", F.explode(later).alias("shareWithResearchAsOfDate"), "__l.x", "__l.y", "__l.z")


def email_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Readings lost to exact e-mail matching that match once case and white space are ignored.

    Two joins against small keyed tables: an anti-join drops readings whose
    user is an exact customer e-mail, then the rest join the smallest stored
    e-mail of each normalised form.
    """
    landing = Landing.from_folder(spark, folder)
    unmatched = joins.drop_matching_keys(
        landing.accelerometer.where(F.col("user").isNotNull()), "user", landing.customer, "email"
    )
    forms = (
        landing.customer.where(F.col("email").isNotNull())
        .groupBy(normalized_email(F.col("email")).alias("form"))
        .agg(F.min("email").alias("matched_email"))
    )
    u = unmatched.select("user", "timeStamp", normalized_email(F.col("user")).alias("form"))
    return joins.join_unique(u, "form", forms, "form", "inner").select("__l.user", "__l.timeStamp", "__r.matched_email")


def cross_person_time_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Machine-learning pairs whose accelerometer user is not the step-trainer device's owner.

    Keeps the owner through the device join (one row per curated owner
    record) and compares it with the reading's user after the time join.
    """
    z = zones.Zones.from_folder(spark, folder)
    owners = z.customer_curated.select(F.col("serialNumber").alias("o_serial"), F.col("email").alias("owner_email"))
    step = z.landing.steptrainer.alias("s").join(
        owners.alias("o"), F.col("s.serialNumber") == F.col("o.o_serial"), "inner"
    ).select("s.sensorReadingTime", "o.owner_email", "s.distanceFromObject")
    acc = z.accelerometer_trusted
    paired = joins.pair_on_equal(step, "sensorReadingTime", acc, "timeStamp", "st", "acc")
    return paired.where(F.col("acc.user") != F.col("st.owner_email")).select(
        "st.sensorReadingTime", "st.owner_email", "acc.user", "st.distanceFromObject", "acc.x", "acc.y", "acc.z"
    )


def shared_device_serials(spark: SparkSession, folder: str) -> DataFrame:
    """Serial numbers registered with two or more distinct non-null e-mails."""
    cust = Landing.from_folder(spark, folder).customer.where(F.col("serialNumber").isNotNull())
    per_pair = cust.groupBy("serialNumber", "email").agg(F.count(F.lit(1)).alias("n"))
    per_serial = per_pair.groupBy("serialNumber").agg(
        F.count("email").alias("email_count"), F.sum("n").alias("customer_rows")
    )
    return per_serial.where(F.col("email_count") >= 2)


def customer_multi_version_emails(spark: SparkSession, folder: str) -> DataFrame:
    """E-mails with two or more distinct landing records, and how their versions differ."""
    cust = Landing.from_folder(spark, folder).customer.where(F.col("email").isNotNull())
    distinct = rows.distinct_rows(cust)
    per_email = distinct.groupBy("email").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("lastUpdateDate").alias("first_update"),
        F.max("lastUpdateDate").alias("last_update"),
        F.count("shareWithResearchAsOfDate").alias("consent_rows"),
    )
    return per_email.where(F.col("versions") >= 2)


def customer_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per non-null e-mail: latest ``lastUpdateDate``, ties by whole row."""
    return current_versions(Landing.from_folder(spark, folder).customer)


def current_versions(customers: DataFrame) -> DataFrame:
    """Current record per e-mail; an order-independent rule, so merges commute."""
    return rows.latest_per_key(customers, "email", ["lastUpdateDate"])


def consent_revoked_customers(spark: SparkSession, folder: str) -> DataFrame:
    """E-mails whose current record lacks consent that an earlier record gave.

    One aggregate per e-mail computes both the current record (as a
    ``max(struct)``) and the greatest consent time given.
    """
    cust = Landing.from_folder(spark, folder).customer.where(F.col("email").isNotNull())
    cols = cust.columns
    packed = F.struct(F.col("lastUpdateDate").alias("_k"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(cols)])
    agg = cust.groupBy("email").agg(
        F.max(packed).alias("cur"), F.max("shareWithResearchAsOfDate").alias("consent_given")
    )
    share = f"_{cols.index('shareWithResearchAsOfDate')}"
    updated = f"_{cols.index('lastUpdateDate')}"
    return agg.where(F.col(f"cur.{share}").isNull() & F.col("consent_given").isNotNull()).select(
        "email", "consent_given", F.col(f"cur.{updated}").alias("revoked_at")
    )


def accelerometer_trusted_current_consent(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of e-mails whose current record consents, each reading once."""
    landing = Landing.from_folder(spark, folder)
    current = current_versions(landing.customer)
    consenting = consent.with_consent(current)
    return joins.keep_matching_keys(landing.accelerometer, "user", consenting, "email")


_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY email
    ORDER BY lastUpdateDate DESC NULLS LAST, customerName DESC NULLS LAST, email DESC NULLS LAST,
             phone DESC NULLS LAST, birthDay DESC NULLS LAST, serialNumber DESC NULLS LAST,
             registrationDate DESC NULLS LAST, lastUpdateDate DESC NULLS LAST,
             shareWithResearchAsOfDate DESC NULLS LAST, shareWithPublicAsOfDate DESC NULLS LAST) AS rn
  FROM customer_landing WHERE email IS NOT NULL) WHERE rn = 1
"""

# Reference SQL of each audit over the landing tables.
NO_CONSENT_CUSTOMERS_SQL = "SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate IS NULL"

CONSENT_ZERO_CUSTOMERS_SQL = "SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate = 0"

ORPHAN_ACCELEROMETER_READINGS_SQL = """
SELECT a.* FROM accelerometer_landing a
WHERE a.user IS NULL OR NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.email = a.user)
"""

ORPHAN_STEPTRAINER_READINGS_SQL = """
SELECT s.* FROM steptrainer_landing s
WHERE s.serialNumber IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.serialNumber = s.serialNumber)
"""

CONSENTING_CUSTOMERS_WITHOUT_READINGS_SQL = """
SELECT c.* FROM customer_landing c
WHERE c.shareWithResearchAsOfDate IS NOT NULL
  AND (c.email IS NULL OR NOT EXISTS (
        SELECT 1 FROM accelerometer_landing a JOIN customer_landing c2 ON a.user = c2.email
        WHERE c2.shareWithResearchAsOfDate IS NOT NULL AND a.user = c.email))
"""

STEPTRAINER_WITHOUT_TIME_MATCH_SQL = zones._CURATED_CTE + """
SELECT st.sensorReadingTime, st.distanceFromObject FROM step_trusted st
WHERE st.sensorReadingTime IS NULL
   OR NOT EXISTS (SELECT 1 FROM accel_trusted acc WHERE acc.timeStamp = st.sensorReadingTime)
"""

READINGS_BEFORE_CONSENT_SQL = """
SELECT a.user, a.timeStamp, c.shareWithResearchAsOfDate, a.x, a.y, a.z
FROM accelerometer_landing a JOIN customer_landing c ON a.user = c.email
WHERE c.shareWithResearchAsOfDate IS NOT NULL AND a.timeStamp < c.shareWithResearchAsOfDate
"""

EMAIL_CASE_VARIANTS_SQL = r"""
WITH forms AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS form, min(email) AS matched_email
  FROM customer_landing WHERE email IS NOT NULL GROUP BY 1)
SELECT a.user, a.timeStamp, f.matched_email
FROM accelerometer_landing a JOIN forms f ON lower(regexp_replace(a.user, '^\s+|\s+$', '', 'g')) = f.form
WHERE a.user IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.email = a.user)
"""

CROSS_PERSON_TIME_PAIRS_SQL = zones._CURATED_CTE + """
SELECT s.sensorReadingTime, cc.email AS owner_email, acc.user, s.distanceFromObject, acc.x, acc.y, acc.z
FROM steptrainer_landing s
JOIN cust_curated cc ON s.serialNumber = cc.serialNumber
JOIN accel_trusted acc ON acc.timeStamp = s.sensorReadingTime
WHERE acc.user <> cc.email
"""

SHARED_DEVICE_SERIALS_SQL = """
SELECT serialNumber, count(DISTINCT email) AS email_count, count(*) AS customer_rows
FROM customer_landing WHERE serialNumber IS NOT NULL
GROUP BY serialNumber HAVING count(DISTINCT email) >= 2
"""

CUSTOMER_MULTI_VERSION_EMAILS_SQL = """
SELECT email, count(*) AS versions, min(lastUpdateDate) AS first_update, max(lastUpdateDate) AS last_update,
       count(shareWithResearchAsOfDate) AS consent_rows
FROM (SELECT DISTINCT * FROM customer_landing WHERE email IS NOT NULL)
GROUP BY email HAVING count(*) >= 2
"""

CUSTOMER_CURRENT_VERSION_SQL = _CURRENT_SQL

CONSENT_REVOKED_CUSTOMERS_SQL = f"""
WITH cur AS ({_CURRENT_SQL}),
given AS (SELECT email, max(shareWithResearchAsOfDate) AS consent_given
          FROM customer_landing WHERE email IS NOT NULL GROUP BY email)
SELECT cur.email, given.consent_given, cur.lastUpdateDate AS revoked_at
FROM cur JOIN given ON cur.email = given.email
WHERE cur.shareWithResearchAsOfDate IS NULL AND given.consent_given IS NOT NULL
"""

ACCELEROMETER_TRUSTED_CURRENT_CONSENT_SQL = f"""
WITH cur AS ({_CURRENT_SQL})
SELECT a.* FROM accelerometer_landing a
WHERE a.user IN (SELECT email FROM cur WHERE shareWithResearchAsOfDate IS NOT NULL)
"""


def device_sharing_groups(spark: SparkSession, folder: str) -> DataFrame:
    """E-mails linked directly or through chains of shared device serials.

    Each distinct non-null e-mail gets ``group_id``, the smallest e-mail of
    its connected component in the e-mail/serial graph, and the component's
    numbers of e-mails and serials.
    """
    cust = Landing.from_folder(spark, folder).customer
    emails = cust.where(F.col("email").isNotNull()).select("email")
    edges = cust.where(F.col("email").isNotNull() & F.col("serialNumber").isNotNull()).select("email", "serialNumber")
    email_labels, serial_labels = graph.bipartite_components(edges, emails, "email", "serialNumber")
    email_counts = email_labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_emails"))
    serial_counts = serial_labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_serials"))
    sizes = email_counts.join(serial_counts, "label", "left").withColumnRenamed("label", "group_id")
    return joins.join_unique(email_labels, "label", sizes, "group_id", "inner").select(
        "__l.email",
        "__r.group_id",
        "__r.group_emails",
        F.coalesce("__r.group_serials", F.lit(0)).cast("long").alias("group_serials"),
    )


def near_miss_time_readings(spark: SparkSession, folder: str, tolerance_ms: int = 1) -> DataFrame:
    """Trusted step-trainer rows that miss the exact-time join by at most ``tolerance_ms``.

    One row per trusted step-trainer row with no accelerometer reading at
    exactly its time, and per offset ``d`` (``0 < |d| <= tolerance_ms``) at
    which trusted accelerometer readings exist: ``offset_ms = d`` and
    ``accel_rows``, the trusted readings at ``sensorReadingTime + d``. Shows
    what the exact-millisecond rule discards. Accelerometer times are reduced
    to per-time counts first; step rows are matched by equi-joins on shifted
    times, never by a range join.
    """
    z = zones.Zones.from_folder(spark, folder)
    accel_times = (
        z.accelerometer_trusted.where(F.col("timeStamp").isNotNull())
        .groupBy(F.col("timeStamp").alias("t"))
        .agg(F.count(F.lit(1)).alias("accel_rows"))
    )
    missed = joins.drop_matching_keys(
        z.steptrainer_trusted.where(F.col("sensorReadingTime").isNotNull()), "sensorReadingTime", accel_times, "t"
    )
    offsets = [d for d in range(-tolerance_ms, tolerance_ms + 1) if d != 0]
    shifted = missed.withColumn("offset_ms", F.explode(F.array(*[F.lit(d) for d in offsets]))).withColumn(
        "shifted", F.col("sensorReadingTime") + F.col("offset_ms")
    )
    return joins.join_unique(shifted, "shifted", accel_times, "t", "inner").select(
        "__l.sensorReadingTime", "__l.distanceFromObject", F.col("__l.offset_ms").cast("int").alias("offset_ms"), "__r.accel_rows"
    )


NEAR_MISS_TIME_READINGS_SQL = zones._CURATED_CTE + """,
accel_times AS (SELECT timeStamp AS t, count(*) AS accel_rows FROM accel_trusted
                WHERE timeStamp IS NOT NULL GROUP BY 1),
missed AS (SELECT * FROM step_trusted st WHERE st.sensorReadingTime IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM accel_times a WHERE a.t = st.sensorReadingTime))
SELECT m.sensorReadingTime, m.distanceFromObject, CAST(o.d AS INTEGER) AS offset_ms, a.accel_rows
FROM missed m CROSS JOIN (VALUES (-1), (1)) AS o(d)
JOIN accel_times a ON a.t = m.sensorReadingTime + o.d
"""

DEVICE_SHARING_GROUPS_SQL = """
WITH RECURSIVE
links AS (SELECT DISTINCT email, serialNumber FROM customer_landing
          WHERE email IS NOT NULL AND serialNumber IS NOT NULL),
emails AS (SELECT DISTINCT email FROM customer_landing WHERE email IS NOT NULL),
neighbours AS (SELECT DISTINCT a.email AS e1, b.email AS e2 FROM links a JOIN links b USING (serialNumber)),
reach(e, r) AS (
  SELECT email, email FROM emails
  UNION
  SELECT reach.e, neighbours.e2 FROM reach JOIN neighbours ON reach.r = neighbours.e1)
SELECT reach.e AS email, min(reach.r) AS group_id, count(DISTINCT reach.r) AS group_emails,
       count(DISTINCT links.serialNumber) AS group_serials
FROM reach LEFT JOIN links ON links.email = reach.r
GROUP BY reach.e
"""
