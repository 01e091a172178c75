"""Audits, profiles and validation reports against reference SQL, and their laws."""

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import audits, profiles, validation, zones
from tests.oracle import assert_same_rows, data_dir, duckdb_rows

CASES = [
    (audits.no_consent_customers, audits.NO_CONSENT_CUSTOMERS_SQL),
    (audits.consent_zero_customers, audits.CONSENT_ZERO_CUSTOMERS_SQL),
    (audits.orphan_accelerometer_readings, audits.ORPHAN_ACCELEROMETER_READINGS_SQL),
    (audits.orphan_steptrainer_readings, audits.ORPHAN_STEPTRAINER_READINGS_SQL),
    (audits.consenting_customers_without_readings, audits.CONSENTING_CUSTOMERS_WITHOUT_READINGS_SQL),
    (audits.steptrainer_without_time_match, audits.STEPTRAINER_WITHOUT_TIME_MATCH_SQL),
    (audits.readings_before_consent, audits.READINGS_BEFORE_CONSENT_SQL),
    (audits.email_case_variants, audits.EMAIL_CASE_VARIANTS_SQL),
    (audits.cross_person_time_pairs, audits.CROSS_PERSON_TIME_PAIRS_SQL),
    (audits.shared_device_serials, audits.SHARED_DEVICE_SERIALS_SQL),
    (audits.customer_multi_version_emails, audits.CUSTOMER_MULTI_VERSION_EMAILS_SQL),
    (audits.customer_current_version, audits.CUSTOMER_CURRENT_VERSION_SQL),
    (audits.consent_revoked_customers, audits.CONSENT_REVOKED_CUSTOMERS_SQL),
    (audits.accelerometer_trusted_current_consent, audits.ACCELEROMETER_TRUSTED_CURRENT_CONSENT_SQL),
    (audits.near_miss_time_readings, audits.NEAR_MISS_TIME_READINGS_SQL),
    (profiles.time_join_fanout, profiles.TIME_JOIN_FANOUT_SQL),
    (profiles.approx_time_join_size, profiles.APPROX_TIME_JOIN_SIZE_SQL),
    (profiles.ml_feature_profile, profiles.ML_FEATURE_PROFILE_SQL),
    (profiles.daily_reading_counts, profiles.DAILY_READING_COUNTS_SQL),
    (profiles.top_reading_users, profiles.TOP_READING_USERS_SQL),
    (profiles.join_key_skew, profiles.JOIN_KEY_SKEW_SQL),
    (profiles.duplicate_landing_rows, profiles.DUPLICATE_LANDING_ROWS_SQL),
    (profiles.readings_per_customer, profiles.READINGS_PER_CUSTOMER_SQL),
    (profiles.readings_per_device, profiles.READINGS_PER_DEVICE_SQL),
    (validation.zone_row_counts, validation.ZONE_ROW_COUNTS_SQL),
    (validation.zone_invariant_checks, validation.ZONE_INVARIANT_CHECKS_SQL),
    (validation.consent_withdrawal_impact, validation.CONSENT_WITHDRAWAL_IMPACT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), folder, sql, digits=6)


def test_no_consent_and_trusted_partition_the_landing(spark):
    folder = data_dir("odd")
    nc = audits.no_consent_customers(spark, folder)
    ct = zones.customer_trusted_query(spark, folder)
    landing = spark.read.parquet(f"{folder}/customer_landing.parquet")
    assert nc.unionByName(ct).exceptAll(landing).count() == 0
    assert landing.exceptAll(nc.unionByName(ct)).count() == 0


def test_approx_distinct_within_tolerance(spark):
    folder = data_dir("sf0.01")
    got = {r.column_name: r.approx_distinct for r in profiles.approx_distinct_entities(spark, folder).collect()}
    for table, column in profiles.JOIN_KEYS:
        _, rows = duckdb_rows(folder, f"SELECT count(DISTINCT {column}) FROM {table}")
        exact = rows[0][0]
        assert abs(got[f"{table}.{column}"] - exact) <= 0.05 * exact


def test_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    got = {r.feature: r for r in profiles.ml_feature_quantiles(spark, folder).collect()}
    ml = zones.machinelearning_curated_query(spark, folder)
    for feature in profiles.FEATURES:
        values = sorted(float(r[0]) for r in ml.select(feature).where(F.col(feature).isNotNull()).collect())
        n = len(values)
        for p, q in ((0.25, got[feature].q25), (0.5, got[feature].q50), (0.75, got[feature].q75)):
            lo = next(i for i, v in enumerate(values) if v >= q)
            hi = max(i for i, v in enumerate(values) if v <= q)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (feature, p, q)


def test_fanout_sums_to_ml_rows(spark):
    folder = data_dir("sf0.001")
    fan = profiles.time_join_fanout(spark, folder).agg(F.sum("pairs")).first()[0] or 0
    assert fan == zones.machinelearning_curated_query(spark, folder).count()


def test_current_version_merges_in_any_split(spark):
    folder = data_dir("odd")
    cust = spark.read.parquet(f"{folder}/customer_landing.parquet")
    whole = audits.current_versions(cust)
    a, b = cust.randomSplit([0.5, 0.5], seed=7)
    merged = audits.current_versions(audits.current_versions(a).unionByName(audits.current_versions(b)))
    again = audits.current_versions(merged.unionByName(merged))
    assert whole.exceptAll(merged).count() == 0 and merged.exceptAll(whole).count() == 0
    assert again.exceptAll(merged).count() == 0 and merged.count() == again.count()


def test_top_users_has_at_most_ten_ranked_rows(spark):
    df = profiles.top_reading_users(spark, data_dir("sf0.001"))
    ranks = [r["rank"] for r in df.orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 10


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_are_exact(spark, scale):
    import math

    folder = data_dir(scale)
    got = {r.feature: (r.q25, r.q50, r.q75) for r in profiles.ml_feature_quantiles(spark, folder).collect()}
    ml = zones.machinelearning_curated_query(spark, folder)
    for feature in profiles.FEATURES:
        values = sorted(float(r[0]) for r in ml.select(feature).where(F.col(feature).isNotNull()).collect())
        if not values:
            assert got[feature] == (None, None, None)
            continue
        want = tuple(values[max(1, math.ceil(p * len(values))) - 1] for p in profiles.QUARTILES)
        assert got[feature] == want, feature


def test_spread_of_large_close_values(spark):
    steps = spark.createDataFrame([(t, 2_000_000_000 + t % 2) for t in range(4)], "sensorReadingTime long, distanceFromObject int")
    phones = spark.createDataFrame([(t, 1.0, None, float(t)) for t in range(4)], "timeStamp long, x float, y float, z float")
    rows = {r.feature: r for r in profiles.feature_profile_from_sides(steps, phones).collect()}
    assert rows["distanceFromObject"].stddev_value == pytest.approx(3**-0.5)
    assert rows["x"].stddev_value == 0 and rows["y"].stddev_value is None and rows["z"].stddev_value == pytest.approx((5 / 3) ** 0.5)
