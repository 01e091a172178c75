"""Consent periods and the readings in them, against reference SQL and a direct evaluation."""

import random
from collections import Counter

import pytest

from sensorlake import schemas
from sensorlake.operators.intervals import keep_within_periods
from sensorlake.plans import consent_history
from tests.oracle import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_reference_sql(spark, scale):
    folder = data_dir(scale)
    found = consent_history.accelerometer_trusted_consent_in_force(spark, folder)
    assert_same_rows(found, folder, consent_history.ACCELEROMETER_TRUSTED_CONSENT_IN_FORCE_SQL)


@pytest.mark.parametrize("block_ms, bin_ms", [(1, 1), (5, 4), (10**9, 10**9)])
def test_equals_direct_evaluation(spark, monkeypatch, block_ms, bin_ms):
    monkeypatch.setattr(consent_history, "VERSION_BLOCK_MS", block_ms)
    rng = random.Random(block_ms)
    # Made-up records of a few people, with many versions each.
    records = [(rng.choice(["a", "b", "c", None]), rng.choice([None, *range(20)]), rng.choice([None, None, *range(-5, 25)])) for _ in range(50)]
    customer = dict.fromkeys(schemas.CUSTOMER_COLUMNS)
    rows = [tuple((customer | {"email": e, "lastUpdateDate": u, "shareWithResearchAsOfDate": s}).values()) for e, u, s in records]
    periods = consent_history.consent_periods(spark.createDataFrame(rows, schemas.CUSTOMER_LANDING))

    def in_force(user, time):
        for email, updated, start in records:
            if user == email and user is not None and start is not None:
                ends = [u for e, u, s in records if e == email and s is None and u is not None and (updated is None or u > updated)]
                if start <= time < min(ends, default=float("inf")):
                    return True
        return False

    moves = [(rng.choice(["a", "b", "c", "d", None]), rng.choice([None, *range(-10, 30)]), i // 2) for i in range(400)]
    kept = keep_within_periods(spark.createDataFrame(moves, "user string, at long, key int"), "user", "at", periods, bin_ms)
    assert Counter(map(tuple, kept.collect())) == Counter(m for m in moves if m[1] is not None and in_force(*m[:2]))
