"""Released groups keep their laws: complete, large enough, apart, and as small as possible."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.plans import release
from sensorlake.sources.landing import Landing
from tests.oracle import data_dir


def check_laws(persons, groups, k):
    inside = Counter()
    for p in persons:
        own = [g for g in groups if g.birth_year_from <= p.birth_year <= g.birth_year_to and g.registered_from <= p.registered <= g.registered_to]
        assert len(own) == 1
        inside[own[0]] += 1
    for a, b in combinations(groups, 2):
        years_meet = a.birth_year_from <= b.birth_year_to and b.birth_year_from <= a.birth_year_to
        assert not (years_meet and a.registered_from <= b.registered_to and b.registered_from <= a.registered_to)
    for g in groups:
        members = [p for p in persons if g.birth_year_from <= p.birth_year <= g.birth_year_to and g.registered_from <= p.registered <= g.registered_to]
        assert len(members) == g.people == inside[g] >= k and sum(p.readings for p in members) == g.readings
        for values in ([p.birth_year for p in members], [p.registered for p in members]):
            assert {g.birth_year_from, g.birth_year_to, g.registered_from, g.registered_to} >= {min(values), max(values)}
            assert all(min(sum(v <= cut for v in values), sum(v > cut for v in values)) < k for cut in set(values))


@pytest.mark.parametrize("k, stretch", [(5, 200_000), (5, 20), (2, 7), (60, 10)])
def test_groups_of_stored_customers(spark, k, stretch):
    persons = release.people(Landing.from_folder(spark, data_dir("sf0.01")))
    rows = persons.collect()
    groups = release.release_groups(persons, k, stretch).collect()
    assert groups and len(rows) > 200
    check_laws(rows, groups, k)


def test_equal_people_and_small_tables(spark):
    rng = random.Random(1)
    rows = [(f"p{i}", 1950, 7, 1) for i in range(40)] + [(f"q{i}", rng.randrange(1940, 1945), rng.choice([7, 7, 8, -(2**60)]), 2) for i in range(40)]
    persons = spark.createDataFrame(rows, "email string, birth_year int, registered long, readings long")
    check_laws(persons.collect(), release.release_groups(persons, 3, 4).collect(), 3)
    assert release.release_groups(persons.limit(2), 3).count() == 0
    assert release.release_groups(persons.limit(0), 3).count() == 0


def test_birth_years(spark):
    # Made-up birth days: the year is the only run of exactly four digits.
    days = {"1950-01-02": 1950, "3/4/1961": 1961, "19500102": None, "1950 1951": None, "born 1399": 1399, None: None, "12345 0007": 7}
    customer = dict.fromkeys(schemas.CUSTOMER_COLUMNS) | {"registrationDate": 5, "shareWithResearchAsOfDate": 0}
    records = [tuple((customer | {"email": str(i), "birthDay": day}).values()) for i, day in enumerate(days)]
    moves = spark.createDataFrame([(str(i), 1, 0.0, 0.0, 0.0) for i in range(len(days))] * 2, schemas.ACCELEROMETER_LANDING)
    landing = Landing(spark.createDataFrame(records, schemas.CUSTOMER_LANDING), moves, spark.createDataFrame([], schemas.STEPTRAINER_LANDING))
    got = {r.email: (r.birth_year, r.readings) for r in release.people(landing).orderBy(F.col("email")).collect()}
    assert got == {str(i): (year, 2) for i, year in enumerate(days.values()) if year is not None}
