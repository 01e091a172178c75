"""Zone jobs on the hand-sized lake and against reference SQL on the test tables."""

import pytest

from sensorlake.plans import zones
from tests.oracle import assert_same_rows, data_dir


def test_plans_have_no_python_or_cartesian(spark):
    folder = data_dir("sf0.001")
    plan = zones.machinelearning_curated_query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    curated = zones.customer_curated_query(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in curated


def test_customer_scan_prunes_columns(spark):
    folder = data_dir("sf0.001")
    df = zones.accelerometer_trusted_query(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<email:string,shareWithResearchAsOfDate:bigint>" in plan


CASES = [
    (zones.customer_trusted_query, zones.CUSTOMER_TRUSTED_SQL),
    (zones.accelerometer_trusted_query, zones.ACCELEROMETER_TRUSTED_SQL),
    (zones.customer_curated_query, zones.CUSTOMER_CURATED_SQL),
    (zones.steptrainer_trusted_query, zones.STEPTRAINER_TRUSTED_SQL),
    (zones.steptrainer_trusted_with_serial_query, zones.STEPTRAINER_TRUSTED_WITH_SERIAL_SQL),
    (zones.machinelearning_curated_query, zones.MACHINELEARNING_CURATED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_zone_matches_reference_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), folder, sql)


def test_steptrainer_with_serial_drops_to_steptrainer_trusted(spark):
    folder = data_dir("sf0.001")
    with_serial = zones.steptrainer_trusted_with_serial_query(spark, folder).drop("serialNumber")
    plain = zones.steptrainer_trusted_query(spark, folder)
    assert with_serial.exceptAll(plain).count() == 0 and plain.exceptAll(with_serial).count() == 0
