"""Upserts into the current-state table: order, split and repetition do not matter."""

import os

from sensorlake.plans import audits, current_state
from tests.oracle import data_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merges_in_any_split_equal_one_pass(spark, scratch_dir):
    cust = spark.read.parquet(f"{data_dir('odd')}/customer_landing.parquet")
    whole = audits.current_versions(cust)
    a, b, c = cust.randomSplit([0.3, 0.3, 0.4], seed=11)
    forward = os.path.join(scratch_dir, "forward")
    for part in (a, b, c):
        current_state.merge_current(spark, forward, part)
    backward = os.path.join(scratch_dir, "backward")
    for part in (c, b, a):
        current_state.merge_current(spark, backward, part)
    assert _same(current_state.read_current(spark, forward), whole)
    assert _same(current_state.read_current(spark, backward), whole)
    again = current_state.merge_current(spark, forward, cust)
    assert _same(again, whole)
    assert again.groupBy("email").count().where("count > 1").count() == 0


def test_query_stores_state_matching_reference_sql(spark, scratch_dir):
    from tests.oracle import assert_same_rows

    folder = data_dir("sf0.001")
    out = current_state.customer_current_version(spark, folder, os.path.join(scratch_dir, "state"))
    assert_same_rows(out, folder, audits.CUSTOMER_CURRENT_VERSION_SQL)
