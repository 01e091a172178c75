"""Catalog registration, JSON zone storage and end-to-end lake runs."""

import glob
import os

import pytest

from sensorlake import schemas
from sensorlake.plans import lake, zones
from sensorlake.sources import catalog, landing
from tests import golden
from tests.oracle import assert_same_rows, data_dir


def _write_lines(folder, name, lines):
    os.makedirs(os.path.join(folder, name), exist_ok=True)
    with open(os.path.join(folder, name, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_registration_is_idempotent_and_external(spark, scratch_dir):
    for source, lines in golden.LINES.items():
        _write_lines(scratch_dir, schemas.LANDING_TABLES[source], lines)
    first = catalog.register_landing_tables(spark, "reg_test", scratch_dir).collect()
    second = catalog.register_landing_tables(spark, "reg_test", scratch_dir).collect()
    assert first == second and len(first) == 17
    types = {(r.table_name, r.column_name): r.data_type for r in first}
    assert types[("accelerometer_landing", "x")] == "float"
    assert types[("steptrainer_landing", "distanceFromObject")] == "int"
    with pytest.raises(ValueError, match="is registered over"):
        catalog.register_landing_tables(spark, "reg_test", scratch_dir + "/elsewhere")
    spark.sql("DROP VIEW reg_test.steptrainer_landing")
    spark.sql("DROP TABLE reg_test.steptrainer_landing_files")
    assert os.path.exists(os.path.join(scratch_dir, "steptrainer_landing", "part-0.json"))


def test_landing_read_matches_keys_regardless_of_case(spark, scratch_dir):
    _write_lines(
        scratch_dir,
        "accelerometer_landing",
        ['{"user":"a","timeStamp":1}', '{"user":"b","timestamp":2}', '{"user":"c","TIMESTAMP":3}'],
    )
    catalog.register_landing_tables(spark, "case_test", scratch_dir)
    got = sorted((r.user, r.timeStamp) for r in spark.sql("SELECT user, timeStamp FROM case_test.accelerometer_landing").collect())
    assert got == [("a", 1), ("b", 2), ("c", 3)]


def test_empty_table_keeps_its_schema(spark, scratch_dir):
    empty = spark.createDataFrame([], schemas.ACCELEROMETER_TRUSTED)
    back = catalog.write_json_table(spark, empty, "io_test", "empty_accel", os.path.join(scratch_dir, "e"))
    assert back.schema == schemas.ACCELEROMETER_TRUSTED and back.count() == 0


def test_catalog_names_are_checked(spark, scratch_dir):
    with pytest.raises(ValueError):
        catalog.register_landing_tables(spark, "sensor-lake", scratch_dir)


def test_lake_end_to_end_rerun_replaces(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first = lake.lake_end_to_end(spark, folder, scratch_dir, "e2e_test")
    counts = {n: spark.table(f"e2e_test.{n}").count() for n in lake.ZONE_ORDER}
    second = lake.lake_end_to_end(spark, folder, scratch_dir, "e2e_test")
    assert counts == {n: spark.table(f"e2e_test.{n}").count() for n in lake.ZONE_ORDER}
    assert_same_rows(second, folder, zones.MACHINELEARNING_CURATED_SQL)
    assert first.schema == schemas.MACHINELEARNING_CURATED
    for name in lake.ZONE_ORDER:
        assert spark.table(f"e2e_test.{name}").schema == schemas.ZONE_SCHEMAS[name]


def test_raw_to_curated_on_golden_lines(spark, scratch_dir):
    ml = lake.raw_to_curated(spark, golden.records_frame(spark), scratch_dir, "raw_test")
    got = sorted(tuple(r) for r in ml.collect())
    assert got == sorted([(2000, 10, 1.0, 0.0, -1.0)] * 2 + [(2000, 10, 4.0, 0.5, -1.0)] + [(6000, 20, 5.0, 0.25, -1.0)] * 2)
    assert spark.table("raw_test.landing_quarantine").count() == 0
    assert spark.table("raw_test.customer_landing").count() == 8


def test_registered_table_is_tagged_json(spark, scratch_dir):
    for source, lines in golden.LINES.items():
        _write_lines(scratch_dir, schemas.LANDING_TABLES[source], lines)
    catalog.register_landing_tables(spark, "tag_test", scratch_dir)
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES tag_test.customer_landing").collect()}
    assert props.get("classification") == "json"


def test_one_zone_job_replaces_only_its_table(spark, scratch_dir):
    lake.raw_to_curated(spark, golden.records_frame(spark), scratch_dir, "single_test")
    before = {name: spark.table(f"single_test.{name}").count() for name in lake.ZONE_ORDER}
    spark.createDataFrame([], schemas.CUSTOMER_LANDING).write.mode("overwrite").json(os.path.join(scratch_dir, "customer_landing"))
    spark.catalog.refreshTable("single_test.customer_landing")
    assert lake.run_zone_job(spark, "customer_trusted", scratch_dir, "single_test").count() == 0
    assert {name: spark.table(f"single_test.{name}").count() for name in lake.ZONE_ORDER} == before | {"customer_trusted": 0}


def test_dropped_landing_tables_leave_their_files(spark, scratch_dir):
    for table in schemas.LANDING_TABLES.values():
        spark.createDataFrame([("{}",)], "value string").write.text(f"{scratch_dir}/{table}")
    for _ in range(2):
        assert catalog.register_landing_tables(spark, "dropped_landing", scratch_dir).count() == 17
        assert spark.table("dropped_landing.customer_landing").count() == 1
        catalog.drop_landing_tables(spark, "dropped_landing")
        assert not spark.catalog.listTables("dropped_landing")


@pytest.mark.parametrize("query", [lake.late_delivery_backfill, lake.lake_end_to_end, lake.zone_schema_evolution_append])
def test_whole_lakes_are_stored_compressed(spark, scratch_dir, query):
    query(spark, data_dir("sf0.001"), scratch_dir, f"packed_{query.__name__}")
    files = glob.glob(f"{scratch_dir}/**/part-*", recursive=True)
    assert files and all(f.endswith(".json.gz") for f in files)
