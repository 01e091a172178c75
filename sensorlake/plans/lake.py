"""End-to-end lake runs: landing tables or raw lines to every stored zone table.

Stages run in dependency order and each reads the *stored* results of the
stages before it, as separate jobs of a lake would. Storing each stage also
cuts the lineage, so a lost executor only recomputes the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.plans import zones
from sensorlake.session import scratch_path
from sensorlake.sources import catalog, json_lines
from sensorlake.sources.landing import Landing, landing_records

QUARANTINE_TABLE = "landing_quarantine"
#: Lakes made of whole landing tables are stored compressed, since JSON repeats its keys in every row.
COMPRESSION = "gzip"

#: Each zone table, made from the tables that the function given finds by name.
ZONE_JOBS: dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]] = {
    "customer_trusted": lambda table: zones.customer_trusted(table("customer_landing")),
    "accelerometer_trusted": lambda table: zones.accelerometer_trusted(table("accelerometer_landing"), table("customer_trusted")),
    "customer_curated": lambda table: zones.customer_curated(table("customer_trusted"), table("accelerometer_trusted")),
    "steptrainer_trusted": lambda table: zones.steptrainer_trusted(table("steptrainer_landing"), table("customer_curated")),
    "machinelearning_curated": lambda table: zones.machinelearning_curated(table("steptrainer_trusted"), table("accelerometer_trusted")),
}
ZONE_ORDER = tuple(ZONE_JOBS)


def _store_zone(spark: SparkSession, name: str, rows: DataFrame, lake_root: str, database: str, compression: str = "none") -> DataFrame:
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ZONE_SCHEMAS[name].fields])
    return catalog.write_json_table(spark, rows, database, name, f"{lake_root.rstrip('/')}/{name}", mode="overwrite", compression=compression)


def run_zone_job(spark: SparkSession, name: str, lake_root: str, database: str, compression: str = "none") -> DataFrame:
    """Rebuild the one zone table ``name`` from the stored tables that it depends on.

    Those are read by name from ``database``; no other table changes.
    """
    rows = ZONE_JOBS[name](lambda table: spark.table(f"{database}.{table}"))
    return _store_zone(spark, name, rows, lake_root, database, compression)


def run_zone_jobs(
    spark: SparkSession,
    landing: Landing,
    lake_root: str,
    database: str,
    counts: dict[str, int] | None = None,
    compression: str = "none",
) -> DataFrame:
    """Run the five zone jobs, storing each as JSON under ``lake_root/<table>``.

    Every table is overwritten, so a rerun on the same input leaves each
    stored table with the same rows. Returns ``machinelearning_curated`` as
    read back by name. If ``counts`` is given, it receives the rows written
    per table, counted while writing (``observe``), with no extra scan.
    """
    tables = {table: getattr(landing, source) for source, table in schemas.LANDING_TABLES.items()}
    for name, job in ZONE_JOBS.items():
        observation = Observation(f"{name}_rows")
        rows = job(tables.__getitem__).observe(observation, F.count(F.lit(1)).alias("rows"))
        tables[name] = _store_zone(spark, name, rows, lake_root, database, compression)
        if counts is not None:
            counts[name] = observation.get["rows"]
    return tables["machinelearning_curated"]


def lake_end_to_end(spark: SparkSession, folder: str, lake_root: str | None = None, database: str = "sensorlake") -> DataFrame:
    """Zone jobs from the landing tables in ``folder``; see :func:`run_zone_jobs`.

    Without ``lake_root`` the lake goes to a new folder under the session's
    shared checkpoint folder.
    """
    root = lake_root or scratch_path(spark, "lake")
    return run_zone_jobs(spark, Landing.from_folder(spark, folder), root, database, compression=COMPRESSION)


def _zone_from_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One zone job over the landing tables in ``folder``: its table stored in a new lake, registered and read back."""
    rows = zones.Zones.from_folder(spark, folder).table(name)
    return _store_zone(spark, name, rows, scratch_path(spark, "lake"), "sensorlake_zones")


def customer_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Store the records of customers who agreed to research use."""
    return _zone_from_landing(spark, folder, "customer_trusted")


def accelerometer_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Store the phone readings of consenting customers."""
    return _zone_from_landing(spark, folder, "accelerometer_trusted")


def customer_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Store the distinct records of consenting customers with readings."""
    return _zone_from_landing(spark, folder, "customer_curated")


def steptrainer_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Store the readings of curated customers' devices."""
    return _zone_from_landing(spark, folder, "steptrainer_trusted")


def machinelearning_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Store the device and phone readings paired by time."""
    return _zone_from_landing(spark, folder, "machinelearning_curated")


def _ingest_lines(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Add the raw lines of one source to a new lake: good ones to its landing table, bad ones to the quarantine.

    Returns the typed rows with the file and number of their lines.
    """
    root = scratch_path(spark, "lake")
    database, table, schema = f"sensorlake_{root.rsplit('-', 1)[1]}", schemas.LANDING_TABLES[source], schemas.LANDING_SCHEMAS[source]
    classified = json_lines.classify_source(landing_records(spark, folder), source).checkpoint()
    good, bad = json_lines.good_rows(classified, schema), json_lines.bad_lines(classified)
    catalog.write_json_table(spark, good.select(schema.fieldNames()), database, table, f"{root}/{table}", mode="append")
    catalog.write_json_table(spark, bad, database, QUARANTINE_TABLE, f"{root}/{QUARANTINE_TABLE}", mode="append")
    return good


def customer_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_lines(spark, folder, "customer")


def accelerometer_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_lines(spark, folder, "accelerometer")


def steptrainer_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_lines(spark, folder, "steptrainer")


def ingest_raw(spark: SparkSession, records: DataFrame, lake_root: str, database: str) -> Landing:
    """Parse raw lines into stored landing tables and a stored quarantine.

    Each source's lines are parsed once (the classified lines are persisted
    while both the typed rows and the quarantine are written). Landing tables
    are overwritten with the good rows of ``records``.
    """
    root = lake_root.rstrip("/")
    stored = {}
    quarantined = []
    for source, schema in schemas.LANDING_SCHEMAS.items():
        table = schemas.LANDING_TABLES[source]
        classified = json_lines.classify_source(records, source).persist(StorageLevel.MEMORY_AND_DISK)
        good = json_lines.good_rows(classified, schema, keep=())
        stored[source] = catalog.write_json_table(spark, good, database, table, f"{root}/{table}", mode="overwrite")
        quarantined.append(json_lines.bad_lines(classified))
        bad = quarantined[-1]
        catalog.write_json_table(
            spark,
            bad,
            database,
            QUARANTINE_TABLE,
            f"{root}/{QUARANTINE_TABLE}",
            mode="overwrite" if len(quarantined) == 1 else "append",
        )
        classified.unpersist()
    return Landing(stored["customer"], stored["accelerometer"], stored["steptrainer"])


def raw_to_curated(spark: SparkSession, records: DataFrame, lake_root: str, database: str) -> DataFrame:
    """Raw lines to every stored table: landing, quarantine and the five zones."""
    landing = ingest_raw(spark, records, lake_root, database)
    return run_zone_jobs(spark, landing, lake_root, database)


def raw_to_curated_end_to_end(
    spark: SparkSession, folder: str, lake_root: str | None = None, database: str = "sensorlake_raw"
) -> DataFrame:
    """:func:`raw_to_curated` over the ``landing_records`` table in ``folder``."""
    root = lake_root or scratch_path(spark, "lake")
    return raw_to_curated(spark, landing_records(spark, folder), root, database)


def add_delivery(
    spark: SparkSession, records: DataFrame, delivery: str, lake_root: str, database: str, compression: str = "none"
) -> None:
    """Append the raw lines of one delivery to the stored landing tables, bad ones to the quarantine.

    Every delivery has a partition of its own, so adding it again replaces
    its earlier rows. The landing tables must come from :func:`store_delivery`.
    """
    root = lake_root.rstrip("/")
    classified = {source: json_lines.classify_source(records, source) for source in schemas.LANDING_SCHEMAS}
    written = {schemas.LANDING_TABLES[s]: json_lines.good_rows(rows, schemas.LANDING_SCHEMAS[s], keep=()) for s, rows in classified.items()}
    written[QUARANTINE_TABLE] = json_lines.bad_lines(json_lines.classify_all(records))
    for table, rows in written.items():
        store_delivery(spark, rows, delivery, database, table, f"{root}/{table}", compression=compression)


def store_delivery(
    spark: SparkSession,
    rows: DataFrame,
    delivery: str,
    database: str,
    table: str,
    location: str,
    mode: str = "replace_partitions",
    compression: str = "none",
) -> DataFrame:
    """Store ``rows`` as the partition ``delivery`` of a table, in place of what it held.

    With ``mode`` ``overwrite`` they replace the whole table.
    """
    rows = rows.withColumn("delivery", F.lit(delivery))
    return catalog.write_json_table(
        spark, rows, database, table, location, mode=mode, partition_by=("delivery",), compression=compression
    )


def start_lake(spark: SparkSession, landing: Landing, lake_root: str, database: str, compression: str = "none") -> None:
    """Store ``landing`` as the delivery ``first``, with an empty quarantine."""
    root = lake_root.rstrip("/")
    tables = {table: getattr(landing, source) for source, table in schemas.LANDING_TABLES.items()}
    tables[QUARANTINE_TABLE] = spark.createDataFrame([], schemas.QUARANTINE)
    for table, rows in tables.items():
        store_delivery(spark, rows, "first", database, table, f"{root}/{table}", mode="overwrite", compression=compression)


def late_delivery_backfill(
    spark: SparkSession, folder: str, lake_root: str | None = None, database: str = "sensorlake_backfill"
) -> DataFrame:
    """A lake of the landing tables, brought up to date with a late delivery of raw lines.

    ``session_records`` in ``folder`` is the delivery. Each zone job runs on
    its own afterwards. Returns ``machinelearning_curated`` as stored.
    """
    root = (lake_root or scratch_path(spark, "lake")).rstrip("/")
    start_lake(spark, Landing.from_folder(spark, folder), root, database, COMPRESSION)
    for name in ZONE_ORDER:
        run_zone_job(spark, name, root, database, COMPRESSION)
    add_delivery(spark, landing_records(spark, folder, "session_records"), "late", root, database, COMPRESSION)
    for name in ZONE_ORDER:
        run_zone_job(spark, name, root, database, COMPRESSION)
    return spark.table(f"{database}.machinelearning_curated")


def zone_json_write_readback(
    spark: SparkSession, folder: str, lake_root: str | None = None, database: str = "sensorlake_io"
) -> DataFrame:
    """Store ``customer_trusted`` plus an all-null ``note`` column and read it back by name.

    The table is written twice in overwrite mode; the read-back is the same
    after either write.
    """
    root = lake_root or scratch_path(spark, "zone")
    df = zones.customer_trusted(Landing.from_folder(spark, folder).customer).withColumn(
        "note", F.lit(None).cast("string")
    )
    location = f"{root.rstrip('/')}/customer_trusted_notes"
    catalog.write_json_table(spark, df, database, "customer_trusted_notes", location, mode="overwrite")
    return catalog.write_json_table(spark, df, database, "customer_trusted_notes", location, mode="overwrite")


def zone_schema_evolution_append(
    spark: SparkSession, folder: str, lake_root: str | None = None, database: str = "sensorlake_io"
) -> DataFrame:
    """Write ``accelerometer_trusted``, then append the same rows with a new ``batch`` column (2)."""
    root = lake_root or scratch_path(spark, "zone")
    z = zones.Zones.from_folder(spark, folder)
    location = f"{root.rstrip('/')}/accelerometer_trusted_batches"
    name = "accelerometer_trusted_batches"
    stored = catalog.write_json_table(
        spark, z.accelerometer_trusted, database, name, location, mode="overwrite", compression=COMPRESSION
    )
    second = stored.withColumn("batch", F.lit(2).cast("int"))
    return catalog.write_json_table(spark, second, database, name, location, mode="append", compression=COMPRESSION)


# Reference SQL of the stored-and-read-back tables over the landing tables.
ZONE_JSON_WRITE_READBACK_SQL = (
    "SELECT *, CAST(NULL AS VARCHAR) AS note FROM customer_landing WHERE shareWithResearchAsOfDate IS NOT NULL"
)

ZONE_SCHEMA_EVOLUTION_APPEND_SQL = f"""
WITH t AS ({zones.ACCELEROMETER_TRUSTED_SQL})
SELECT *, CAST(NULL AS INTEGER) AS batch FROM t
UNION ALL
SELECT *, CAST(2 AS INTEGER) AS batch FROM t
"""
