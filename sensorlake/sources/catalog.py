"""Zone storage: JSON Lines folders registered as external catalog tables.

Every zone table is a folder of JSON Lines files under the lake root,
registered in the session catalog under its name so jobs read it with
``spark.table``. The JSON writer omits null fields, so a table is always read
with its registered schema, never by inference: all-null columns and 32-bit
floats survive the round trip.

Landing tables are registered over their raw folders with the declared
schemas. Spark's JSON reader matches keys case-sensitively and reads damaged
values as null, so ``<table>`` is a view that parses the lines of the external
table ``<table>_files`` by the rules of :mod:`sensorlake.sources.json_lines`:
any query by name matches keys in any case and fails at a malformed record.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas
from sensorlake.sources import json_lines
from sensorlake.sources.files import bare_path, path_exists

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"use letters, digits and underscores in catalog names: {name!r}")
    return name


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check(database)}")


def register_json_table(spark: SparkSession, database: str, name: str, schema: T.StructType, location: str) -> None:
    """Register an external JSON table if absent; an existing definition is left as it is."""
    ensure_database(spark, database)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_check(database)}.{_check(name)} ({schemas.ddl(schema)}) "
        f"USING json LOCATION '{location}' TBLPROPERTIES ('classification' = 'json')"
    )


def register_landing_tables(spark: SparkSession, database: str, lake_root: str) -> DataFrame:
    """Register the three landing tables over ``lake_root/<table>``; report their columns.

    Idempotent: a second run changes no definition and touches no file. A
    table already registered over another folder is an error.
    """
    ensure_database(spark, database)
    for source, table in schemas.LANDING_TABLES.items():
        schema, lines = schemas.LANDING_SCHEMAS[source], f"{_check(database)}.{table}_files"
        location = f"{lake_root.rstrip('/')}/{table}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {lines} (value STRING) USING text "
            f"OPTIONS (lineSep '\\n', recursiveFileLookup 'true') LOCATION '{location}'"
        )
        registered = table_location(spark, database, f"{table}_files")
        if bare_path(registered) != bare_path(location):
            raise ValueError(f"{database}.{table} is registered over {registered}, not {location}")
        columns = ", ".join(f"`{name}`" for name in schema.fieldNames())
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {database}.{table} ({columns}) "
            f"TBLPROPERTIES ('classification' = 'json') AS {json_lines.strict_select(schema, lines)}"
        )
    return catalog_columns(spark, database, list(schemas.LANDING_TABLES.values()))


def drop_landing_tables(spark: SparkSession, database: str) -> None:
    """Take the three landing tables out of the catalog. Their files stay, and can be registered again."""
    for table in schemas.LANDING_TABLES.values():
        spark.sql(f"DROP VIEW IF EXISTS {_check(database)}.{table}")
        spark.sql(f"DROP TABLE IF EXISTS {_check(database)}.{table}_files")


def catalog_columns(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Columns of registered tables as the catalog reports them (name, 1-based ordinal, type)."""
    rows = []
    for table in tables:
        for i, col in enumerate(spark.catalog.listColumns(f"{database}.{table}"), start=1):
            rows.append((table, col.name, i, col.dataType))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string")


def table_location(spark: SparkSession, database: str, name: str) -> str:
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {_check(database)}.{_check(name)}")
    loc = detail.where(F.col("col_name") == "Location").select("data_type").first()
    if loc is None:
        raise ValueError(f"{database}.{name} has no location")
    return loc[0]


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with each frame visible as a temporary view of its keyword name.

    The views are names for the frames' logical plans, so Catalyst optimises the
    SQL and the frames' plans as one query. They are gone afterwards.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(_check(name))
    try:
        return spark.sql(sql)
    finally:
        for name in frames:
            spark.catalog.dropTempView(name)


def write_json_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    name: str,
    location: str,
    mode: str = "overwrite",
    partition_by: tuple[str, ...] = (),
    compression: str = "none",
) -> DataFrame:
    """Store ``df`` as JSON Lines at ``location`` and register or update ``database.name``.

    ``mode`` is ``overwrite`` (replace the table's rows), ``append``, or
    ``replace_partitions`` (replace those partitions that ``df`` has rows for). On
    append, columns of ``df`` the table lacks are first added to the catalog
    entry, so the table gains them and earlier rows read them as null.
    ``partition_by`` names columns to lay the files out by (``col=value``
    folders), which readers filtering on them prune. New files are written with
    ``compression``; a table may hold files of several kinds. Returns the table as read
    back by name with its registered schema.

    An overwrite never touches the files it replaces. If ``location`` is taken, new rows go
    to a new folder beside it, and the table moves there once they are complete.
    So a failed run leaves the old table as it was. Remove folders that no
    table uses any more when nobody reads them.
    """
    if mode not in ("overwrite", "append", "replace_partitions"):
        raise ValueError(f"mode must be overwrite, append or replace_partitions, not {mode!r}")
    ensure_database(spark, database)
    full = f"{_check(database)}.{_check(name)}"
    if spark.catalog.tableExists(f"{database}.{name}"):
        existing = spark.table(full).schema
        have = {f.name.lower() for f in existing.fields}
        new = [f for f in df.schema.fields if f.name.lower() not in have]
        if new and mode == "append":
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in new)
            spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({cols})")
    if mode == "overwrite":
        return _store_version(spark, df, database, name, location, partition_by, compression)
    if not spark.catalog.tableExists(f"{database}.{name}"):
        if partition_by:
            df.limit(0).write.mode("overwrite").format("json").partitionBy(*partition_by).option(
                "path", location
            ).saveAsTable(full)
        else:
            register_json_table(spark, database, name, df.schema, location)
    target = spark.table(full).schema
    # Names are matched as the catalog matches them, whatever their case.
    given = {c.lower(): c for c in df.columns}
    aligned = df.select(*[
        (df[given[f.name.lower()]] if f.name.lower() in given else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ])
    writer = aligned.write.mode("append")
    if mode == "replace_partitions":
        writer = aligned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).json(table_location(spark, database, name), compression=compression)
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {full}")
    spark.catalog.refreshTable(full)
    return spark.table(full)


def _store_version(
    spark: SparkSession, df: DataFrame, database: str, name: str, location: str, partition_by: tuple[str, ...], compression: str = "none"
) -> DataFrame:
    """Write the rows of ``df`` in full, then let the table ``database.name`` consist of them."""
    if path_exists(spark, location):
        location = f"{location.rstrip('/')}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).json(location, compression=compression)
    full = f"{_check(database)}.{_check(name)}"
    known = spark.catalog.tableExists(f"{database}.{name}")
    if known and not partition_by and schemas.ddl(spark.table(full).schema) == schemas.ddl(df.schema):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
    else:
        _register_version(spark, full, df.schema, location, partition_by)
    spark.catalog.refreshTable(full)
    return spark.table(full)


def _register_version(spark: SparkSession, full: str, schema: T.StructType, location: str, partition_by: tuple[str, ...]) -> None:
    """Let the table ``full`` consist of the files in ``location``, whatever it was before."""
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    layout = f"PARTITIONED BY ({', '.join(map(_check, partition_by))})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE {full} ({schemas.ddl(schema)}) USING json {layout} LOCATION '{location}' TBLPROPERTIES ('classification' = 'json')"
    )
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {full}")


def move_table(spark: SparkSession, rows: DataFrame, database: str, name: str, location: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Replace the rows of a stored table by ``rows``, which may be read from that table.

    They are written to the new folder ``location`` in full before the table is
    registered there. The old folder stays, so a table lost to a crash between
    dropping and creating its catalog entry can be registered over it again.
    """
    schema = spark.table(f"{_check(database)}.{_check(name)}").schema
    return _store_version(spark, rows.select(schema.fieldNames()), database, name, location, partition_by)
