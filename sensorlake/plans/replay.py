"""Quarantined landing lines read again, after the schema and the delivering system were repaired.

The repaired schema reads the text ``n/a`` as null in columns that are not
strings; the repaired system sends damaged lines again. Each quarantined line
takes the latest of its bodies that can be read, moves to its landing table
and leaves the quarantine; the others stay.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas
from sensorlake.plans import lake
from sensorlake.session import scratch_path
from sensorlake.sources import catalog, json_lines
from sensorlake.sources.landing import Landing, landing_records

#: Texts that the delivering system writes for a missing number.
NULL_TEXTS = ("n/a",)
LINE = ("source", "file_path", "line_no")

LANDING_REDELIVERIES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("redelivered_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def readable_again(quarantined: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Quarantined lines with a body that can now be read: their identity, then the columns of all three sources.

    ``redeliveries`` has bodies sent again for a ``file_path`` and ``line_no``.
    The one sent last counts, the quarantined body as the oldest.
    """
    own = quarantined.select(*LINE, F.lit(None).cast("timestamp").alias("redelivered_at"), "body")
    again = redeliveries.join(quarantined.select(*LINE).distinct(), ["file_path", "line_no"]).select(own.columns)
    bodies = own.unionByName(again)
    typed = []
    for source, schema in schemas.LANDING_SCHEMAS.items():
        lines = json_lines.classify_lines(json_lines.source_lines(bodies, source), schema, null_texts=NULL_TEXTS)
        typed.append(json_lines.good_rows(lines, schema, keep=(*LINE, "redelivered_at")))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), typed)
    # Structs compare field by field, and null comes before any time.
    latest = F.max(F.struct("redelivered_at", *[c for c in rows.columns if c not in (*LINE, "redelivered_at")]))
    return rows.groupBy(*LINE).agg(latest.alias("latest")).select(*LINE, "latest.*").drop("redelivered_at")


def replay_quarantine(spark: SparkSession, redeliveries: DataFrame, replay: str, lake_root: str, database: str) -> DataFrame:
    """Move the lines that can now be read from the stored quarantine to the landing tables; return them.

    They are stored as the delivery ``replay``, a name not used before. The
    quarantine changes last: after a crash until then, the same replay starts
    over and replaces its own rows. Once done, it finds nothing more to add.
    """
    quarantine = f"{database}.{lake.QUARANTINE_TABLE}"
    found = readable_again(spark.table(quarantine), redeliveries).checkpoint()
    if found.isEmpty():
        return found
    for source, table in schemas.LANDING_TABLES.items():
        rows = json_lines.source_lines(found, source).select(*schemas.LANDING_SCHEMAS[source].fieldNames())
        lake.store_delivery(spark, rows, replay, database, table, f"{lake_root.rstrip('/')}/{table}")
    left = spark.table(quarantine).join(found.select(*LINE), list(LINE), "left_anti")
    location = f"{lake_root.rstrip('/')}/{lake.QUARANTINE_TABLE}-{uuid.uuid4().hex[:12]}"
    catalog.move_table(spark, left, database, lake.QUARANTINE_TABLE, location, ("delivery",))
    return found


def quarantine_replay(
    spark: SparkSession, folder: str, lake_root: str | None = None, database: str = "sensorlake_replay"
) -> DataFrame:
    """A lake of the raw lines in ``folder``, whose quarantine is replayed with ``landing_redeliveries``.

    Returns the replayed lines.
    """
    root = lake_root or scratch_path(spark, "lake")
    empty = Landing(*[spark.createDataFrame([], schema) for schema in schemas.LANDING_SCHEMAS.values()])
    lake.start_lake(spark, empty, root, database)
    lake.add_delivery(spark, landing_records(spark, folder), "raw", root, database)
    sent_again = spark.read.parquet(f"{folder.rstrip('/')}/landing_redeliveries.parquet")
    columns = [F.col(f.name).cast(f.dataType) for f in LANDING_REDELIVERIES.fields]
    return replay_quarantine(spark, sent_again.select(*columns), "replay", root, database)
