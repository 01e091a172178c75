"""Declared schemas of the landing tables and the zone tables derived from them.

Landing schemas are the declared table definitions of the lake; every column
is nullable. Zone schemas follow from the zone jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_LANDING = T.StructType(
    [
        T.StructField("customerName", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("birthDay", T.StringType()),
        T.StructField("serialNumber", T.StringType()),
        T.StructField("registrationDate", T.LongType()),
        T.StructField("lastUpdateDate", T.LongType()),
        T.StructField("shareWithResearchAsOfDate", T.LongType()),
        T.StructField("shareWithPublicAsOfDate", T.LongType()),
    ]
)

ACCELEROMETER_LANDING = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("timeStamp", T.LongType()),
        T.StructField("x", T.FloatType()),
        T.StructField("y", T.FloatType()),
        T.StructField("z", T.FloatType()),
    ]
)

STEPTRAINER_LANDING = T.StructType(
    [
        T.StructField("sensorReadingTime", T.LongType()),
        T.StructField("serialNumber", T.StringType()),
        T.StructField("distanceFromObject", T.IntegerType()),
    ]
)

# Raw delivered lines: one row per line of a landing JSON Lines file.
LANDING_RECORDS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Quarantined raw lines: the line's identity and text, and why it is bad.
QUARANTINE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

CUSTOMER_COLUMNS = CUSTOMER_LANDING.fieldNames()
ACCELEROMETER_COLUMNS = ACCELEROMETER_LANDING.fieldNames()
STEPTRAINER_COLUMNS = STEPTRAINER_LANDING.fieldNames()

# The landing source name of each landing table, as used in the raw records.
LANDING_SCHEMAS = {
    "customer": CUSTOMER_LANDING,
    "accelerometer": ACCELEROMETER_LANDING,
    "steptrainer": STEPTRAINER_LANDING,
}
LANDING_TABLES = {
    "customer": "customer_landing",
    "accelerometer": "accelerometer_landing",
    "steptrainer": "steptrainer_landing",
}

CUSTOMER_TRUSTED = CUSTOMER_LANDING
CUSTOMER_CURATED = CUSTOMER_LANDING
ACCELEROMETER_TRUSTED = ACCELEROMETER_LANDING
STEPTRAINER_TRUSTED = T.StructType(
    [
        T.StructField("sensorReadingTime", T.LongType()),
        T.StructField("distanceFromObject", T.IntegerType()),
    ]
)
MACHINELEARNING_CURATED = T.StructType(
    [
        T.StructField("sensorReadingTime", T.LongType()),
        T.StructField("distanceFromObject", T.IntegerType()),
        T.StructField("x", T.FloatType()),
        T.StructField("y", T.FloatType()),
        T.StructField("z", T.FloatType()),
    ]
)

ZONE_SCHEMAS = {
    "customer_trusted": CUSTOMER_TRUSTED,
    "accelerometer_trusted": ACCELEROMETER_TRUSTED,
    "customer_curated": CUSTOMER_CURATED,
    "steptrainer_trusted": STEPTRAINER_TRUSTED,
    "machinelearning_curated": MACHINELEARNING_CURATED,
}


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, identifiers quoted."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
