"""Readers of the landing tables stored as Parquet in one folder.

A landing folder holds ``customer_landing``, ``accelerometer_landing``,
``steptrainer_landing`` and ``landing_records``, each as ``<name>.parquet``.
Readers project the declared columns right away, so scans read only the
columns a job uses (``ReadSchema`` in the plan) and filters reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas


def _read(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def customer_landing(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "customer_landing", schemas.CUSTOMER_LANDING)


def accelerometer_landing(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "accelerometer_landing", schemas.ACCELEROMETER_LANDING)


def steptrainer_landing(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "steptrainer_landing", schemas.STEPTRAINER_LANDING)


def landing_records(spark: SparkSession, folder: str, name: str = "landing_records", to_parse: bool = True) -> DataFrame:
    """Raw delivered lines in table ``name``.

    If they are ``to_parse``, lines stored in few files are spread over all cores.
    """
    lines = _read(spark, folder, name, schemas.LANDING_RECORDS)
    return spread(lines, "file_path", "line_no") if to_parse else lines


def spread(lines: DataFrame, *keys: str) -> DataFrame:
    """Hash-distribute lines over all cores when the input has fewer partitions.

    Parsing is CPU-bound; a raw table stored in a few large files would
    otherwise parse on a few cores. Inputs that already have enough
    partitions (the usual case at scale) are left as they are, without a
    shuffle.
    """
    spark = lines.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if lines.isStreaming or lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores, *[F.col(k) for k in keys]) if keys else lines.repartition(cores)


@dataclass(frozen=True)
class Landing:
    """The three landing tables as DataFrames."""

    customer: DataFrame
    accelerometer: DataFrame
    steptrainer: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Landing":
        return cls(
            customer_landing(spark, folder),
            accelerometer_landing(spark, folder),
            steptrainer_landing(spark, folder),
        )
