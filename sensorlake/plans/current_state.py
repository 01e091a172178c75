"""A stored current-state customer table, kept by upserts keyed by e-mail.

The current version of an e-mail is the record with the greatest
``lastUpdateDate`` (null lowest), ties broken by the whole row in column
order. That rule is a maximum, so merging is associative, commutative and
idempotent: merging batches in any order and any split, or merging the same
batch twice, gives the same table as applying the rule to all rows at once.

A merge reads the stored state, unions the new rows, keeps the current
version per e-mail (a partial-then-final aggregate, no sort) and writes the
result as the next version, a folder of its own. Readers take the last version
written in full, so a crash during a merge leaves the state as it was. Earlier
versions stay until someone removes them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.plans.audits import current_versions
from sensorlake.session import scratch_path
from sensorlake.sources.files import matching_paths
from sensorlake.sources.landing import customer_landing


def last_version(spark: SparkSession, path: str) -> int:
    """Number of the last version under ``path`` written in full; 0 if there is none."""
    versions = [re.search(r"/version-(\d+)/_SUCCESS$", found) for found in matching_paths(spark, f"{path}/version-*/_SUCCESS")]
    return max((int(v[1]) for v in versions if v), default=0)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The stored current-state table (empty if never written)."""
    version = last_version(spark, path)
    if not version:
        return spark.createDataFrame([], schemas.CUSTOMER_LANDING)
    return spark.read.schema(schemas.CUSTOMER_LANDING).parquet(f"{path}/version-{version}")


def merge_current(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the current-state table at ``path``; return the new state.

    Rows with a null e-mail are ignored. A key's stored row is replaced only
    when an update would be chosen by the current-version rule.
    """
    columns = schemas.CUSTOMER_LANDING.fieldNames()
    merged = current_versions(read_current(spark, path).unionByName(updates.select(*columns)))
    # A version left unfinished by a crash is written over.
    merged.write.mode("overwrite").parquet(f"{path}/version-{last_version(spark, path) + 1}")
    return read_current(spark, path)


def customer_current_version(spark: SparkSession, folder: str, state_path: str | None = None) -> DataFrame:
    """Upsert the landing customer records of ``folder`` into a current-state table.

    Without ``state_path`` the table goes to a new folder under the session's
    shared checkpoint folder. Returns the stored state: one current record per
    non-null e-mail.
    """
    path = state_path or scratch_path(spark, "customer_current")
    return merge_current(spark, path, customer_landing(spark, folder))
