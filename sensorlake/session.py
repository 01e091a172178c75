"""Session settings the jobs are tuned for, and the shared checkpoint folder.

The jobs never collect data to the driver; they rely on adaptive query
execution (AQE) to size shuffle partitions, split skewed join partitions (one
e-mail or serial number can carry a large share of all readings) and turn a
shuffle join into a broadcast join only when the measured size of a side is
small.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings recommended for the lake's jobs. AQE measures shuffle output at run
# time, so broadcasting is decided on real sizes; the static, estimate-based
# broadcast threshold is turned off so that a growing table is never
# broadcast because of a stale estimate.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sensorlake", **conf: str) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    temporary folder; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    existing = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not existing:
        existing = spark.conf.get("spark.checkpoint.dir", None)
        if existing:
            sc.setCheckpointDir(existing)
    if existing:
        return existing.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="sensorlake-ckpt-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
