"""Intermediate tables in the cluster's shared folder, and fixed-size bit filters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import scratch_path

#: Bits of a filter sent to every task: 16 MB, whatever the data's size.
FILTER_BITS = 1 << 27


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back.

    This cuts the lineage in a way that survives lost executors. It also gives
    a join plain scans on both sides, which lets adaptive execution split hot
    keys even where one side came from an aggregate.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def bit_filter(positions: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit array with the positions in column ``bit`` set.

    The bits are packed into 64-bit words on the executors; the driver gets at
    most ``bits / 64`` words.
    """
    words = positions.groupBy(F.shiftrightunsigned("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")
    )
    table = words.toArrow()
    out = np.zeros(bits // 64, dtype=np.int64)
    out[table["word"].to_numpy()] = table["bits"].to_numpy()
    return out.view(np.uint64)


def has_bits(filter_words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Which of the positions are set."""
    positions = positions.astype(np.uint64)
    return (filter_words[positions >> np.uint64(6)] >> (positions & np.uint64(63))) & np.uint64(1) == 1
