"""Row-set operators: whole-row distinct and latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; null equals null."""
    return df.distinct()


def latest_per_key(df: DataFrame, key: str, order_first: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the greatest by ``order_first`` then all columns.

    The order compares ``order_first`` columns, then every column in schema
    order; null is lowest and text compares by code point (UTF-8 byte order).
    It is computed as ``max(struct(...))`` per key, a hash aggregate with a
    map-side partial step, so a key holding many rows never gathers them in
    one task.
    """
    columns = df.columns
    ordered = [*order_first, *columns]
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(ordered)])
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("__best"))
    offset = len(order_first)
    return best.select(*[F.col(f"__best._{offset + i}").alias(c) for i, c in enumerate(columns)])
