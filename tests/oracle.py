"""Run reference SQL in DuckDB over the Parquet tables and compare with Spark results."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows, digits=9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 9) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    exp_ms, got_ms = as_multiset(expected, digits), as_multiset(got, digits)
    if exp_ms != got_ms:
        missing = list((exp_ms - got_ms).items())[:5]
        extra = list((got_ms - exp_ms).items())[:5]
        raise AssertionError(f"rows differ: {len(expected)} expected, {len(got)} got; missing {missing}; extra {extra}")
