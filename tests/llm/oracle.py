"""Compare a query's rows with reference SQL run by DuckDB over the same tables."""

import os

import duckdb

SCALE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def assert_matches_sql(frame, sql, *tables):
    con = duckdb.connect()
    for table in tables:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{SCALE}/{table}.parquet'")
    want = con.sql(f"SELECT {', '.join(frame.columns)} FROM ({sql})").fetchall()
    assert sorted(map(repr, map(tuple, frame.collect()))) == sorted(map(repr, want))
    assert want
