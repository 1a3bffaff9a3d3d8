"""Run reference SQL in DuckDB over a collection's parquet tables and compare with a Spark result."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros(v):
    """Instants as UTC epoch microseconds, so both engines' rows compare exactly."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    return v


def duckdb_rows(tables_dir, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(tables_dir, f"{name}.parquet").replace("'", "''")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    rows = [tuple(_micros(v) for v in r) for r in rel.fetchall()]
    return rel.columns, sorted(rows, key=repr)


def spark_rows(df, cols):
    types = dict(df.dtypes)
    out = [F.unix_micros(F.col(c)).alias(c) if types[c] == "timestamp" else F.col(c) for c in cols]
    return sorted((tuple(r) for r in df.select(*out).collect()), key=repr)


def assert_same(df, tables_dir, sql, tables):
    cols, expected = duckdb_rows(tables_dir, sql, tables)
    assert sorted(df.columns) == sorted(cols)
    got = spark_rows(df, cols)
    assert len(got) == len(expected)
    assert got == expected
