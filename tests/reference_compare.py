"""Compare a Spark query with its reference SQL run by DuckDB."""

from __future__ import annotations

import collections
import decimal

import duckdb

from cdnpulse.plans.reference_sql import INPUT_TABLES, reference_sql


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in INPUT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 3)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, name: str) -> None:
    rel = con.sql(reference_sql(name))
    assert df.columns == rel.columns
    got = bag(df.collect())
    want = bag(rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, e.g. {list(missing)[:2]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:2]}")
