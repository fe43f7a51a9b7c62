"""Comparing a DataFrame with DuckDB SQL over the same data set tables, as multisets of rows."""

import collections
import datetime
import decimal
import glob
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def rows(records) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in records)


def assert_same_rows(df, con, sql: str) -> None:
    got, expected = rows(df.collect()), rows(con.execute(sql).fetchall())
    extra, missing = got - expected, expected - got
    assert not extra and not missing, f"only in Spark: {list(extra.items())[:3]}; only in SQL: {list(missing.items())[:3]}"
