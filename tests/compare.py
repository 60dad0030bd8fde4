"""Row comparison helpers: Spark results against DuckDB statements."""

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["esim_orders", "esim_activations", "esim_usage"]


def duck(folder: str, tables=RAW_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got = rows(spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
