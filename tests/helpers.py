"""Shared test helpers: DuckDB views over a data folder and an
order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["word_ticks", "text_lines", "inbound_lines", "regional_sales", "category_orders",
          "categories", "kv_hash"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(_norm(x.asDict(recursive=True) if isinstance(x, T.Row) else x) for x in r))
    return out


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ)
        if t.startswith("TIMESTAMP"):
            cols.append(f'epoch_us("{name}") AS "{name}"')
        else:
            cols.append(f'"{name}"')
    rows = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return [tuple(_norm(x) for x in r) for r in rows]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    if a != e:
        sa, se = set(a), set(e)
        only_a = [r for r in a if r not in se][:5]
        only_e = [r for r in e if r not in sa][:5]
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected; "
                             f"only in result {only_a}; only expected {only_e}")
