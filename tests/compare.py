"""Compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from tillscope.sources.schemas import RAW_TABLE_NAMES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0)
                                           for v in r))


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff(spark_rows, sql_rows, columns) -> str | None:
    """None when equal up to row order and float tolerance, else a message."""
    a, b = normalized(spark_rows), normalized(sql_rows)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            return f"first difference in {columns}:\n spark {ra}\n sql   {rb}"
    return None
