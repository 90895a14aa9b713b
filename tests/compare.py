"""Comparing a Spark result with the same query written in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["categories", "sellers", "products", "ad_stats", "prices", "costs", "sales_funnel", "recommendations"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def _sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((2, "" if math.isnan(v) else round(v, 6)))
        elif v is None:
            key.append((0, ""))
        else:
            key.append((1, str(v)))
    return tuple(k for k in key if k[0] != 2) + tuple(k for k in key if k[0] == 2)


def values_match(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same_rows(spark_columns, spark_rows, sql_columns, sql_rows, rel=1e-9):
    assert list(spark_columns) == list(sql_columns), (spark_columns, sql_columns)
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_sort_key)
    assert len(left) == len(right), f"{len(left)} Spark rows, {len(right)} SQL rows"
    mismatches = []
    for lrow, rrow in zip(left, right):
        for name, a, b in zip(spark_columns, lrow, rrow):
            if not values_match(a, b, rel):
                mismatches.append((name, a, b, lrow[:4]))
                break
        if len(mismatches) >= 5:
            break
    assert not mismatches, mismatches
