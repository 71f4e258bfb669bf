"""Comparison of a Spark result with a DuckDB check over the same lake tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["activity_feed", "daily_activity", "sleep_day"]


def duck_rows(lake_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{lake_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normal(value):
    """A comparable form: floats to 9 significant digits, times as naive UTC."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.9g}") + 0.0
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, lake_dir: str, sql: str, show: int = 5) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(lake_dir, sql)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    left = Counter(tuple(normal(v) for v in r) for r in s_rows)
    right = Counter(tuple(normal(v) for v in r) for r in d_rows)
    if left != right:
        only_spark = list((left - right).elements())
        only_duck = list((right - left).elements())
        if len(only_spark) == len(only_duck) and _pair_up(only_spark, only_duck):
            return
        only_spark, only_duck = only_spark[:show], only_duck[:show]
        raise AssertionError(
            f"{sum(left.values())} spark rows vs {sum(right.values())} checked rows;\n"
            f"only in spark: {only_spark}\nonly in check: {only_duck}"
        )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
    return a == b


def _pair_up(left: list[tuple], right: list[tuple]) -> bool:
    """Match leftover rows that differ only by float rounding."""
    pool = list(right)
    for row in left:
        for i, other in enumerate(pool):
            if len(row) == len(other) and all(_close(a, b) for a, b in zip(row, other)):
                pool.pop(i)
                break
        else:
            return False
    return True
