"""Compare a Spark result with DuckDB running a reference query on the same files."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

_DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
    "TINYINT": "tinyint",
    "BOOLEAN": "boolean",
}


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_result(sql: str, data_dir: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duck_connection(data_dir)
    rel = con.sql(sql)
    names = list(rel.columns)
    types = []
    for t in rel.types:
        s = str(t)
        m = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", s)
        types.append(f"decimal({m.group(1)},{m.group(2)})" if m else _DUCK_TO_SPARK.get(s, s))
    return names, types, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_result(df: DataFrame) -> tuple[list[str], list[str], list[tuple]]:
    names = df.columns
    types = [f.dataType.simpleString() for f in df.schema.fields]
    return names, types, [tuple(r) for r in df.collect()]


def assert_matches(df: DataFrame, sql: str, data_dir: str, ordered: bool = False) -> int:
    """Same column names, types and rows (as a bag, or in order); returns the row count."""
    s_names, s_types, s_rows = spark_result(df)
    d_names, d_types, d_rows = duck_result(sql, data_dir)
    assert s_names == d_names, (s_names, d_names)
    assert s_types == d_types, (s_types, d_types)
    left = [tuple(_norm(v) for v in r) for r in s_rows]
    right = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    if left != right:
        missing = [r for r in right if r not in set(left)][:5]
        extra = [r for r in left if r not in set(right)][:5]
        raise AssertionError(
            f"{len(left)} rows vs {len(right)} expected; missing {missing}; unexpected {extra}"
        )
    return len(left)
