"""Row-multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

from commitlake.operators.reference import reference_sql
from commitlake.sources.tables import INPUT_TABLES, table_path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def canon(value):
    if value is None:
        return None
    if isinstance(value, (float, np.floating, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "NaN"
        return float(f"{f:.9g}")
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, np.integer)):
        return int(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return ("struct",) + tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return ("struct",) + tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(canon(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(canon(v) for v in row) for row in cur.fetchall()]


def assert_matches_reference(df, data_dir: str, sql_name: str) -> None:
    names, expected = duck_rows(duck(data_dir), reference_sql(sql_name))
    assert df.columns == names, (df.columns, names)
    actual = spark_rows(df)
    missing = Counter(expected) - Counter(actual)
    extra = Counter(actual) - Counter(expected)
    assert not missing and not extra, (
        f"{sql_name}: {len(actual)} rows vs {len(expected)}; "
        f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
    )
