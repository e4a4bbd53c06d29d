"""Helpers shared by the tests: DuckDB views over the Parquet feeds and tolerant comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "starforge" / "plans" / "sql"
FEED_TABLES = ["order_feed", "customer_feed", "product_feed", "region_feed"]


def data_dir(name: str) -> str:
    """A folder of the test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL over views of the feeds in ``folder``: (column names, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in FEED_TABLES:
        con.execute(f"CREATE VIEW {table} AS "
                    f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str],
                     rel: float = 1e-9) -> None:
    """Multiset equality of row tuples; floats compared with a relative tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for ra, re_ in zip(a, e):
        for col, va, ve in zip(columns, ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), (col, ra, re_)
            elif isinstance(va, (int, float)) and isinstance(ve, (int, float)) \
                    and not isinstance(va, bool) and not isinstance(ve, bool):
                assert math.isclose(float(va), float(ve), rel_tol=rel), (col, ra, re_)
            else:
                assert va == ve, (col, ra, re_)
