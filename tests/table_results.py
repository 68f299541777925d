"""The test-data folders, and comparisons of Spark results with rows and with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "email_events", "crm_email_events", "campaigns", "campaign_members", "contacts", "leads", "investors", "portfolios",
    "stock_transactions", "stock_prices", "market_indices", "sms_messages", "forum_posts", "conversations",
    "orders", "part", "customer", "nation", "lineitem", "supplier", "region",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of input tables under the test-data root: sf0.001, sf0.01, sf0.1 or odd."""
    root = data_root().rstrip("/")
    if name == "odd":
        return os.path.join(os.path.dirname(root), "odd") if not os.path.isdir(os.path.join(root, "odd")) else os.path.join(root, "odd")
    return os.path.join(root, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if not isinstance(x, float) else round(x, 6)) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Equal multisets of rows (or equal sequences), floats compared with a tight tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        assert all(_close(x, y) for x, y in zip(a, e)), f"row {i}: {a} != {e}"


def compare_with_sql(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    con = duck(folder)
    expected = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    assert_same_rows(rows_of(spark_df), expected, ordered)
