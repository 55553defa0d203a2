"""Comparison of a Spark result with a DuckDB statement over the same tables.

Rows are compared as multisets after normalising values: timestamps to UTC,
decimals and floats to rounded text, dates to ISO text, NULL to None.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = [
    "purchase_orders", "po_lines", "erp_transactions", "erp_lines", "sales_orders",
    "sales_order_items", "containers", "container_details", "deliveries", "carrier_feed",
    "merch_hierarchy", "backlog_config",
]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return f"{v:.6f}"
    if isinstance(v, decimal.Decimal):
        return f"{v:.6f}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    return str(v)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets, else a short description of the difference."""
    cols, expected = duck_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    got = spark_rows(spark_df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (f"rows spark={len(got)} sql={len(expected)}\n only spark: {only_spark}\n"
            f" only sql: {only_sql}")
