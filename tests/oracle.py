"""Compare a Spark job's result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "route_sheet", "lane_sheet", "rate_sheet", "quote_captures", "charge_lines", "capture_pages",
    "offer_cards", "location_options", "fx_payloads", "charge_rules", "console_logs",
)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 4)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, oracle_result, limit: int = 5) -> str | None:
    """None when both hold the same rows (as multisets, columns by name); else a description."""
    scols, srows = spark_result
    ocols, orows = oracle_result
    if [c.lower() for c in scols] != [c.lower() for c in ocols]:
        return f"columns differ: {scols} vs {ocols}"
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in orows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_o = list((b - a).elements())[:limit]
    return f"{len(srows)} vs {len(orows)} rows; only in Spark: {only_s}; only in SQL: {only_o}"
