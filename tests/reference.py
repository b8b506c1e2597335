"""Run a job and its reference SQL side by side and compare the results as bags."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["layoff_reports", "report_feed", "layoff_extract", "industry_aliases"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def reference_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
