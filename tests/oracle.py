"""Comparing a DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("vehicle_receiving", "vehicle_release", "vehicle_identification", "tow_companies",
          "storage_lots", "prior_ages", "lot_sections", "stay_changes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (int,)):
        return v
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (dt.date,)):
        return round(float(v), 6)
    return v


def compare(df, con, sql: str) -> tuple[bool, str]:
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra, missing = got - want, want - got
    return False, (f"{sum(got.values())} rows vs {sum(want.values())}; only ours: "
                   f"{list(extra.items())[:3]}; only reference: {list(missing.items())[:3]}")
