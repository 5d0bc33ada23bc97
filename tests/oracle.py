"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "org_units", "org_links", "annual_deliveries", "submissions", "mothers", "bookings",
    "care_plans", "contacts", "contact_activities", "labours", "labour_activities", "babies",
    "baby_activities", "mother_records", "reference_lists", "validation_log",
)


def run_sql(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        v = v.item()
        return _norm(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.time() == dt.time(0):
            return v.date()
        return v.replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql_df: pd.DataFrame):
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(sql_df.columns), (columns, list(sql_df.columns))
    a, b = rows(got, columns), rows(sql_df, columns)
    if a != b:
        only_a = [r for r in a if r not in b][:10]
        only_b = [r for r in b if r not in a][:10]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; spark only {only_a}; sql only {only_b}")
